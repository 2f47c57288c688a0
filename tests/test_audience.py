"""Session lengths and recommendations against brute force, releases and joins on rows built here."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from marquee.plans import audience

RATINGS = "UserID int, MovieID int, Ratings int, Timestamp string"
LINES = "file_name string, line_no long, line string"


def lines(spark, texts):
    return spark.createDataFrame([("f.dat", i, t) for i, t in enumerate(texts)], LINES)


def test_sessions_cross_midnight_and_ignore_repeats(spark):
    times = {1: [0, 1800, 3601, 86_000, 87_000, 88_800], 2: [5], 3: [-10, 20, 86_399, 86_400 + 1799, 86_400 + 3600]}
    rows = [(u, m, 3, str(t)) for u, own in times.items() for t in own for m in (1, 2)]
    found = sorted((r["UserID"], r["first"], r["last"]) for r in audience.session_lengths(spark.createDataFrame(rows, RATINGS)).collect())
    expected = [(1, 0, 1800), (1, 3601, 3601), (1, 86_000, 88_800), (2, 5, 5), (3, -10, 20), (3, 86_399, 88_199), (3, 90_000, 90_000)]
    assert found == expected


def test_session_quantiles_have_the_right_rank(spark, sf01):
    lengths = defaultdict(list)
    ratings = audience._ratings(spark, sf01)
    for user, ts in ratings.select("UserID", F.col("Timestamp").cast("long")).distinct().orderBy("UserID", "Timestamp").collect():
        own = lengths[user]
        if own and ts - own[-1][1] <= 1800:
            own[-1][1] = ts
        else:
            own.append([ts, ts])
    ordered = sorted(b - a for own in lengths.values() for a, b in own)
    slack = max(1, 0.0005 * len(ordered))
    for p, length in audience.run_session_length_distribution(spark, sf01).collect():
        first, last = ordered.index(length) + 1, len(ordered) - ordered[::-1].index(length)
        assert first - slack <= math.ceil(p * len(ordered)) <= last + slack


def test_recommendations_are_the_best_unrated_movies(spark):
    ratings = [(u, m, 1 + (m * 7 + u) % 5, "0") for u in range(1, 12) for m in range(1, 16) if (u * m) % 11 < u]
    ratings += [(99, m, 3, "0") for m in range(1, 15)]
    catalogue = lines(spark, [f"{m}::T::G" for m in range(1, 15)])
    found = defaultdict(list)
    rows = audience.recommend_movies(spark.createDataFrame(ratings, RATINGS), catalogue, n=4).orderBy("UserID", "rank").collect()
    scores = {r["MovieID"]: r["score"] for r in rows}
    for r in rows:
        assert r["rank"] == len(found[r["UserID"]]) + 1
        found[r["UserID"]].append(r["MovieID"])
    candidates = {m for _, m, _, _ in ratings} & set(range(1, 15))
    for user in {u for u, *_ in ratings}:
        free = candidates - {m for u, m, *_ in ratings if u == user}
        assert len(found[user]) == min(4, len(free)) and set(found[user]) <= free
        assert [scores[m] for m in found[user]] == sorted((scores[m] for m in found[user]), reverse=True)
        assert all(scores[m] <= scores[found[user][-1]] for m in free & scores.keys() - set(found[user]))
