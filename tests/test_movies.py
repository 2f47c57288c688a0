"""Merged movies, fair scores, rating features and replayed lines on rows built here."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.plans import movies, pipelines

RATINGS = "UserID int, MovieID int, Ratings int, Timestamp string"
MOVIES = "MovieID int, Title string, Genres string"
LINES = "file_name string, line_no long, arrived_at timestamp, line string"


def lines(spark, texts):
    return spark.createDataFrame([("f.dat", i, None, t) for i, t in enumerate(texts)], LINES)


def test_titles_merge_movies_through_chains(spark):
    catalogue = [(5, "Up  (2009)", "A"), (3, " up (2009)", "B"), (3, "Above", "B"), (9, "ABOVE ", ""), (4, "", ""), (2, " ", ""), (7, "Up, (2009)", "")]
    ratings = [(1, 5, 4, "0"), (1, 9, 1, "0"), (2, 3, 4, "0"), (2, 3, 4, "0"), (2, 99, 1, "0"), (3, 4, 2, "0")]
    found = movies.merged_movies(spark.createDataFrame(catalogue, MOVIES), spark.createDataFrame(ratings, RATINGS))
    assert sorted(map(tuple, found.collect())) == [
        (2, [2], 0, 0, None), (3, [3, 5, 9], 4, 2, 3.25), (4, [4], 1, 1, 2.0), (7, [7], 0, 0, None)
    ]


@pytest.mark.parametrize("penalty", [0.5, 5.0])
def test_fair_scores_equal_the_dense_solution(spark, penalty):
    """Two groups of users and movies that never meet, one of them harsh, and a repeated rating."""
    rng = np.random.default_rng(3)
    rated = {(u, m): int(rng.integers(1, 4 + u % 2)) for u in range(30) for m in range(12) if (u < 15) == (m < 5) and rng.random() < 0.7}
    rows = [(u, m, r, "0") for (u, m), r in rated.items()]
    first = next(iter(rated))
    rows.append((*first, 5, "1"))
    rated[first] = (rated[first] + 5) / 2
    # Columns: the level, 30 users, 12 movies; below them one row per penalised offset.
    design = np.zeros((len(rated), 43))
    for i, (u, m) in enumerate(rated):
        design[i, [0, 1 + u, 31 + m]] = 1
    design = np.vstack([design, np.eye(43)[1:] * penalty**0.5])
    exact = np.linalg.lstsq(design, np.array([*rated.values()] + [0] * 42), rcond=None)[0]
    found = movies.fair_movie_scores(spark.createDataFrame(rows, RATINGS), penalty).collect()
    assert {r["MovieID"]: r["n_users"] for r in found} == {m: sum(k[1] == m for k in rated) for _, m in rated}
    assert all(abs(r["score"] - exact[0] - exact[31 + r["MovieID"]]) < 2e-5 for r in found)


def test_fair_scores_of_no_ratings_and_of_equal_ones(spark):
    assert movies.fair_movie_scores(spark.createDataFrame([], RATINGS)).count() == 0
    same = spark.createDataFrame([(u, m, 4, "0") for u in (1, 2) for m in (1, 2)], RATINGS)
    assert [round(r["score"], 9) for r in movies.fair_movie_scores(same).collect()] == [4.0, 4.0]


def test_replay_recovers_only_certain_lines(spark, tmp_folder):
    """The broken lines are made up for this test."""
    recovered = {
        "1,2,3,44": (1, 2, 3, 44), "1::2::3::1970-01-02T00:00:01": (1, 2, 3, 86_401), "1, 2 ,5, 1969-12-31T23:59:59 ,x": (1, 2, 5, -1),
    }
    stay = ["", "1,2,3", "1,2,3,4:,", "1::2,3,4", "1,2,6,4", "1::2::3::1970-02-30T00:00:00", "1::2::3::1970-01-02 00:00:01", "a,2,3,4", "1::2::3.0::4"]
    feed = lines(spark, [*recovered, *stay, "7::7::5::7"])
    root = tmp_folder + "/feed"
    pipelines.ingest_incoming_ratings(spark, feed, root)
    for _ in range(2):
        pipelines.replay_quarantined_ratings(spark, root)
        assert sorted(r["line"] for r in pipelines.quarantined_lines(spark, root).collect()) == sorted(stay)
        assert {tuple(r[2:]) for r in pipelines.recovered_ratings(spark, root).collect()} == set(recovered.values())
        assert pipelines.ingested_ratings(spark, root).count() == len(recovered) + 1
    pipelines.ingest_incoming_ratings(spark, feed, root)  # a feed that is sent again changes nothing
    assert pipelines.quarantined_lines(spark, root).count() == len(stay)
    assert pipelines.ingested_ratings(spark, root).count() == len(recovered) + 1
