"""Streaming jobs: restart from checkpoints, idempotent sinks, late rows."""

from __future__ import annotations

import datetime as dt

import pytest

from marquee.functions.records import parse_movies, parse_ratings
from marquee.plans import pipelines
from marquee.plans.analyses import top_rated_movies, user_rating_summary
from marquee.sources import landing
from marquee.sources.files import data_files
from marquee.streaming import jobs
from tests.helpers import same_rows, spark_rows

UTC = dt.timezone.utc


def land_in_steps(spark, table, folder, start, steps=3):
    arrivals = sorted(r[0] for r in table.select("arrived_at").distinct().collect())
    size = max(1, -(-len(arrivals) // steps))
    for i in range(0, len(arrivals), size):
        lo, hi = arrivals[i], arrivals[min(i + size, len(arrivals)) - 1]
        table.where(table.arrived_at.between(lo, hi)).write.mode("append").parquet(folder)
        q = start(jobs.landed_stream(spark, folder))
        q.awaitTermination()
        assert q.exception() is None


def test_user_summary_and_ranking_streams_equal_batch(spark, sf001, tmp_folder):
    table = landing.rating_lines(spark, sf001)
    src, out, ck = tmp_folder + "/src", tmp_folder + "/out", tmp_folder + "/ck"
    land_in_steps(spark, table, src, lambda s: jobs.start_user_summary(s, out, ck))
    expected = spark_rows(user_rating_summary(parse_ratings(table)))
    assert same_rows(spark_rows(jobs.user_summary(spark, out)), expected)

    # A rerun on the same checkpoint with nothing new changes nothing.
    jobs.start_user_summary(jobs.landed_stream(spark, src), out, ck).awaitTermination()
    assert same_rows(spark_rows(jobs.user_summary(spark, out)), expected)

    src2, out2, ck2 = tmp_folder + "/src2", tmp_folder + "/out2", tmp_folder + "/ck2"
    land_in_steps(spark, table, src2, lambda s: jobs.start_movie_totals(s, out2, ck2), steps=4)
    movies = landing.movie_lines(spark, sf001)
    got = jobs.movie_ranking(spark, out2, movies)
    expected_ranking = spark_rows(top_rated_movies(parse_ratings(table), parse_movies(movies)))
    assert same_rows(spark_rows(got), expected_ranking)

    src3, out3, ck3 = tmp_folder + "/src3", tmp_folder + "/out3", tmp_folder + "/ck3"
    land_in_steps(spark, table, src3, lambda s: jobs.start_movie_ranking(s, movies, out3, ck3), steps=3)
    assert same_rows(spark_rows(jobs.current_ranking(spark, out3)), expected_ranking)


def test_bad_line_stops_the_stream(spark, tmp_folder):
    # Made-up landed lines; the second file holds a malformed rating.
    rows = [("a.dat", 1, dt.datetime(2020, 1, 1, tzinfo=UTC), "1::2::3::100"), ("b.dat", 1, dt.datetime(2020, 1, 2, tzinfo=UTC), "1::2::x::100")]
    table = spark.createDataFrame(rows, jobs.LANDED_SCHEMA)
    src = tmp_folder + "/src"
    table.write.parquet(src)
    q = jobs.start_user_summary(jobs.landed_stream(spark, src), tmp_folder + "/o", tmp_folder + "/c")
    with pytest.raises(Exception):
        q.awaitTermination()


def brute_hourly(rows):
    """Reference computation over (arrived_at, line) rows, one per position."""
    valid = []
    for arrived, line in rows:
        f = line.split("::")
        if len(f) < 4:
            continue
        try:
            u, m, r, t = (int(x.strip(" \t\r")) for x in f[:4])
        except ValueError:
            continue
        if 1 <= u <= 2**31 - 1 and 1 <= m <= 2**31 - 1 and 1 <= r <= 5:
            valid.append((arrived, r, t))
    out = {}
    for arrived, r, t in valid:
        earlier = [e for a, _, e in valid if a < arrived]
        wm = max(earlier) - 86400 if earlier else None
        late = wm is not None and t < wm
        w = t // 3600 * 3600
        n, nl, s = out.get(w, (0, 0, 0))
        out[w] = (n + (not late), nl + late, s + (0 if late else r))
    return {w: (n, nl, (s / n) if n else None) for w, (n, nl, s) in out.items()}


def test_hourly_counts_with_late_rows(spark, tmp_folder):
    base = 1_600_000_000
    day = 86400
    # Made-up feed: on-time rows, rows late by more than a day, a duplicate
    # file listing and malformed lines, over several arrivals.
    feed = []
    for k in range(6):
        arrived = dt.datetime.fromtimestamp(base + k * day, UTC)
        for j in range(5):
            feed.append((f"in-{k}.dat", j + 1, arrived, f"{j + 1}::{k + 1}::{(j % 5) + 1}::{base + k * day - j * 1800}"))
        feed.append((f"in-{k}.dat", 6, arrived, f"9::9::4::{base + k * day - 3 * day}"))
        feed.append((f"in-{k}.dat", 7, arrived, "header::line::x::y"))
    feed += [r for r in feed if r[0] == "in-2.dat"]
    table = spark.createDataFrame(feed, jobs.LANDED_SCHEMA)
    state, closed, ck, src = (tmp_folder + x for x in ("/state", "/closed", "/ck", "/src"))
    land_in_steps(spark, table, src, lambda s: jobs.start_hourly_counts(s, state, closed, ck), steps=3)
    got = {int(r[0].replace(tzinfo=UTC).timestamp()): (r[1], r[2], r[3]) for r in jobs.hourly_counts(spark, state, closed).collect()}
    physical = {(f, n): (a, l) for f, n, a, l in feed}
    assert got == brute_hourly(list(physical.values()))
    assert any(v[1] > 0 for v in got.values())


def test_hourly_counts_when_files_come_one_by_one(spark, tmp_folder):
    # Made-up feed: two files of one arrival, the first of which is listed again later.
    base = 1_600_000_000
    first, second = (dt.datetime.fromtimestamp(base + k * 86400, UTC) for k in (0, 3))
    files = [
        [("a.dat", 1, first, f"1::1::5::{base}")],
        [("b.dat", 1, second, f"2::1::4::{base + 3 * 86400}")],
        [("c.dat", 1, second, f"3::1::3::{base + 3600}"), ("c.dat", 2, second, f"3::2::2::{base - 2 * 86400}")],
        [("b.dat", 1, second, f"2::1::4::{base + 3 * 86400}")],
        [("a.dat", 1, first, f"1::1::5::{base}")],
    ]
    state, closed, ck, src = (tmp_folder + x for x in ("/state", "/closed", "/ck", "/src"))
    for rows in files:
        spark.createDataFrame(rows, jobs.LANDED_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        jobs.start_hourly_counts(jobs.landed_stream(spark, src), state, closed, ck).awaitTermination()
    got = {int(r[0].replace(tzinfo=UTC).timestamp()): (r[1], r[2], r[3]) for r in jobs.hourly_counts(spark, state, closed).collect()}
    assert got == brute_hourly([(row[2], row[3]) for rows in files[:3] for row in rows])


def test_ingest_stream_lands_each_line_once(spark, sf001, tmp_folder):
    table = landing.incoming_rating_lines(spark, sf001)
    root, ck, src = tmp_folder + "/t", tmp_folder + "/ck", tmp_folder + "/src"
    land_in_steps(spark, table, src, lambda s: jobs.start_ingest(s, root, ck), steps=3)
    # Replaying the whole feed as a batch lands nothing new.
    pipelines.ingest_incoming_ratings(spark, table, root)
    good = pipelines.ingested_ratings(spark, root)
    bad = pipelines.quarantined_lines(spark, root)
    positions = table.select("file_name", "line_no").distinct().count()
    assert good.count() + bad.count() == positions
    assert good.select("file_name", "line_no").distinct().count() == good.count()
    assert bad.where("reason IS NULL").count() == 0


def test_upsert_is_idempotent(spark, sf001, tmp_folder):
    root = tmp_folder + "/latest"
    base = pipelines.base_ratings_with_positions(landing.rating_lines(spark, sf001))
    pipelines.upsert_latest_ratings(spark, root, base)
    updates = pipelines.valid_incoming(landing.incoming_rating_lines(spark, sf001))
    pipelines.upsert_latest_ratings(spark, root, updates)
    once = spark_rows(pipelines.read_latest_ratings(spark, root))
    pipelines.upsert_latest_ratings(spark, root, updates)
    again = spark_rows(pipelines.read_latest_ratings(spark, root))
    assert same_rows(once, again)
    assert len({(r[0], r[1]) for r in once}) == len(once)


def test_a_batch_replaces_itself_and_no_other(spark, tmp_folder):
    root = tmp_folder + "/latest"
    at = dt.datetime(2020, 1, 1, tzinfo=UTC)
    base = spark.createDataFrame(
        [(u, m, 3, 100, at, "base.dat", u * 100 + m) for u in range(1, 40) for m in range(1, 6)],
        "UserID INT, MovieID INT, Ratings INT, Timestamp BIGINT, arrived_at TIMESTAMP, file_name STRING, line_no BIGINT",
    )
    files = lambda: {r["path"] for r in data_files(spark, root).collect()}
    pipelines.upsert_latest_ratings(spark, root, base, "base")
    before = files()
    for rating in (1, 5):
        update = spark.createDataFrame([(7, 2, rating, 200, at, "new.dat", 1)], base.schema)
        pipelines.upsert_latest_ratings(spark, root, update, "new")
        assert before < files() and len(files()) == len(before) + 1
    rows = {(r[0], r[1]): (r[2], r[3]) for r in pipelines.read_latest_ratings(spark, root).collect()}
    assert len(rows) == 39 * 5 and rows[(7, 2)] == (5, 200) and rows[(7, 3)] == (3, 100)


def test_summary_merge_applies_each_line_once(spark, tmp_folder):
    from marquee.functions.records import parse_ratings

    # Made-up rating lines in two small files.
    rows = [("a.dat", 1, "1::1::5::1"), ("a.dat", 2, "1::2::3::2"), ("b.dat", 1, "2::1::4::3"), ("b.dat", 2, "1::3::4::4")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    batch = parse_ratings(df, keep=("file_name", "line_no"))
    root = tmp_folder + "/summary"
    pipelines.merge_user_summary(spark, root, batch.where("file_name = 'a.dat' AND line_no = 1"))
    pipelines.merge_user_summary(spark, root, batch)
    pipelines.merge_user_summary(spark, root, batch)
    got = spark_rows(pipelines.summary_state(spark, root))
    assert same_rows(got, [(1, 3, 12, 4.0), (2, 1, 4, 4.0)])
