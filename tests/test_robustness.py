"""Rare inputs: odd line ends, means that are almost equal, times far away, files that land in parts."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from marquee.functions.records import parse_ratings, rating_line_reason
from marquee.plans import pipelines
from marquee.plans.analyses import top_rated_movies
from marquee.plans.reports import movie_running_average, rating_day
from marquee.sources.files import read_table, write_table


@pytest.mark.parametrize("end", ["\u0085", "\u2028", "\u2029"])
def test_line_separators_are_no_part_of_an_integer(spark, end):
    lines = spark.createDataFrame([("1::2::3::100" + end,)], "line string")
    assert lines.select(rating_line_reason("line")).first()[0] == "bad_integer"
    with pytest.raises(Exception, match="malformed rating line"):
        parse_ratings(lines).collect()


def test_csv_values_keep_a_final_carriage_return(spark, tmp_folder):
    rows = spark.createDataFrame([("Drama\r", "1"), ("Comedy", "2\r")], "a string, b string")
    write_table(rows, tmp_folder + "/csv", "csv", header=True, ignoreTrailingWhiteSpace=False)
    back = read_table(spark, tmp_folder + "/csv", "csv", header=True)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))


def test_means_that_are_equal_only_as_doubles_rank_apart(spark, monkeypatch):
    # Sums as large as these stand for hundreds of millions of ratings of one movie.
    n = 300_000_000
    totals = spark.createDataFrame([(1, n, n * 4 + 1), (2, n + 1, (n + 1) * 4 + 1), (3, 2, 7), (4, 4, 14)], "MovieID int, n long, total long")
    monkeypatch.setattr("marquee.plans.analyses.movie_rating_totals", lambda ratings: ratings)
    movies = spark.createDataFrame([(i, f"Film {i}", "") for i in range(1, 5)], "MovieID int, Title string, Genres string")
    ranked = top_rated_movies(totals, movies, scale=None)
    assert {r["MovieID"]: r["dense_rank"] for r in ranked.collect()} == {1: 1, 2: 2, 3: 3, 4: 3}
    assert ranked.columns == ["MovieID", "Title", "AverageRating", "dense_rank"]


def test_microseconds_taken_for_seconds_are_a_far_day(spark):
    rows = [(1, 1, 4, "978300760"), (2, 1, 2, "978300760000000"), (3, 1, 2, str(3 * 10**11))]
    ratings = spark.createDataFrame(rows, "UserID int, MovieID int, Ratings int, Timestamp string")
    days = ratings.select("UserID", F.unix_date(rating_day()).alias("day")).orderBy("UserID").collect()
    assert [r["day"] for r in days] == [978300760 // 86400, 2**31 - 1, 3 * 10**11 // 86400]
    first = movie_running_average(ratings).where(F.col("day") < "2100-01-01").first()
    assert (first["day"], first["n_to_date"], first["mean_to_date"]) == (datetime.date(2000, 12, 31), 1, 4.0)


def test_a_file_landing_in_parts_and_again_lands_every_line_once(spark, tmp_folder):
    at = datetime.datetime(2024, 1, 1)
    lines = spark.createDataFrame(
        [("a.dat", i, at, f"{i}::1::5::100" if i % 3 else "bad") for i in range(1, 11)],
        "file_name string, line_no long, arrived_at timestamp, line string",
    )
    for part in (lines.where("line_no <= 5"), lines.where("line_no > 4"), lines):
        pipelines.ingest_incoming_ratings(spark, part, tmp_folder)
    # A write that was cut short leaves its rows in the writer's hidden staging folder.
    lines.write.parquet(tmp_folder + "/.spark-staging-cut/batch=4")
    good, bad = pipelines.ingested_ratings(spark, tmp_folder), pipelines.quarantined_lines(spark, tmp_folder)
    assert sorted(r["line_no"] for r in good.collect()) == [1, 2, 4, 5, 7, 8, 10]
    assert sorted(r["line_no"] for r in bad.collect()) == [3, 6, 9]
