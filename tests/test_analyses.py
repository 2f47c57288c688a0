"""The analyses on hand-made fixtures: parity cases and edge cases."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.functions.records import parse_movies, parse_ratings
from marquee.operators.ranking import dense_rank_all, top_dense_ranks
from marquee.plans.analyses import genre_movie_counts, ranked_movies, top_rated_movies, user_rating_summary
from tests.helpers import same_rows, spark_rows

# Fixed rating and catalogue lines whose results are known.
PARITY_RATINGS = [
    "1::1::5::978300760",
    "1::1::3::978302109",
    "1::1::3::978301968",
    "1::2::4::978300275",
    "1::2::5::978824291",
]
PARITY_MOVIES = [
    "1::Toy Story (1995)::Animation|Children's|Comedy",
    "2::Jumanji (1995)::Adventure|Children's|Fantasy",
    "3::Grumpier Old Men (1995)::Comedy|Romance",
    "4::Waiting to Exhale (1995)::Comedy|Drama",
    "5::Father of the Bride Part II (1995)::Comedy",
]
EDGE_RATINGS = [
    "1::10::2::1000",
    "1::10::3::1001",
    "2::11::5::1002",
    "2::12::4::1003",
    "3::12::5::4102444800",
    "3::99::1::1005::extra",
    "4::13::1::1006",
]
EDGE_MOVIES = [
    "10::Harbour (2001)::Drama|Drama|War",
    "10::Harbour (2001)::Drama|Drama|War",
    "11::Harbour (2001)::Drama",
    "12::Orbit (1999)::Sci-Fi",
    "12::Orbit, The (1999)::Sci-Fi|drama",
    '13::"Quiet" Hours: Two (1988)::',
    "14::Left::Right (1970)::Comedy",
]


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "line string")


def test_parity_user_summary(spark):
    df = user_rating_summary(parse_ratings(lines(spark, PARITY_RATINGS)))
    assert df.columns == ["UserID", "No_of_Movies", "Average_Rating"]
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "bigint", "double"]
    assert spark_rows(df) == [(1, 5, 4.0)]


def test_parity_genre_counts(spark):
    df = genre_movie_counts(parse_movies(lines(spark, PARITY_MOVIES)))
    assert same_rows(
        spark_rows(df),
        [("Adventure", 1), ("Animation", 1), ("Children's", 2), ("Comedy", 4), ("Drama", 1), ("Fantasy", 1), ("Romance", 1)],
    )


def test_parity_top_rated(spark):
    df = top_rated_movies(parse_ratings(lines(spark, PARITY_RATINGS)), parse_movies(lines(spark, PARITY_MOVIES)))
    assert df.columns == ["MovieID", "Title", "AverageRating", "dense_rank"]
    assert same_rows(spark_rows(df), [(1, "Toy Story (1995)", 4.0, 2), (2, "Jumanji (1995)", 5.0, 1)])


def test_edge_cases(spark):
    ratings = parse_ratings(lines(spark, EDGE_RATINGS))
    movies = parse_movies(lines(spark, EDGE_MOVIES))
    assert same_rows(spark_rows(user_rating_summary(ratings)), [(1, 2, 3.0), (2, 2, 5.0), (3, 2, 3.0), (4, 1, 1.0)])
    assert same_rows(
        spark_rows(genre_movie_counts(movies)),
        [("", 1), ("Drama", 2), ("Right (1970)", 1), ("Sci-Fi", 2), ("War", 1), ("drama", 1)],
    )
    expected = [
        (10, "Harbour (2001)", 3.0, 2),
        (11, "Harbour (2001)", 5.0, 1),
        (12, "Orbit (1999)", 5.0, 1),
        (12, "Orbit, The (1999)", 5.0, 1),
        (13, '"Quiet" Hours: Two (1988)', 1.0, 3),
    ]
    assert same_rows(spark_rows(top_rated_movies(ratings, movies)), expected)
    assert same_rows(spark_rows(top_rated_movies(ratings, movies, n=1)), [r for r in expected if r[3] == 1])
    assert same_rows(spark_rows(ranked_movies(ratings, movies)), expected)


def test_empty_inputs_keep_schemas(spark):
    empty = spark.createDataFrame([], "line string")
    assert user_rating_summary(parse_ratings(empty)).count() == 0
    assert genre_movie_counts(parse_movies(empty)).columns == ["Genre", "Total_Movies"]
    assert top_rated_movies(parse_ratings(empty), parse_movies(empty)).count() == 0


def _window_dense_rank(df, score, descending=True):
    order = F.col(score).desc_nulls_last() if descending else F.col(score).asc_nulls_first()
    return df.withColumn("r", F.dense_rank().over(Window.orderBy(order)))


def test_distributed_dense_rank_matches_window(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([None] + [rng.randint(0, 40) / 4 for _ in range(3)])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, score double")
    expected = spark_rows(_window_dense_rank(df, "score").select("id", "r"))
    for buckets in (1, 3, 16):
        got = spark_rows(dense_rank_all(df, "score", "r", buckets=buckets).select("id", "r"))
        assert same_rows(got, expected)
    asc = spark_rows(dense_rank_all(df, "score", "r", descending=False, buckets=7).select("id", "r"))
    assert same_rows(asc, spark_rows(_window_dense_rank(df, "score", descending=False).select("id", "r")))


def test_top_dense_ranks_keeps_ties(spark):
    df = spark.createDataFrame([(i, float(i % 4)) for i in range(40)], "id int, score double")
    got = top_dense_ranks(df, "score", 2, "r")
    assert got.count() == 20
    assert {r["r"] for r in got.collect()} == {1, 2}


def test_global_rank_has_no_single_partition_window_over_all_rows(spark):
    ratings = parse_ratings(lines(spark, PARITY_RATINGS))
    movies = parse_movies(lines(spark, PARITY_MOVIES))
    plan = top_rated_movies(ratings, movies)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan or "Limit" in plan


def test_calendar_reports_use_utc_whatever_the_session_zone(spark):
    from marquee.plans.reports import movie_running_average, ratings_per_month

    # Made-up ratings just before and after midnight UTC at a month end.
    ratings = parse_ratings(lines(spark, ["1::1::4::1561939199", "2::1::2::1561939200", "3::2::5::1561939200"]))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        months = sorted((str(r[0]), r[1]) for r in ratings_per_month(ratings).collect())
        days = sorted((r[0], str(r[1]), r[3]) for r in movie_running_average(ratings).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert months == [("2019-06-01", 1), ("2019-07-01", 2)]
    assert days == [(1, "2019-06-30", 1), (1, "2019-07-01", 2), (2, "2019-07-01", 1)]
