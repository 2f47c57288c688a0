"""Strict parsing, lenient casts and line checks on small hand-made lines."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marquee.functions.records import parse_movies, parse_ratings, parse_users, rating_line_reason
from marquee.plans.steps import cast_rating_fields, genre_tokens, validate_rating_lines
from tests.helpers import same_rows, spark_rows


def lines_df(spark, lines, with_position=False):
    rows = [("f.dat", i + 1, l) for i, l in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    return df if with_position else df.select("line")


def test_ratings_parse_keeps_every_row_and_canonical_timestamp(spark):
    # Lines with padding, signs, zeros and extra fields; all but the first are made up.
    lines = ["1::1::5::978300760", " 0042 :: 7 ::3::0978300760\r", "3::12::5::4102444800::web::v2", "-1::+2::4::-0"]
    got = spark_rows(parse_ratings(lines_df(spark, lines)))
    assert got == [
        (1, 1, 5, "978300760"),
        (42, 7, 3, "978300760"),
        (3, 12, 5, "4102444800"),
        (-1, 2, 4, "0"),
    ]


# Deliberately malformed, made-up lines.
@pytest.mark.parametrize(
    "bad",
    [
        "1::10::4",
        "1::10::3.5::1000",
        "1::10::4::soon",
        "2147483648::10::4::1000",
        "UserID::MovieID::Rating::Timestamp",
        "",
        "1::10::4::99999999999999999999",
        "1_0::10::4::1000",
    ],
)
def test_bad_rating_line_fails_the_job(spark, bad):
    df = parse_ratings(lines_df(spark, ["1::1::5::978300760", bad]))
    with pytest.raises(PySparkException):
        df.collect()


def test_bad_unused_field_fails_even_when_pruned(spark):
    df = parse_ratings(lines_df(spark, ["1::1::5::978300760", "1::10::4::soon"]))
    with pytest.raises(PySparkException):
        df.select("UserID").groupBy("UserID").count().collect()
    with pytest.raises(PySparkException):
        df.count()


def test_movies_parse_exact_fields(spark):
    lines = [
        "10::Harbour (2001)::Drama|Drama|War",
        '13::"Quiet" Hours: Two (1988)::',
        "14::Left::Right (1970)::Comedy",
        " 15 ::  Padded  ::Drama ",
    ]
    got = spark_rows(parse_movies(lines_df(spark, lines)))
    assert got == [
        (10, "Harbour (2001)", "Drama|Drama|War"),
        (13, '"Quiet" Hours: Two (1988)', ""),
        (14, "Left", "Right (1970)"),
        (15, "  Padded  ", "Drama "),
    ]


# Deliberately malformed, made-up catalogue lines.
@pytest.mark.parametrize("bad", ["10::Only two", "x::Title::Drama", "", "99999999999::T::G"])
def test_bad_movie_line_fails(spark, bad):
    with pytest.raises(PySparkException):
        parse_movies(lines_df(spark, ["1::A (2000)::Drama", bad])).collect()


def test_users_parse_and_bad_line(spark):
    got = spark_rows(parse_users(lines_df(spark, ["1::F::1::10::48067", "2::::56::16::", "3::f::25::0::12345-6789::x"])))
    assert got == [(1, "F", 1, 10, "48067"), (2, "", 56, 16, ""), (3, "f", 25, 0, "12345-6789")]
    with pytest.raises(PySparkException):
        parse_users(lines_df(spark, ["1::F::1::10"])).collect()


def test_line_reasons_in_order(spark):
    # Made-up feed lines covering each check.
    lines = [
        "1::2::3::100",
        "",
        "   ",
        "1,2,3,100",
        "UserID::MovieID::Rating::Timestamp",
        "1::2::4.5::100",
        "1::2::four::100",
        "1::2::3::2019-01-01",
        "1::2::6::100",
        "0::2::3::100",
        "1::2::3::99999999999999999999",
        "9999999999::2::3::100",
        " 12 :: 40::3 ::100\r",
        "1::2::",
        "1::a2::3::4",
    ]
    got = spark_rows(lines_df(spark, lines).select(rating_line_reason("line")))
    assert [r[0] for r in got] == [
        None,
        "blank",
        "blank",
        "too_few_fields",
        "bad_integer",
        "bad_integer",
        "bad_integer",
        "bad_integer",
        "out_of_range",
        "out_of_range",
        "out_of_range",
        "out_of_range",
        None,
        "too_few_fields",
        "bad_integer",
    ]


def test_validate_and_cast_one_row_per_position(spark):
    lines = lines_df(spark, ["1::2::3::100", " 12 ::x::3::4", "5::6::7::8"], with_position=True)
    doubled = lines.unionByName(lines)
    checked = spark_rows(validate_rating_lines(doubled).orderBy("line_no"))
    assert checked == [("f.dat", 1, True, None), ("f.dat", 2, False, "bad_integer"), ("f.dat", 3, False, "out_of_range")]
    casts = spark_rows(cast_rating_fields(doubled).orderBy("line_no"))
    assert casts == [("f.dat", 1, 1, 2, 3, 100), ("f.dat", 2, 12, None, 3, 4), ("f.dat", 3, 5, 6, 7, 8)]


def test_genre_tokens_literal_pipe(spark):
    lines = lines_df(spark, ["1::A::Drama||War|", "2::B::", "3::C::|x", "4::only two"], with_position=True)
    got = spark_rows(genre_tokens(lines).orderBy("line_no"))
    assert got == [
        ("f.dat", 1, 4, "Drama", ""),
        ("f.dat", 2, 1, "", ""),
        ("f.dat", 3, 2, "", "x"),
        ("f.dat", 4, None, None, None),
    ]


def test_parse_runs_without_python_workers(spark):
    df = parse_ratings(lines_df(spark, ["1::1::5::1"])).groupBy("UserID").agg(F.count("*"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert same_rows(spark_rows(df), [(1, 1)])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_bad_lines_fail_with_or_without_ansi(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        # Deliberately malformed, made-up lines.
        for bad in ("1::10::3.5::1000", "2147483648::10::4::1000", "1::10::4"):
            with pytest.raises(PySparkException):
                parse_ratings(lines_df(spark, ["1::1::5::1", bad])).count()
        with pytest.raises(PySparkException):
            parse_movies(lines_df(spark, ["1::A::B", "x::A::B"])).count()
        assert parse_ratings(lines_df(spark, [" 7 ::8::5::9\r"])).collect()[0][:3] == (7, 8, 5)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
