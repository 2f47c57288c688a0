"""The individual steps of the analyses, each runnable on its own.

Parsing, projection, the ratings-movies join, the aggregations, de-duplication
and the scalar helpers (split, cast, explode, round) are exposed separately so
each can be checked in isolation against its SQL definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.records import (
    FIELD_DELIMITER,
    GENRE_DELIMITER,
    parse_movies,
    parse_ratings,
    parse_users,
    rating_fields,
    rating_line_reason,
)
from marquee.functions.text import round_half_up, split_literal
from marquee.plans.analyses import (
    count_and_mean,
    explode_genres,
    movie_scores,
    publish_user_summary,
)
from marquee.plans.sql import (
    CHECKED_INCOMING,
    PARSED_MOVIES,
    PARSED_RATINGS,
    PARSED_USERS,
    field,
    int_field,
    with_views,
)
from marquee.sources import landing


def _ratings(spark, data_dir):
    return parse_ratings(landing.rating_lines(spark, data_dir))


def _movies(spark, data_dir):
    return parse_movies(landing.movie_lines(spark, data_dir))


def join_ratings_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Inner equi-join on MovieID keeping one key column; repeats multiply."""
    return ratings.join(movies, "MovieID", "inner").select(
        "MovieID", "UserID", "Ratings", "Timestamp", "Title", "Genres"
    )


def genre_tokens(movie_lines: DataFrame) -> DataFrame:
    """Token count, first and last genre token per physical catalogue line."""
    lines = landing.physical_lines(movie_lines)
    genres = F.get(split_literal("line", FIELD_DELIMITER, 4), 2)
    tokens = split_literal(genres, GENRE_DELIMITER)
    return lines.select(
        "file_name",
        "line_no",
        F.when(genres.isNotNull(), F.size(tokens)).alias("n_tokens"),
        F.get(tokens, 0).alias("first_token"),
        F.when(genres.isNotNull(), F.element_at(tokens, -1)).alias("last_token"),
    )


def cast_rating_fields(lines: DataFrame) -> DataFrame:
    """Typed first four fields of each physical line, null where not convertible."""
    f = rating_fields("line")
    return landing.physical_lines(lines).select(
        "file_name",
        "line_no",
        f["UserID"].alias("user_id"),
        f["MovieID"].alias("movie_id"),
        f["Ratings"].alias("rating"),
        f["ts"].alias("ts"),
    )


def validate_rating_lines(lines: DataFrame) -> DataFrame:
    """Each physical line with ``is_valid`` and the first failed check."""
    reason = rating_line_reason("line")
    return landing.physical_lines(lines).select(
        "file_name", "line_no", reason.isNull().alias("is_valid"), reason.alias("reason")
    )


# ---------------------------------------------------------------- runners


def run_parse_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ratings(spark, data_dir)


def run_parse_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _movies(spark, data_dir)


def run_parse_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_users(landing.user_lines(spark, data_dir), keep=("file_name", "line_no"))


def run_project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    counted = _ratings(spark, data_dir).groupBy("UserID").agg(
        F.count("MovieID").alias("cnt"), F.avg("Ratings").alias("avg")
    )
    return publish_user_summary(counted, "cnt", "avg")


def run_join_ratings_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_ratings_movies(_ratings(spark, data_dir), _movies(spark, data_dir))


def run_agg_count_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_and_mean(_ratings(spark, data_dir), "UserID", "n", "mean_rating")


def run_agg_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_genres(_movies(spark, data_dir)).groupBy("Genre").agg(F.count("Title").alias("n"))


def run_agg_avg_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = movie_scores(_ratings(spark, data_dir), _movies(spark, data_dir), scale=None).drop("exact")
    return scored.withColumnRenamed("AverageRating", "mean_rating")


def run_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    distinct_movies = _movies(spark, data_dir).select("MovieID", "Title", "Genres").distinct()
    return explode_genres(distinct_movies, distinct_tokens=True)


def run_fn_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_tokens(landing.movie_lines(spark, data_dir))


def run_fn_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_rating_fields(landing.incoming_rating_lines(spark, data_dir))


def run_fn_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_genres(_movies(spark, data_dir))


def run_fn_round(spark: SparkSession, data_dir: str) -> DataFrame:
    means = count_and_mean(_ratings(spark, data_dir), "MovieID", "n", "mean_rating")
    return means.select("MovieID", "mean_rating", round_half_up("mean_rating", 0).alias("rounded"))


def run_validate_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_rating_lines(landing.incoming_rating_lines(spark, data_dir))


# ---------------------------------------------------------------- SQL definitions (DuckDB)

PARSED_RATINGS_SQL = PARSED_RATINGS
PARSED_MOVIES_SQL = PARSED_MOVIES
PARSED_USERS_SQL = PARSED_USERS

USER_SUMMARY_PROJECTION_SQL = with_views(
    """
SELECT UserID, cnt AS No_of_Movies, round(avg, 0) AS Average_Rating
FROM (SELECT UserID, count(MovieID) AS cnt, avg(Ratings) AS avg FROM ratings GROUP BY UserID)
""",
    ratings=PARSED_RATINGS,
)

RATINGS_MOVIES_JOIN_SQL = with_views(
    "SELECT MovieID, UserID, Ratings, Timestamp, Title, Genres FROM ratings JOIN movies USING (MovieID)",
    ratings=PARSED_RATINGS,
    movies=PARSED_MOVIES,
)

USER_COUNT_MEAN_SQL = with_views(
    "SELECT UserID, count(MovieID) AS n, avg(Ratings) AS mean_rating FROM ratings GROUP BY UserID",
    ratings=PARSED_RATINGS,
)

GENRE_TOKEN_TITLE_COUNTS_SQL = with_views(
    "SELECT Genre, count(Title) AS n FROM (SELECT Title, unnest(string_split(Genres, '|')) AS Genre FROM movies) GROUP BY Genre",
    movies=PARSED_MOVIES,
)

MOVIE_TITLE_MEANS_SQL = with_views(
    "SELECT MovieID, Title, avg(Ratings) AS mean_rating FROM ratings JOIN movies USING (MovieID) GROUP BY MovieID, Title",
    ratings=PARSED_RATINGS,
    movies=PARSED_MOVIES,
)

DISTINCT_GENRE_ROWS_SQL = with_views(
    "SELECT DISTINCT MovieID, Title, Genres, unnest(string_split(Genres, '|')) AS Genre FROM movies",
    movies=PARSED_MOVIES,
)

GENRE_SPLIT_SQL = f"""
SELECT file_name, line_no,
       CAST(len(string_split(g, '|')) AS INTEGER) AS n_tokens,
       string_split(g, '|')[1] AS first_token,
       string_split(g, '|')[-1] AS last_token
FROM (SELECT DISTINCT file_name, line_no, {field(3)} AS g FROM movie_lines)
"""

INCOMING_FIELD_CASTS_SQL = f"""
SELECT file_name, line_no,
       {int_field(field(1))} AS user_id,
       {int_field(field(2))} AS movie_id,
       {int_field(field(3))} AS rating,
       {int_field(field(4), 'BIGINT')} AS ts
FROM (SELECT DISTINCT file_name, line_no, line FROM incoming_rating_lines)
"""

EXPLODED_GENRES_SQL = with_views(
    "SELECT MovieID, Title, Genres, unnest(string_split(Genres, '|')) AS Genre FROM movies",
    movies=PARSED_MOVIES,
)

MOVIE_MEAN_ROUNDED_SQL = with_views(
    "SELECT MovieID, avg(Ratings) AS mean_rating, round(avg(Ratings), 0) AS rounded FROM ratings GROUP BY MovieID",
    ratings=PARSED_RATINGS,
)

RATING_LINE_CHECKS_SQL = with_views(
    "SELECT file_name, line_no, reason IS NULL AS is_valid, reason FROM checked",
    checked=CHECKED_INCOMING,
)
