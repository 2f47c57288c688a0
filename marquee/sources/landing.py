"""The landed tables: raw lines exactly as the files arrived.

Each table holds one row per physical line with ``file_name``, ``line_no`` and
``line`` (rating tables also ``arrived_at``). A file listed twice repeats all
of its rows; rows equal in (``file_name``, ``line_no``) are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATING_LINES = "rating_lines"
INCOMING_RATING_LINES = "incoming_rating_lines"
MOVIE_LINES = "movie_lines"
USER_LINES = "user_lines"


def table_path(data_dir: str, name: str) -> str:
    """Path of a landed table stored as ``<data_dir>/<name>.parquet``."""
    return data_dir.rstrip("/") + "/" + name + ".parquet"


def landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table from its Parquet copy."""
    return spark.read.parquet(table_path(data_dir, name))


def rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed(spark, data_dir, RATING_LINES)


def incoming_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed(spark, data_dir, INCOMING_RATING_LINES)


def movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed(spark, data_dir, MOVIE_LINES)


def user_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed(spark, data_dir, USER_LINES)


def physical_lines(lines: DataFrame) -> DataFrame:
    """One row per physical line: copies of a file listed twice collapse.

    Rows that agree on (``file_name``, ``line_no``) agree on every column, so
    ``distinct`` is exact, and it can aggregate by hash.
    """
    return lines.distinct()
