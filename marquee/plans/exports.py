"""Exporting result tables as CSV, JSON or Parquet and reading them back.

These jobs exercise the writer's options the way a consumer sees them: the
delimiter and header of CSV, format names in any case, the single-file
switch and the save modes. Each writes to a fresh folder and returns what a
reader of that folder gets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.records import parse_movies, parse_ratings
from marquee.plans.analyses import GENRE_MOVIE_COUNTS_SQL, genre_movie_counts, user_rating_summary
from marquee.plans.sql import PARSED_MOVIES, with_views
from marquee.sources import landing, scratch
from marquee.sources.files import data_files, dealt, read_table, write_table


def export_and_read(spark: SparkSession, df: DataFrame, file_type: str, **options) -> DataFrame:
    """Write ``df`` to a fresh folder in the given format and read it back."""
    folder = scratch.new_folder(spark, "export")
    write_table(df, folder, file_type, "overwrite", **options)
    read_opts = {k: v for k, v in options.items() if k in ("delimiter", "header")}
    return read_table(spark, folder, file_type, **read_opts)


def file_count_report(spark: SparkSession, df: DataFrame, formats=("csv", "parquet", "json"), single_file: bool = True) -> DataFrame:
    """Per format: rows read back and data part files written."""
    parts = []
    for fmt in formats:
        folder = scratch.new_folder(spark, f"single-{fmt}")
        write_table(df, folder, fmt, "overwrite", single_file=single_file)
        rows = read_table(spark, folder, fmt).groupBy(F.lit(fmt).alias("format")).agg(F.count(F.lit(1)).alias("n_rows"))
        files = data_files(spark, folder).groupBy(F.lit(fmt).alias("format")).agg(F.count(F.lit(1)).alias("n_files"))
        parts.append(rows.join(files, "format"))
    return reduce(DataFrame.unionByName, parts)


def save_mode_sequence(spark: SparkSession, df: DataFrame, modes=("overwrite", "Overwrite", "APPEND", "ignore")) -> DataFrame:
    """Write ``df`` to one Parquet folder with each save mode in turn, then read it.

    A last write in error mode must fail and leave the files as they are.
    """
    folder = scratch.new_folder(spark, "save-modes")
    for mode in modes:
        write_table(df, folder, "parquet", mode)
    files = {tuple(row) for row in data_files(spark, folder).collect()}
    try:
        write_table(df, folder, "parquet", "Error")
    except AnalysisException:
        if {tuple(row) for row in data_files(spark, folder).collect()} == files:
            return spark.read.parquet(folder)
    raise RuntimeError(f"a write in error mode changed the existing folder {folder}")


# ---------------------------------------------------------------- runners


def run_sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    movies = parse_movies(landing.movie_lines(spark, data_dir))
    return export_and_read(spark, movies, "csv", delimiter="\t", header=True)


def run_sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = user_rating_summary(parse_ratings(landing.rating_lines(spark, data_dir)))
    return export_and_read(spark, summary, "PARQUET")


def run_sink_json(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = genre_movie_counts(parse_movies(landing.movie_lines(spark, data_dir)))
    return export_and_read(spark, counts, "Json")


def run_sink_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = dealt(parse_ratings(landing.rating_lines(spark, data_dir)))
    return file_count_report(spark, ratings)


def run_sink_save_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = genre_movie_counts(parse_movies(landing.movie_lines(spark, data_dir)))
    return save_mode_sequence(spark, counts)


# ---------------------------------------------------------------- SQL definitions (DuckDB)

# Title and Genres come back trimmed by the CSV writer; an empty value reads as null.
_TRIM = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
CSV_ROUND_TRIP_SQL = with_views(
    f"""
SELECT CAST(MovieID AS VARCHAR) AS MovieID, nullif(trim(Title, {_TRIM}), '') AS Title,
       nullif(trim(Genres, {_TRIM}), '') AS Genres
FROM movies
""",
    movies=PARSED_MOVIES,
)

SINGLE_FILE_COUNTS_SQL = """
SELECT format, n AS n_rows, CAST(1 AS BIGINT) AS n_files
FROM (VALUES ('csv'), ('parquet'), ('json')) v(format), (SELECT count(*) AS n FROM rating_lines)
"""

SAVE_MODE_SEQUENCE_SQL = f"SELECT * FROM ({GENRE_MOVIE_COUNTS_SQL}) UNION ALL SELECT * FROM ({GENRE_MOVIE_COUNTS_SQL})"
