"""File-to-file jobs: read landed lines, transform, write a result folder.

Inputs are raw ``::`` lines, either as text files (one record per line, the
form in which they land) or as a landed table with a ``line`` column. Every
job validates all lines inside its one write job: a bad line fails the job
and no output of that run is committed.
Outputs overwrite their folder as a whole, so a rerun after a stopped run
replaces any partial files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.records import (
    parse_movies,
    parse_ratings,
    parse_users,
    rating_line_reason,
    valid_rating_fields,
)
from marquee.functions.text import round_half_up, split_literal
from marquee.plans.analyses import genre_movie_counts, top_rated_movies, user_rating_summary
from marquee.plans.reports import current_users
from marquee.plans.sql import (
    CHECKED_INCOMING,
    INT_TEXT,
    PARSED_MOVIES,
    PARSED_RATING_POSITIONS,
    PARSED_USERS,
    WS,
    with_views,
)
from marquee.sources import batches, landing, scratch
from marquee.sources.files import read_lines, read_table, write_table

USER_SUMMARY_SCHEMA = "UserID INT, No_of_Movies BIGINT, Average_Rating DOUBLE"
GENRE_COUNTS_SCHEMA = "Genre STRING, Total_Movies BIGINT"

# CSV options that keep values exactly as written: no trimming on write, and a
# null marker that cannot be confused with an empty string (written as "").
CSV_EXACT_WRITE = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
CSV_EXACT_READ = {"nullValue": "\\N"}


def read_landed_lines(spark: SparkSession, path: str, file_type: str = "text") -> DataFrame:
    """Raw lines with a ``line`` column, from text files or a landed table."""
    if file_type.lower() == "text":
        return read_lines(spark, path).withColumnRenamed("value", "line")
    return spark.read.format(file_type.lower()).load(path)


# ---------------------------------------------------------------- the three jobs


def etl_user_rating_summary(rating_lines: DataFrame, output: str) -> None:
    """Per-user summary written as one comma-separated CSV file with a header."""
    summary = user_rating_summary(parse_ratings(rating_lines))
    write_table(summary, output, "csv", "overwrite", single_file=True, header=True, **CSV_EXACT_WRITE)


def etl_genre_movie_counts(movie_lines: DataFrame, output: str) -> None:
    """Distinct movie records per genre written as one headed CSV file."""
    counts = genre_movie_counts(parse_movies(movie_lines))
    write_table(counts, output, "csv", "overwrite", single_file=True, header=True, **CSV_EXACT_WRITE)


def etl_top_rated_movies(rating_lines: DataFrame, movie_lines: DataFrame, output: str, n: int = 100) -> None:
    """Best ``n`` dense ranks of rounded mean rating written as one Parquet file."""
    ranked = top_rated_movies(parse_ratings(rating_lines), parse_movies(movie_lines), n=n)
    write_table(ranked, output, "parquet", "overwrite", single_file=True)


def read_user_summary_csv(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "csv", header=True, schema=USER_SUMMARY_SCHEMA, **CSV_EXACT_READ)


def read_genre_counts_csv(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "csv", header=True, schema=GENRE_COUNTS_SCHEMA, **CSV_EXACT_READ)


# ---------------------------------------------------------------- typed tables


def etl_ratings_to_parquet(rating_lines: DataFrame, output: str) -> None:
    """Typed ratings, one row per line, Timestamp as canonical decimal text."""
    write_table(parse_ratings(rating_lines), output, "parquet", "overwrite")


def movies_table(movie_lines: DataFrame) -> DataFrame:
    """Distinct (MovieID, Title, Genres) with the genre list split in order."""
    movies = parse_movies(movie_lines).distinct()
    return movies.select("MovieID", "Title", "Genres", split_literal("Genres", "|").alias("genre_list"))


def etl_movies_to_parquet(movie_lines: DataFrame, output: str) -> None:
    write_table(movies_table(movie_lines), output, "parquet", "overwrite")


def users_table(user_lines: DataFrame) -> DataFrame:
    """One row per user from the winning demographic line, Gender as written."""
    users = parse_users(user_lines, keep=("file_name", "line_no"))
    return current_users(users).select("UserID", "Gender", "Age", "Occupation", "Zip")


def etl_users_to_parquet(user_lines: DataFrame, output: str) -> None:
    write_table(users_table(user_lines), output, "parquet", "overwrite")


# ---------------------------------------------------------------- incoming feed


def classify_incoming(lines: DataFrame) -> DataFrame:
    """Each physical incoming line once, with its typed fields and reason."""
    physical = landing.physical_lines(lines)
    f = valid_rating_fields("line")
    return physical.select(
        "file_name",
        "line_no",
        "arrived_at",
        "line",
        rating_line_reason("line").alias("reason"),
        f["UserID"].alias("UserID"),
        f["MovieID"].alias("MovieID"),
        f["Ratings"].alias("Ratings"),
        f["Timestamp"].alias("Timestamp"),
    )


def valid_incoming(lines: DataFrame) -> DataFrame:
    """Valid physical lines as typed ratings with their position and arrival."""
    c = classify_incoming(lines)
    return c.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "arrived_at", "UserID", "MovieID", "Ratings", "Timestamp"
    )


INGESTED_COLUMNS = ["file_name", "line_no", "UserID", "MovieID", "Ratings", "Timestamp"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]
ISO_MOMENT = r"^[ \t\r]*([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})[ \t\r]*\z"


def ingest_incoming_ratings(spark: SparkSession, lines: DataFrame, root: str, batch: str | int | None = None) -> None:
    """Land incoming lines as one batch, valid or quarantined with a reason.

    Valid and invalid lines become visible together. A line that several
    batches hold, as when a file is listed again, counts once on reading.
    """
    valid = F.col("reason").isNull()
    rows = classify_incoming(lines).select(
        "file_name",
        "line_no",
        *[F.when(valid, F.col(c)).alias(c) for c in ("UserID", "MovieID", "Ratings", "Timestamp")],
        F.when(~valid, F.col("line")).alias("line"),
        "reason",
    )
    batches.write_batch(rows, root, batch)


def ingested_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The typed ratings landed so far."""
    rows = batches.read_batches(spark, root).where("reason IS NULL")
    return rows.select(*INGESTED_COLUMNS).dropDuplicates(["file_name", "line_no"])


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """The invalid lines landed so far and not recovered, with the first reason each failed."""
    rows = batches.read_batches(spark, root).where("reason IS NOT NULL")
    lines = rows.select(*QUARANTINE_COLUMNS).dropDuplicates(["file_name", "line_no"])
    return lines.join(recovered_ratings(spark, root), ["file_name", "line_no"], "left_anti")


def recovered_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The ratings that came from repaired lines: they alone keep their line without a reason against it."""
    rows = batches.read_batches(spark, root).where("reason IS NULL AND line IS NOT NULL")
    return rows.select(*INGESTED_COLUMNS).dropDuplicates(["file_name", "line_no"])


def repaired_line(line: Column) -> Column:
    """A rating line with the repairs whose meaning is certain; its fields after the fourth are left out.

    Commas part the fields of a line without ``::``, and a date and time in the
    fourth field, taken as UTC, becomes seconds since 1970.
    """
    parts = F.when(line.contains("::"), split_literal(line, "::", 5)).otherwise(split_literal(line, ",", 5))
    moment = F.regexp_extract(F.get(parts, 3), ISO_MOMENT, 1)
    seconds = F.unix_seconds(F.when(moment != "", F.concat(moment, F.lit("Z"))).try_cast("timestamp"))
    return F.concat_ws("::", F.slice(parts, 1, 3), F.coalesce(seconds.cast("string"), F.get(parts, 3)))


def replay_quarantined_ratings(spark: SparkSession, root: str) -> None:
    """Add the ratings of quarantined lines that are valid once repaired; the others stay in quarantine.

    The recovered ratings are one new batch, which also takes their lines out
    of the quarantine. A second replay finds none of them there.
    """
    lines = quarantined_lines(spark, root)
    repaired = lines.withColumn("repaired", repaired_line(F.col("line"))).where(rating_line_reason("repaired").isNull())
    fields = [c.alias(name) for name, c in valid_rating_fields("repaired").items()]
    batches.write_batch(repaired.select("file_name", "line_no", *fields, "line", F.lit(None).cast("string").alias("reason")), root)


def quarantine_summary(lines: DataFrame) -> DataFrame:
    """Invalid physical lines per incoming file and first failed check."""
    c = classify_incoming(lines)
    return c.where(F.col("reason").isNotNull()).groupBy("file_name", "reason").agg(
        F.count(F.lit(1)).alias("n_lines")
    )


LATEST_COLUMNS = ["UserID", "MovieID", "Ratings", "Timestamp", "arrived_at", "file_name", "line_no"]


def latest_ratings(rows: DataFrame) -> DataFrame:
    """One row per (UserID, MovieID): greatest Timestamp, then later arrival,
    then greater file name, then greater line number."""
    best = rows.groupBy("UserID", "MovieID").agg(
        F.max(
            F.struct(
                F.col("Timestamp").alias("Timestamp"),
                F.col("arrived_at").alias("arrived_at"),
                F.col("file_name").alias("file_name"),
                F.col("line_no").alias("line_no"),
                F.col("Ratings").alias("Ratings"),
            )
        ).alias("k")
    )
    return best.select("UserID", "MovieID", "k.Ratings", "k.Timestamp", "k.arrived_at", "k.file_name", "k.line_no")


def base_ratings_with_positions(rating_lines: DataFrame) -> DataFrame:
    parsed = parse_ratings(rating_lines, keep=("file_name", "line_no", "arrived_at"))
    return parsed.withColumn("Timestamp", F.col("Timestamp").cast("bigint"))


def upsert_latest_ratings(spark: SparkSession, table_root: str, updates: DataFrame, batch: str | int | None = None) -> None:
    """Add rating rows to the latest-rating table as one batch.

    A batch keeps its latest rating per pair with the tie-break columns
    (arrival, file, line). Readers take the latest over all batches, so
    applying a batch again, under any name, changes nothing.
    """
    batches.write_batch(latest_ratings(updates), table_root, batch)


def read_latest_ratings(spark: SparkSession, table_root: str) -> DataFrame:
    """The latest-rating table: one row per (UserID, MovieID)."""
    return latest_ratings(batches.read_batches(spark, table_root)).select("UserID", "MovieID", "Ratings", "Timestamp")


def merge_user_summary(spark: SparkSession, state_root: str, batch: DataFrame, name: str | None = None) -> None:
    """Add a batch of typed ratings to the stored per-user summary.

    The state holds one row per batch, file and user: number and sum of
    ratings, and the numbers of the lines they came from. Lines that another
    batch applied are skipped, so a repeated batch adds nothing and a file may
    arrive in parts. Old ratings are never read again, only the line numbers of
    files that the new batch holds too.
    """
    applied = batches.read_batches(spark, state_root)
    if applied is not None:
        others = applied.where(F.col(batches.BATCH) != (name or "")).join(batch.select("file_name").distinct(), "file_name", "left_semi")
        batch = batch.join(others.select("file_name", F.explode("lines").alias("line_no")), ["file_name", "line_no"], "left_anti")
    rows = batch.groupBy("file_name", "UserID").agg(
        F.count(F.lit(1)).alias("n"), F.sum("Ratings").cast("bigint").alias("total"), F.collect_set("line_no").alias("lines")
    )
    batches.write_batch(rows, state_root, name)


def summary_state(spark: SparkSession, state_root: str) -> DataFrame:
    """The stored per-user summary with its rounded mean."""
    totals = batches.read_batches(spark, state_root).groupBy("UserID").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    return totals.select(
        "UserID",
        F.col("n").alias("No_of_Movies"),
        F.col("total").alias("rating_sum"),
        round_half_up(F.col("total") / F.col("n"), 0).alias("Average_Rating"),
    )


# ---------------------------------------------------------------- runners


def run_etl_user_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch.new_folder(spark, "user-rating-summary")
    etl_user_rating_summary(landing.rating_lines(spark, data_dir), out)
    return read_user_summary_csv(spark, out)


def run_etl_genre_movie_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch.new_folder(spark, "genre-movie-counts")
    etl_genre_movie_counts(landing.movie_lines(spark, data_dir), out)
    return read_genre_counts_csv(spark, out)


def run_etl_top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch.new_folder(spark, "top-rated-movies")
    etl_top_rated_movies(landing.rating_lines(spark, data_dir), landing.movie_lines(spark, data_dir), out)
    return spark.read.parquet(out)


def run_etl_ratings_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch.new_folder(spark, "ratings")
    etl_ratings_to_parquet(landing.rating_lines(spark, data_dir), out)
    return spark.read.parquet(out)


def run_etl_movies_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch.new_folder(spark, "movies")
    etl_movies_to_parquet(landing.movie_lines(spark, data_dir), out)
    return spark.read.parquet(out)


def run_etl_users_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch.new_folder(spark, "users")
    etl_users_to_parquet(landing.user_lines(spark, data_dir), out)
    return spark.read.parquet(out)


def run_ingest_incoming_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole incoming feed twice; the second pass adds nothing."""
    root = scratch.new_folder(spark, "incoming-ratings")
    feed = landing.incoming_rating_lines(spark, data_dir)
    ingest_incoming_ratings(spark, feed, root)
    ingest_incoming_ratings(spark, feed, root)
    return ingested_ratings(spark, root)


def run_replay_quarantined_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the incoming feed and replay its quarantine twice; the second replay adds nothing."""
    root = scratch.new_folder(spark, "incoming-ratings")
    ingest_incoming_ratings(spark, landing.incoming_rating_lines(spark, data_dir), root)
    replay_quarantined_ratings(spark, root)
    replay_quarantined_ratings(spark, root)
    return recovered_ratings(spark, root)


def run_incoming_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_summary(landing.incoming_rating_lines(spark, data_dir))


def run_upsert_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the base ratings, merge the valid incoming feed, then merge it again."""
    root = scratch.new_folder(spark, "latest-ratings")
    upsert_latest_ratings(spark, root, base_ratings_with_positions(landing.rating_lines(spark, data_dir)), "base")
    updates = valid_incoming(landing.incoming_rating_lines(spark, data_dir))
    upsert_latest_ratings(spark, root, updates, "incoming")
    upsert_latest_ratings(spark, root, updates, "incoming")
    return read_latest_ratings(spark, root)


def run_incremental_user_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the base ratings, merge the incoming batch, then replay it."""
    root = scratch.new_folder(spark, "user-summary-state")
    base = parse_ratings(landing.rating_lines(spark, data_dir), keep=("file_name", "line_no"))
    merge_user_summary(spark, root, base, "base")
    batch = valid_incoming(landing.incoming_rating_lines(spark, data_dir))
    merge_user_summary(spark, root, batch, "incoming")
    merge_user_summary(spark, root, batch, "incoming replayed")
    return summary_state(spark, root)


# ---------------------------------------------------------------- SQL definitions (DuckDB)

MOVIES_TABLE_SQL = with_views(
    "SELECT DISTINCT MovieID, Title, Genres, string_split(Genres, '|') AS genre_list FROM movies",
    movies=PARSED_MOVIES,
)

USERS_TABLE_SQL = with_views(
    """
SELECT UserID, Gender, Age, Occupation, Zip FROM (
  SELECT *, row_number() OVER (PARTITION BY UserID
            ORDER BY ends_with(file_name, '-changes.dat') DESC, line_no DESC, file_name DESC) AS rn
  FROM users) WHERE rn = 1
""",
    users=PARSED_USERS,
)

INGESTED_RATINGS_SQL = with_views(
    "SELECT file_name, line_no, UserID, MovieID, Ratings, Timestamp FROM checked WHERE reason IS NULL",
    checked=CHECKED_INCOMING,
)

LATEST_AFTER_UPSERT_SQL = with_views(
    """
SELECT UserID, MovieID, arg_max(Ratings, (ts, arrived_at, file_name, line_no)) AS Ratings, max(ts) AS Timestamp
FROM (SELECT UserID, MovieID, Ratings, ts, arrived_at, file_name, line_no FROM base
      UNION ALL
      SELECT UserID, MovieID, Ratings, Timestamp, arrived_at, file_name, line_no FROM checked WHERE reason IS NULL)
GROUP BY UserID, MovieID
""",
    base=PARSED_RATING_POSITIONS,
    checked=CHECKED_INCOMING,
)

MERGED_USER_SUMMARY_SQL = with_views(
    """
SELECT UserID, count(*) AS No_of_Movies, CAST(sum(Ratings) AS BIGINT) AS rating_sum,
       round(avg(Ratings), 0) AS Average_Rating
FROM (SELECT UserID, Ratings FROM base
      UNION ALL
      SELECT UserID, Ratings FROM checked WHERE reason IS NULL)
GROUP BY UserID
""",
    base=PARSED_RATING_POSITIONS,
    checked=CHECKED_INCOMING,
)

QUARANTINE_SUMMARY_SQL = with_views(
    "SELECT file_name, reason, count(*) AS n_lines FROM checked WHERE reason IS NOT NULL GROUP BY 1, 2",
    checked=CHECKED_INCOMING,
)

RECOVERED_RATINGS_SQL = with_views(
    f"""
SELECT file_name, line_no, CAST(u AS INTEGER) AS UserID, CAST(m AS INTEGER) AS MovieID, CAST(r AS INTEGER) AS Ratings, t AS Timestamp
FROM (SELECT file_name, line_no,
             CASE WHEN regexp_full_match(f[1], {INT_TEXT}) THEN TRY_CAST(trim(f[1], {WS}) AS BIGINT) END AS u,
             CASE WHEN regexp_full_match(f[2], {INT_TEXT}) THEN TRY_CAST(trim(f[2], {WS}) AS BIGINT) END AS m,
             CASE WHEN regexp_full_match(f[3], {INT_TEXT}) THEN TRY_CAST(trim(f[3], {WS}) AS BIGINT) END AS r,
             CASE WHEN regexp_full_match(f[4], {INT_TEXT}) THEN TRY_CAST(trim(f[4], {WS}) AS BIGINT)
                  WHEN regexp_full_match(f[4], '[ \\t\\r]*\\d{{4}}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\d[ \\t\\r]*')
                  THEN CAST(epoch(TRY_CAST(trim(f[4], {WS}) AS TIMESTAMP)) AS BIGINT) END AS t
      FROM fields)
WHERE u BETWEEN 1 AND 2147483647 AND m BETWEEN 1 AND 2147483647 AND r BETWEEN 1 AND 5 AND t IS NOT NULL
""",
    checked=CHECKED_INCOMING,
    fields="""SELECT file_name, line_no, string_split(line, CASE WHEN contains(line, '::') THEN '::' ELSE ',' END) AS f
              FROM checked WHERE reason IS NOT NULL""",
)
