"""Streaming jobs over landed files (Structured Streaming).

Landed files appear in a folder as Parquet with the landed-table columns
(``file_name``, ``line_no``, ``arrived_at``, ``line``). Every job checkpoints
its progress, so a stopped query restarted on the same checkpoint resumes
after the last committed micro-batch; each sink is idempotent per batch id,
so a batch replayed after a failure leaves the same result.

* ``start_user_summary`` and ``start_movie_totals`` write the counts and sums
  of each batch, which readers add up; ``start_movie_ranking`` also writes the
  current movie ranking after every batch.
* ``start_hourly_counts`` counts valid ratings per hour of rating time with
  a 24-hour watermark it tracks itself, because it must also count the late
  rows that a built-in watermark would silently drop.
* ``start_ingest`` and ``start_latest_upsert`` apply each batch with the
  batch jobs of :mod:`marquee.plans.pipelines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.records import parse_movies, parse_ratings, rating_line_reason, valid_rating_fields
from marquee.functions.text import round_half_up
from marquee.operators.ranking import top_dense_ranks
from marquee.plans import pipelines
from marquee.sources import batches

LANDED_SCHEMA = "file_name STRING, line_no BIGINT, arrived_at TIMESTAMP, line STRING"
WATERMARK_SECONDS = 24 * 3600
WINDOW_SECONDS = 3600
ARRIVAL_SLACK = "1 day"
# Epoch seconds beyond this cannot be represented as a Spark timestamp.
MAX_TIMESTAMP_SECONDS = (2**63 - 1) // 1_000_000


def landed_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Landed line files as a stream, oldest files first.

    At most ``max_files_per_trigger`` files go into one micro-batch, which
    bounds per-batch tables such as the arrival times of a batch.
    """
    return spark.readStream.schema(LANDED_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)


def _start(df: DataFrame, checkpoint: str, batch_fn, mode: str = "update", available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(batch_fn)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _totals(lines: DataFrame, key: str) -> DataFrame:
    """Rating rows and rating sum per key; a malformed line fails the batch."""
    return parse_ratings(lines).groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sum("Ratings").alias("total"))


def _start_totals(lines: DataFrame, key: str, output: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    def step(batch: DataFrame, batch_id: int) -> None:
        batches.write_batch(_totals(batch, key), output, batch_id)

    return _start(lines, checkpoint, step, "append", available_now)


def running_totals(spark: SparkSession, output: str, key: str) -> DataFrame:
    """The counts and sums of all batches, added up per key."""
    return batches.read_batches(spark, output).groupBy(key).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


# ---------------------------------------------------------------- running aggregates


def start_user_summary(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Rating rows and rating sum per user, updated as files land.

    Lines are parsed strictly: a malformed line fails its batch and stops the
    query with the error, before anything of that batch is written.
    """
    return _start_totals(lines, "UserID", output, checkpoint, available_now)


def user_summary(spark: SparkSession, output: str) -> DataFrame:
    """The current per-user summary from a running user-summary stream."""
    return running_totals(spark, output, "UserID").select(
        "UserID",
        F.col("n").alias("No_of_Movies"),
        round_half_up(F.col("total") / F.col("n"), 0).alias("Average_Rating"),
    )


def start_movie_totals(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Rating rows and rating sum per movie, updated as files land."""
    return _start_totals(lines, "MovieID", output, checkpoint, available_now)


def movie_ranking(spark: SparkSession, output: str, movie_lines: DataFrame, n: int = 100) -> DataFrame:
    """The movie ranking from the streamed totals and the static catalogue."""
    return _rank(running_totals(spark, output, "MovieID"), movie_lines, n)


def _rank(totals: DataFrame, movie_lines: DataFrame, n: int) -> DataFrame:
    titles = parse_movies(movie_lines).select("MovieID", "Title").distinct()
    scored = totals.join(titles, "MovieID").select(
        "MovieID", "Title", round_half_up(F.col("total") / F.col("n"), 0).alias("AverageRating")
    )
    return top_dense_ranks(scored, "AverageRating", n, "dense_rank")


def start_movie_ranking(
    lines: DataFrame, movie_lines: DataFrame, output: str, checkpoint: str, n: int = 100, available_now: bool = True
) -> StreamingQuery:
    """Keep a ranking table current: after each batch, the best ``n`` dense ranks against the static catalogue."""
    totals, ranking = f"{output.rstrip('/')}/totals", f"{output.rstrip('/')}/ranking"

    def step(batch: DataFrame, batch_id: int) -> None:
        batches.write_batch(_totals(batch, "MovieID"), totals, batch_id)
        if batches.read_batches(batch.sparkSession, totals) is not None:
            batches.write_batch(movie_ranking(batch.sparkSession, totals, movie_lines, n), ranking, batch_id)

    return _start(lines, checkpoint, step, "append", available_now)


def current_ranking(spark: SparkSession, output: str) -> DataFrame | None:
    """The ranking written after the latest processed batch."""
    return batches.latest_batch(spark, f"{output.rstrip('/')}/ranking")


# ---------------------------------------------------------------- hourly counts


def _valid_events(batch: DataFrame) -> DataFrame:
    f = valid_rating_fields("line")
    return batch.where(rating_line_reason("line").isNull()).select(
        "arrived_at", f["Ratings"].alias("Ratings"), f["Timestamp"].alias("event")
    )


def hourly_counts_batch(spark: SparkSession, state_root: str, counts_root: str):
    """The per-batch step of the hourly counts.

    A file's watermark is the greatest event time among valid rows of files
    that arrived strictly earlier, minus 24 hours; rows below it are late.
    The state keeps the greatest event time of the latest arrival and that of
    all earlier ones, so files of one arrival may fall in several batches. It
    has two rows, whatever came before: counts of windows go straight out.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        events = _valid_events(batch)
        arrivals = events.groupBy("arrived_at").agg(F.max("event").alias("m"))
        seen = batches.latest_batch(spark, state_root, before=batch_id)
        if seen is not None:
            arrivals = arrivals.unionByName(seen).groupBy("arrived_at").agg(F.max("m").alias("m"))
        earlier = Window.orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, -1)
        # One row per arrival time in this batch, so at most one per file of
        # the batch (see landed_stream): a small, bounded window.
        marks = arrivals.select("arrived_at", (F.max("m").over(earlier) - WATERMARK_SECONDS).alias("wm"))
        is_late = F.col("wm").isNotNull() & (F.col("event") < F.col("wm"))
        flagged = events.join(marks, "arrived_at").select(
            (F.floor(F.col("event") / WINDOW_SECONDS) * WINDOW_SECONDS).alias("window"), "Ratings", is_late.alias("late")
        )
        counts = flagged.groupBy("window").agg(
            F.count_if(~F.col("late")).alias("n"),
            F.count_if(F.col("late")).alias("n_late"),
            F.coalesce(F.sum(F.when(~F.col("late"), F.col("Ratings"))), F.lit(0)).cast("bigint").alias("total"),
        )
        batches.write_batch(counts, counts_root, batch_id)
        # All arrivals before the last one become a single row without a time, which sorts first.
        last = arrivals.agg(F.max(F.unix_micros("arrived_at"))).first()[0]
        group = F.when(F.unix_micros("arrived_at") == F.lit(last), F.col("arrived_at"))
        batches.write_batch(arrivals.groupBy(group.alias("arrived_at")).agg(F.max("m").alias("m")), state_root, batch_id)

    return step


def start_hourly_counts(lines: DataFrame, state_root: str, counts_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Count valid ratings per hour as files land.

    A file that is listed again counts once, in whichever batch it comes: the
    stream remembers lines until files have come that arrived a day later.
    Files may land out of order by as much.
    """
    spark = lines.sparkSession
    lines = lines.withWatermark("arrived_at", ARRIVAL_SLACK).dropDuplicates(["file_name", "line_no", "arrived_at"])
    return _start(lines, checkpoint, hourly_counts_batch(spark, state_root, counts_root), "append", available_now)


def hourly_counts(spark: SparkSession, state_root: str, counts_root: str) -> DataFrame:
    """One row per hour window, added up over all batches."""
    rows = batches.read_batches(spark, counts_root)
    if rows is None:
        return spark.createDataFrame([], "window_start TIMESTAMP, n_ratings BIGINT, n_late BIGINT, mean_rating DOUBLE")
    per = rows.groupBy("window").agg(F.sum("n").alias("n"), F.sum("n_late").alias("n_late"), F.sum("total").alias("total"))
    return per.select(
        F.when(F.abs("window") <= MAX_TIMESTAMP_SECONDS, F.timestamp_seconds("window")).alias("window_start"),
        F.col("n").alias("n_ratings"),
        "n_late",
        F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("mean_rating"),
    )


# ---------------------------------------------------------------- ingest and upsert


def start_ingest(lines: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Land each batch of incoming lines: valid rows and quarantine, once each."""
    spark = lines.sparkSession

    def step(batch: DataFrame, batch_id: int) -> None:
        pipelines.ingest_incoming_ratings(spark, batch, root, batch_id)

    return _start(lines, checkpoint, step, "append", available_now)


def start_latest_upsert(lines: DataFrame, table_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge each batch of valid incoming ratings into the latest-rating table."""
    spark = lines.sparkSession

    def step(batch: DataFrame, batch_id: int) -> None:
        pipelines.upsert_latest_ratings(spark, table_root, pipelines.valid_incoming(batch), batch_id)

    return _start(lines, checkpoint, step, "append", available_now)
