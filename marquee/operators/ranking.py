"""Tie-aware ranking without moving a whole table into one partition.

A window ordered over a whole table with no partition key runs in a single
task. These operators rank the distinct scores instead, which keeps every
step distributed:

* ``top_dense_ranks`` keeps the ``n`` best distinct scores (a bounded top-k
  that Spark computes per partition before merging), ranks those ``n`` rows
  and broadcasts them back: the broadcast holds at most ``n`` rows.
* ``dense_rank_all`` ranks every distinct score. Scores are cut into range
  buckets from approximate quantiles, each bucket is ranked in its own task,
  and a bucket's offset is the number of distinct scores in better buckets.

Both give the same ranks as ``dense_rank().over(Window.orderBy(...))``:
equal scores share a rank, ranks leave no gaps, 1 is best, and a null score
ranks after every value when descending (before them when ascending).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources import scratch

_S = "__score"
_R = "__rank"
_B = "__bucket"


def _order(col, descending: bool):
    return F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_first()


def _join_back(df: DataFrame, score: str, ranked: DataFrame, rank_col: str, broadcast: bool) -> DataFrame:
    right = F.broadcast(ranked) if broadcast else ranked
    joined = df.join(right, df[score].eqNullSafe(right[_S]), "inner")
    return joined.select(*[df[c] for c in df.columns], right[_R].cast("int").alias(rank_col))


def top_dense_ranks(
    df: DataFrame,
    score: str,
    n: int,
    rank_col: str = "dense_rank",
    descending: bool = True,
) -> DataFrame:
    """Rows whose score is among the ``n`` best distinct scores, with their dense rank.

    Never a fixed row count: every row sharing a kept score is returned.
    """
    if n < 1:
        return df.select(*df.columns, F.lit(None).cast("int").alias(rank_col)).limit(0)
    scores = df.select(F.col(score).alias(_S)).distinct()
    best = scores.orderBy(_order(_S, descending)).limit(n)
    # At most n rows reach this window, so one partition is a bounded cost.
    ranked = best.withColumn(_R, F.row_number().over(Window.orderBy(_order(_S, descending))))
    return _join_back(df, score, ranked, rank_col, broadcast=True)


def dense_rank_all(
    df: DataFrame,
    score: str,
    rank_col: str = "dense_rank",
    descending: bool = True,
    buckets: int | None = None,
) -> DataFrame:
    """Every row with the dense rank of its score over the whole table.

    The input is read three times (bucket bounds, bucket ranks, the join
    back), so it is first materialized once in the shared checkpoint folder.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    scratch.shared_root(spark)
    df = df.checkpoint()
    scores = df.select(F.col(score).alias(_S)).distinct()

    bounds: list = []
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        row = scores.agg(F.percentile_approx(_S, probs, 10000).alias("b")).first()
        if row is not None and row["b"] is not None:
            bounds = sorted({b for b in row["b"] if b is not None})

    # Bucket index in rank order: 0 holds the best scores; nulls get their own
    # bucket at the end (descending) or the start (ascending).
    below = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b < F.col(_S))) if bounds else F.lit(0)
    nb = len(bounds)
    if descending:
        bucket = F.when(F.col(_S).isNull(), F.lit(nb + 1)).otherwise(F.lit(nb) - below)
    else:
        bucket = F.when(F.col(_S).isNull(), F.lit(-1)).otherwise(below)
    bucketed = scores.withColumn(_B, bucket)

    # One row per bucket: bounded by the bucket count, so ranking it in one
    # partition is cheap.
    counts = bucketed.groupBy(_B).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _B,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    local = bucketed.withColumn(
        "__local", F.row_number().over(Window.partitionBy(_B).orderBy(_order(_S, descending)))
    )
    ranked = local.join(F.broadcast(offsets), _B).select(_S, (F.col("__offset") + F.col("__local")).alias(_R))
    return _join_back(df, score, ranked, rank_col, broadcast=False)


def dense_rank_within(
    df: DataFrame,
    partition_by: list[str],
    score: str,
    n: int | None,
    rank_col: str,
    descending: bool = True,
) -> DataFrame:
    """Dense rank of ``score`` inside each group, keeping ranks up to ``n``.

    The rank filter lets Spark insert a partial group limit before the
    shuffle, so each map task forwards only its best ``n`` ranks per group.
    """
    w = Window.partitionBy(*partition_by).orderBy(_order(score, descending))
    ranked = df.withColumn(rank_col, F.dense_rank().over(w))
    if n is not None:
        ranked = ranked.where(F.col(rank_col) <= n)
    return ranked
