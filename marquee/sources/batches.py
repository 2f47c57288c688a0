"""Results of batches in one plain Parquet table, partitioned by batch.

Each batch writes its own partition and no other, so writing a batch again
replaces what it wrote before, and batches can be large or small without
touching earlier ones. Readers combine the batches, usually by one ``groupBy``.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch"


def write_batch(rows: DataFrame, folder: str, batch: str | int | None = None) -> None:
    """Write the rows as one batch, in place of an earlier one of that name; without a name it is a new one."""
    name = F.lit(uuid.uuid4().hex if batch is None else batch)
    writer = rows.withColumn(BATCH, name).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(BATCH).parquet(folder)


def read_batches(spark: SparkSession, folder: str) -> DataFrame | None:
    """All batches together, with their names in the column ``batch``; None before the first one."""
    try:
        return spark.read.parquet(folder)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def latest_batch(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame | None:
    """The rows of the batch with the greatest number, or the greatest below ``before``."""
    rows = read_batches(spark, folder)
    if rows is None:
        return None
    if before is not None:
        rows = rows.where(F.col(BATCH) < before)
    last = rows.agg(F.max(BATCH)).first()[0]
    return None if last is None else rows.where(F.col(BATCH) == last).drop(BATCH)
