"""Document quality by hierarchical empirical Bayes over a classifier's evidence.

1. A logistic regression on the shape of the text (repetition, symbols, case,
   word and line lengths) learns from all labelled documents.
2. A host's quality is the mean probability of its documents, shrunk towards
   the global mean; a path's is shrunk towards its host's. How strongly is
   estimated from how much hosts, and paths within hosts, really differ, so a
   site with few documents says little.
3. A document's own odds are multiplied by the odds of its path against the
   global ones.

Groups are sums with partial aggregation, so a hot host is no hot task.

Defined results: null and empty texts are judged by their shape like others. A
null host or path is a group of its own. Without labels of both kinds every
document gets the share of good labels, or 0.5.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.words import SPACED, word_blocks
from marquee.sources.scratch import shared_root

#: Byte classes whose shares describe a text: digits, capitals, common punctuation, other ASCII symbols, white space.
BYTE_KINDS = (b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b".,;:'", b"!\"#$%&()*+-/<=>?@[\\]^_`{|}~", b" ", b"\n\r")
SMALL = 1e-6


def shape(text: str | None, words: np.ndarray) -> list[float]:
    """Numbers that describe a text, each about between 0 and 10."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    counts, size = np.bincount(data, minlength=256), len(data) + 1
    pairs = words[1:] * np.uint64(3) + words[:-1]
    return [
        float(np.log1p(len(words))),
        len(np.unique(words)) / (len(words) + 1),
        len(np.unique(pairs)) / (len(words) + 1),
        float((words[1:] == words[:-1]).sum()) / (len(words) + 1),
        size / (len(words) + 1) / 10,
        *(float(counts[list(kind)].sum()) / size * 10 for kind in BYTE_KINDS),
    ]


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def text_shape(texts: pa.Array) -> pa.Array:
    plain = texts.to_pylist()
    words = (w[b:e] for w, bounds in word_blocks(plain, SPACED) for b, e in zip(bounds[:-1], bounds[1:]))
    return pa.array([shape(text, own) for text, own in zip(plain, words)], pa.list_(pa.float64()))


def bounded(chance: Column) -> Column:
    return F.least(F.greatest(chance, F.lit(SMALL)), F.lit(1 - SMALL))


def odds(chance: Column) -> Column:
    return bounded(chance) / (1 - bounded(chance))


def shrunk(groups: DataFrame, towards: Column) -> Column:
    """The rate good / n of each group, shrunk towards a rate.

    The prior is worth as many documents as the method of moments finds: few if
    groups differ by more than chance explains, many if they don't.
    """
    n, rate = F.col("n"), F.col("good") / F.col("n")
    spread = F.sum(n * (rate - towards) ** 2) / F.sum(n)
    by_chance = F.sum(towards * (1 - towards)) / F.sum(n)
    level = F.avg(towards * (1 - towards))
    row = groups.agg((level / F.greatest(spread - by_chance, F.lit(SMALL)) - 1).alias("worth")).first()
    worth = F.lit(min(max(row["worth"] or 1.0, 1.0), 1e6))
    return (worth * towards + F.col("good")) / (worth + n)


def document_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column) -> DataFrame:
    """`doc_id`, the classifier's `evidence`, the path's `prior` and the posterior `quality` of each document.

    `labels` has `doc_id` and `quality`, which is 1 for good documents and 0 for others.
    """
    shared_root(docs.sparkSession)
    rows = docs.select("doc_id", host.alias("host"), path.alias("path"), text_shape("text").alias("shape")).checkpoint()
    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    labelled = rows.join(known, "doc_id").select(array_to_vector("shape").alias("features"), "label")
    seen = labelled.agg(F.avg("label").alias("share")).first()["share"]
    if seen in (None, 0.0, 1.0):
        share = F.lit(0.5 if seen is None else seen)
        return rows.select("doc_id", share.alias("evidence"), share.alias("prior"), share.alias("quality"))
    model = LogisticRegression(regParam=1e-4, maxIter=60).fit(labelled)
    scored = model.transform(rows.withColumn("features", array_to_vector("shape"))).select(
        "doc_id", "host", "path", vector_to_array("probability")[1].alias("evidence")
    )
    sums = scored.groupBy("host", "path").agg(F.sum("evidence").alias("good"), F.count("*").alias("n")).checkpoint()
    overall = sums.agg((F.sum("good") / F.sum("n")).alias("mean")).first()["mean"]
    hosts = sums.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    hosts = hosts.select(F.col("host").alias("h"), shrunk(hosts, F.lit(overall)).alias("host_rate"))
    paths = sums.join(hosts, F.col("host").eqNullSafe(F.col("h"))).drop("h")
    paths = paths.select(
        F.col("host").alias("h"), F.col("path").alias("p"), shrunk(paths, F.col("host_rate")).alias("prior")
    )
    together = odds(F.col("evidence")) * odds(F.col("prior")) / odds(F.lit(overall))
    return scored.join(
        paths, F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("p"))
    ).select("doc_id", "evidence", "prior", (together / (1 + together)).alias("quality"))


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; its source is the host and its language there the path."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    found = document_quality(docs, labels, F.col("source"), F.col("lang"))
    return found.withColumn("good", F.col("quality") >= 0.5)
