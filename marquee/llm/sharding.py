"""A uniform shuffle into shards of exact sizes, by a hypergeometric communication matrix.

How many rows go from each input file to each block of a shard is drawn
exactly as a uniform permutation of the whole table would have it. Then every
task permutes its own rows and deals them out by its row of the matrix, Spark
exchanges them, and every block is permuted again. Only row numbers pass
through Python; the rows themselves stay in Spark.

Each task draws its row of the matrix by itself: it halves the files again
and again, with a seed for each half, and so needs memory for one row only.

Shard sizes differ by one row at most. The same seed and the same stored table
give the same shards, however Spark splits the files. Every row gets exactly
one place, whatever it holds: null or repeated ids and texts make no
difference, and an empty table gives no rows. The table must be read from
Parquet files, which number their rows.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PLACE = T.StructType().add("block", T.LongType()).add("place", T.LongType())
#: Rows that are permuted in one task after the exchange.
BLOCK_ROWS = 50_000


def even_sizes(total: int, parts: int) -> np.ndarray:
    """Sizes that add up to total and differ by one at most, the larger first."""
    return total // parts + (np.arange(parts) < total % parts).astype(np.int64)


def drawn_at_random(random: np.random.Generator, good: np.ndarray, others: np.ndarray, n: np.ndarray) -> np.ndarray:
    """How many good items are among n drawn from good and other ones; element by element, for any numbers.

    Each item is drawn by itself with a probability that gives about n. What
    is missing is then drawn from the rest in the same way, and what is too much
    is put back, until the number is right. All items are treated alike
    throughout, so every choice of n is equally likely.
    """
    drawn, drawn_others = np.zeros_like(good), np.zeros_like(good)
    while (missing := n - drawn - drawn_others).any():
        more = missing > 0
        pool, pool_others = np.where(more, good - drawn, drawn), np.where(more, others - drawn_others, drawn_others)
        share = np.abs(missing) / np.maximum(pool + pool_others, 1)
        drawn = drawn + np.sign(missing) * random.binomial(pool, share)
        drawn_others = drawn_others + np.sign(missing) * random.binomial(pool_others, share)
    return drawn


def dealt_at_random(random: np.random.Generator, blocks: np.ndarray, n: int) -> np.ndarray:
    """How many of n items drawn from all blocks come from each; drawn for halves of the blocks, then for their halves."""
    levels = [np.pad(blocks, (0, (1 << (len(blocks) - 1).bit_length()) - len(blocks)))]
    while len(levels[-1]) > 1:
        levels.append(levels[-1].reshape(-1, 2).sum(1))
    counts = np.array([n])
    for level in reversed(levels[:-1]):
        left = drawn_at_random(random, level[::2], level[1::2], counts)
        counts = np.stack([left, counts - left], 1).ravel()
    return counts[: len(blocks)]


def matrix_row(file: int, rows: np.ndarray, blocks: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that a file sends to each block, and those that all files before it send there."""
    sent, before = blocks, np.zeros_like(blocks)
    begin, end = 0, len(rows)
    while end - begin > 1:
        middle = (begin + end) // 2
        left = dealt_at_random(np.random.default_rng([seed, begin, end]), sent, int(rows[begin:middle].sum()))
        if file < middle:
            sent, end = left, middle
        else:
            sent, before, begin = sent - left, before + left, middle
    return sent, before


@lru_cache(maxsize=2)
def file_places(file: int, rows: bytes, blocks: bytes, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row of a file, its block and a place there that no other row has."""
    counts = np.frombuffer(rows, np.int64)
    sent, before = matrix_row(file, counts, np.frombuffer(blocks, np.int64), seed)
    block = np.repeat(np.arange(len(sent)), sent)
    place = np.arange(len(block)) + np.repeat(before - np.cumsum(sent) + sent, sent)
    order = np.random.default_rng([seed, file]).permutation(len(block))
    return block[order], place[order]


def shuffled_into_shards(docs: DataFrame, shards: int, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The rows of a stored table as `row`, each with its `shard` and its `slot` there, from 0 without gaps."""
    path = F.col("_metadata.file_path")
    counted = docs.groupBy(path.alias("path")).count().orderBy("path").collect()
    files = {r["path"]: i for i, r in enumerate(counted)}
    rows = np.array([r["count"] for r in counted], np.int64)
    shard_rows = even_sizes(int(rows.sum()), shards)
    per_shard = max(1, -(-int(shard_rows[0]) // block_rows))
    blocks = np.concatenate([even_sizes(n, per_shard) for n in shard_rows])
    rows_bytes, blocks_bytes = rows.tobytes(), blocks.tobytes()

    @F.arrow_udf(PLACE)
    def place(paths: pa.Array, numbers: pa.Array) -> pa.Array:
        numbers, paths = numbers.to_numpy(), paths.dictionary_encode()
        block, inside = np.empty_like(numbers), np.empty_like(numbers)
        for i, name in enumerate(paths.dictionary.to_pylist()):
            own = paths.indices.to_numpy() == i
            block[own], inside[own] = (p[numbers[own]] for p in file_places(files[name], rows_bytes, blocks_bytes, seed))
        return pa.StructArray.from_arrays([pa.array(block), pa.array(inside)], ["block", "place"])

    dealt = docs.select(F.struct(*map(docs.__getitem__, docs.columns)).alias("row"), place(path, F.col("_metadata.row_index")).alias("to"))
    again = Window.partitionBy("block").orderBy(F.xxhash64(F.lit(seed), "block", "place"), "place")
    shard = F.floor(F.col("block") / per_shard)
    return dealt.select("row", "to.*").select(
        "row",
        shard.cast("int").alias("shard"),
        (rows_before(F.col("block") % per_shard, shard, int(rows.sum()), shards, per_shard) + F.row_number().over(again) - 1)
        .cast("long")
        .alias("slot"),
    )


def rows_before(part: Column, shard: Column, total: int, shards: int, parts: int) -> Column:
    """Rows of a shard that lie in the blocks before its block number `part`."""
    size = F.lit(total // shards) + (shard < total % shards).cast("long")
    return part * F.floor(size / parts) + F.least(part, size % parts)


def run_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, shuffled into 24 shards whose row counts differ by one at most."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce("row.text", F.lit(""))
    return shuffled_into_shards(docs, shards=24).select(
        "row.doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
