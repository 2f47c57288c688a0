"""Sums over the partners of every key, for a large table of key pairs that is needed many times.

Iterative methods give every movie a number, add these up for each user over
the movies the user rated, and then go the other way. As a join and an
aggregation, each such sum sorts and shuffles every pair. Here the keys of both
sides are dealt into blocks by hash, and the pairs of two blocks are packed
once into one row, a tile. A tile takes about four bytes per pair, and what is
joined and added up afterwards are numbers per key and tile, not per pair.

A key's pairs lie in as many tiles as the other side has blocks, and a tile has
no pair twice. So a key with a large share of all pairs is spread over tasks.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Workers get this module's code with the task, so they need only NumPy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A task that packs a tile needs some 100 bytes per pair.
PAIRS_PER_TILE = 4_000_000
#: Pairs are in order of their left key: `left_n` has their number for each of `left`, `partner` their positions in `right`.
TILE = "tile INT, left BINARY, left_n BINARY, left_total BINARY, right BINARY, right_n BINARY, right_total BINARY, partner BINARY"


def _packed_tile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pairs of one tile as arrays."""
    parts = [part for part in batches if len(part)]
    if parts:
        rows = pd.concat(parts)
        value = rows["value"].to_numpy()
        (at_left, left), (at_right, right) = (pd.factorize(rows[c].to_numpy(np.int64), sort=True) for c in ("left", "right"))
        arrays = {
            "left": left, "left_n": np.bincount(at_left), "left_total": np.bincount(at_left, value),
            "right": right, "right_n": np.bincount(at_right), "right_total": np.bincount(at_right, value),
            "partner": at_right[np.argsort(at_left, kind="stable")].astype(np.int32),
        }
        yield pd.DataFrame({"tile": rows["tile"].iloc[:1].to_numpy()} | {name: [a.tobytes()] for name, a in arrays.items()})


def _packed_block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The numbers of one block's keys as arrays in order of keys."""
    parts = [part for part in batches if len(part)]
    if parts:
        rows = pd.concat(parts).sort_values("key")
        yield pd.DataFrame({"block": rows["block"].iloc[:1].to_numpy()} | {c: [rows[c].to_numpy(k).tobytes()] for c, k in (("key", np.int64), ("value", float))})


def _totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for key, n, total in batch.itertuples(index=False):
            yield pd.DataFrame({"key": np.frombuffer(key, np.int64), "n": np.frombuffer(n, np.int64), "total": np.frombuffer(total)})


def _sums_of_left(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for left, left_n, right, partner, key, value in batch.itertuples(index=False):
            left, left_n, right, key = (np.frombuffer(a, np.int64) for a in (left, left_n, right, key))
            values = np.frombuffer(value)[np.searchsorted(key, right)]
            sums = np.add.reduceat(values[np.frombuffer(partner, np.int32)], np.cumsum(left_n) - left_n)
            yield pd.DataFrame({"key": left, "sum": sums})


def _sums_of_right(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for left, left_n, right, partner, key, value in batch.itertuples(index=False):
            left, left_n, right, key = (np.frombuffer(a, np.int64) for a in (left, left_n, right, key))
            values = np.repeat(np.frombuffer(value)[np.searchsorted(key, left)], left_n)
            yield pd.DataFrame({"key": right, "sum": np.bincount(np.frombuffer(partner, np.int32), values, len(right))})


@dataclass(frozen=True)
class PairTiles:
    """Stored pairs of a ``left`` and a ``right`` key, in ``blocks`` x ``blocks`` tiles."""

    rows: DataFrame
    left: str
    right: str
    blocks: int

    def totals(self, key: str) -> DataFrame:
        """Per key of one side: ``n``, the number of its pairs, and ``total``, the sum of their values."""
        side = "left" if key == self.left else "right"
        parts = self.rows.select(side, f"{side}_n", f"{side}_total").mapInPandas(_totals, "key LONG, n LONG, total DOUBLE")
        return parts.groupBy(F.col("key").alias(key)).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))

    def partner_sums(self, key: str, numbers: DataFrame, number: str) -> DataFrame:
        """Per key of one side: ``sum``, the sum of ``number`` over its partners, each of which has one row in ``numbers``."""
        of_left, n = key == self.left, self.blocks
        other = F.col(self.right if of_left else self.left).cast("long")
        keyed = numbers.select(_block(other, n).alias("block"), other.alias("key"), F.col(number).cast("double").alias("value"))
        packed = keyed.repartitionById(n, "block").mapInPandas(_packed_block, "block INT, key BINARY, value BINARY")
        block, last = F.col("block"), F.lit(n - 1)
        tiles = F.sequence(block, block + last * n, F.lit(n)) if of_left else F.sequence(block * n, block * n + last)
        joined = self.rows.select("tile", "left", "left_n", "right", "partner").join(packed.select(F.explode(tiles).alias("tile"), "key", "value"), "tile")
        parts = joined.drop("tile").mapInPandas(_sums_of_left if of_left else _sums_of_right, "key LONG, sum DOUBLE")
        return parts.groupBy(F.col("key").alias(key)).agg(F.sum("sum").alias("sum"))


def _block(key, blocks: int):
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def pair_tiles(pairs: DataFrame, left: str, right: str, value: str, n_pairs: int) -> PairTiles:
    """Store pairs of integer keys, each pair once, as tiles under the session's checkpoint folder.

    ``n_pairs`` is their number or a bound on it. There are as many tiles as
    keep one to about PAIRS_PER_TILE pairs, and at least one per core.
    """
    n = math.ceil(math.sqrt(max(n_pairs / PAIRS_PER_TILE, pairs.sparkSession.sparkContext.defaultParallelism)))
    a, b = F.col(left).cast("long"), F.col(right).cast("long")
    rows = pairs.select((_block(a, n) * n + _block(b, n)).alias("tile"), a.alias("left"), b.alias("right"), F.col(value).cast("double").alias("value"))
    return PairTiles(rows.dropna().repartitionById(n * n, "tile").mapInPandas(_packed_tile, TILE).checkpoint(), left, right, n)
