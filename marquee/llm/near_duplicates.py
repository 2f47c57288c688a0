"""Near-duplicate documents by MinHash, banding, exact verification and connected components.

A document's set holds the hashes of its distinct five-word shingles; a shorter
text is one shingle, and a text without words has an empty set and no links.
Documents are linked when the Jaccard similarity of their full sets reaches a
threshold, and a group is everything that links reach.

1. Each text gives the least value of 80 universal hash functions over its set.
   Documents with equal sets become one node at once.
2. Nodes that agree on a band of four minima share a bucket. Each node is
   compared, on full sets, with the first node of its buckets that it meets most.
3. In buckets that still hold several components, the nodes outside the largest
   one are compared with the others, in blocks. One bit of each of 1,024 more
   minima rules out most pairs; the rest is verified on full sets. First each node meets its
   most similar one outside its component, then all that remain.

A pair at a similarity of 0.85 misses all 20 bands once in two million times.
Blocks carry a 32-bit hash of each band instead of its minima; a clash that
hides a pair is rarer still.

Defined results: rows that share an id count as one document in the choice of
the smallest id; a row without an id takes part and can't be a group's name.
Near duplicates are dropped by id and text, so of rows that share an id only
those go that are near copies; rows without an id stay.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.components import connected_components, join_hot
from marquee.llm.memory import releasing, releasing_at_end
from marquee.llm.words import SPACED, gram_hashes, mixed, word_blocks
from marquee.sources.scratch import shared_root

BANDS, ROWS = 20, 4
SHINGLE_WORDS = 5
#: Nodes of a bucket that one task compares with as many others.
BLOCK_NODES = 2048
FACTORS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
OFFSETS = mixed(np.arange(1001, BANDS * ROWS + 1001, dtype=np.uint64))
#: Ids that a join sends whole to every task, at most; more are shuffled, and all texts with them.
FEW_IDS = 100_000
#: More hash functions, of whose minima one bit is kept, for a closer estimate.
FINE = 1024
FINE_FACTORS = mixed(np.arange(2001, FINE + 2001, dtype=np.uint64)) | np.uint64(1)
FINE_OFFSETS = mixed(np.arange(3001, FINE + 3001, dtype=np.uint64))
SKETCH = T.StructType().add("n_shingles", T.LongType()).add("node", T.BinaryType()).add("minima", T.BinaryType())
FULL_SET = T.StructType().add("node", T.BinaryType()).add("fine", T.BinaryType()).add("shingles", T.ArrayType(T.LongType()))


def shingles(words: np.ndarray) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text's words."""
    grams = np.sort(gram_hashes(words, min(SHINGLE_WORDS, max(len(words), 1))))
    return grams[np.append(True, grams[1:] != grams[:-1])] if len(grams) else grams


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The shingle set of each text."""
    return [
        shingles(words[begin:end])
        for words, bounds in word_blocks((text.as_py() for text in texts), SPACED)
        for begin, end in zip(bounds[:-1], bounds[1:])
    ]


def minima(shingles: np.ndarray, factors: np.ndarray = FACTORS, offsets: np.ndarray = OFFSETS) -> np.ndarray:
    """The least value of each hash function, by its upper 32 bits."""
    least = np.full(len(factors), ~np.uint64(0))
    for i in range(0, len(shingles), 1024):
        values = np.multiply.outer(factors, shingles[i : i + 1024]) + offsets[:, None]
        np.minimum(least, values.min(1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


@F.arrow_udf(SKETCH)
@releasing
def sketch(texts: pa.Array) -> pa.Array:
    """Size and digest of each text's set, and its minima."""
    sets = shingle_sets(texts)
    return pa.StructArray.from_arrays(
        [
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([digest(s) if len(s) else None for s in sets], pa.binary()),
            pa.array([minima(s).tobytes() if len(s) else None for s in sets], pa.binary()),
        ],
        ["n_shingles", "node", "minima"],
    )


@F.arrow_udf(FULL_SET)
@releasing
def full_set(texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts)
    return pa.StructArray.from_arrays(
        [
            pa.array([digest(s) for s in sets], pa.binary()),
            pa.array([np.packbits(minima(s, FINE_FACTORS, FINE_OFFSETS) & 1).tobytes() for s in sets], pa.binary()),
            pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
        ],
        ["node", "fine", "shingles"],
    )


def band_key(minima: Column, band: Column) -> Column:
    return F.xxhash64(band, F.substring(minima, band * (4 * ROWS) + 1, F.lit(4 * ROWS)))


def band_hashes(minima: Column) -> Column:
    return F.array(*(F.hash(F.substring(minima, band * 4 * ROWS + 1, 4 * ROWS)) for band in range(BANDS)))


def sent_whole_if_few(ids: DataFrame, n: int) -> DataFrame:
    """Ids from n rows or fewer, for a join with texts: the texts stay where they are unless the ids are many."""
    return F.broadcast(ids) if n <= FEW_IDS else ids


def with_similarity(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes with the exact Jaccard similarity of their full sets."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.select("a", "b", shared.alias("shared"), (F.size("set_a") + F.size("set_b") - shared).alias("united"))


def most_differing_bits(threshold: float) -> float:
    """Bits in which a pair at the threshold differs, and five standard errors more. Unequal minima share half their bits."""
    share = (1 - threshold) / 2
    return FINE * share + 5 * np.sqrt(FINE * share * (1 - share))


@dataclass
class Members:
    """Nodes in blocks of buckets, as arrays that are cut together."""

    block: np.ndarray
    band: np.ndarray
    node: np.ndarray
    component: np.ndarray
    is_query: np.ndarray
    bands: np.ndarray
    fine: np.ndarray

    def cut(self, rows: slice | np.ndarray) -> Members:
        return Members(*(getattr(self, f.name)[rows] for f in fields(self)))


def read_members(batch: pd.DataFrame) -> Members:
    return Members(
        batch[["bucket", "i", "j"]].to_numpy(),
        *(batch[c].to_numpy() for c in ("band", "node", "component", "is_query")),
        np.concatenate(batch["bands"].to_numpy()).reshape(-1, BANDS),
        np.frombuffer(b"".join(batch["fine"]), np.uint64).reshape(-1, FINE // 64),
    )


def whole_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[Members]:
    """The rows of each block; batches are sorted by block and may split one."""
    rest = pd.DataFrame()
    for batch in batches:
        batch = pd.concat([rest, batch], ignore_index=True) if len(rest) else batch
        if not len(batch):
            continue
        members = read_members(batch)
        bounds = np.flatnonzero((members.block[1:] != members.block[:-1]).any(1)) + 1
        for begin, end in zip([0, *bounds[:-1]], bounds):
            yield members.cut(slice(begin, end))
        rest = batch.iloc[bounds[-1] :] if len(bounds) else batch
    if len(rest):
        yield read_members(rest)


def block_pairs(members: Members, threshold: float, nearest: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a target, of different components, whose sketches allow the threshold.

    A pair that meets in several buckets counts in that of its first common
    band. With `nearest`, each query has its most similar target only.
    """
    queries, targets = members.cut(members.is_query), members.cut(~members.is_query)
    differ = np.zeros((len(queries.node), len(targets.node)), np.uint16)
    for x, y in zip(queries.fine.T, targets.fine.T):
        differ += np.bitwise_count(x[:, None] ^ y)
    i, j = np.nonzero((differ <= most_differing_bits(threshold)) & (queries.component[:, None] != targets.component))
    first = np.zeros(len(i), bool)
    for at in range(0, len(i), 20_000):
        part = slice(at, at + 20_000)
        first[part] = (queries.bands[i[part]] == targets.bands[j[part]]).argmax(1) == members.band[0]
    i, j = i[first], j[first]
    if nearest and len(i):
        order = np.lexsort((differ[i, j], i))
        order = order[np.diff(i[order], prepend=-1) != 0]
        i, j = i[order], j[order]
    return queries.node[i], targets.node[j]


def open_links(buckets: DataFrame, sets: DataFrame, labels: DataFrame, threshold: float, nearest: bool) -> DataFrame:
    """Pairs to verify in buckets that hold nodes of several components.

    Nodes outside a bucket's largest component are queries; all are targets.
    Both are dealt to blocks, and each block of queries meets each of targets.
    """
    members = buckets.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = members.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    open_buckets = (
        parts.groupBy("bucket")
        .agg(F.max_by("component", "n").alias("largest"), F.sum("n").alias("targets"), (F.sum("n") - F.max("n")).alias("queries"))
        .where("queries > 0")
        .withColumns({c: F.ceil(F.col(c) / BLOCK_NODES).cast("int") for c in ("queries", "targets")})
    )
    rows = join_hot(members, open_buckets, "bucket").join(sets.select("node", "bands", "fine"), "node")
    own = lambda blocks: F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")
    every = lambda blocks: F.sequence(F.lit(0), F.col(blocks) - 1)
    place = lambda i, j, is_query: F.struct(i.alias("i"), j.alias("j"), F.lit(is_query).alias("is_query"))
    as_query = F.when(F.col("component") != F.col("largest"), every("targets")).otherwise(F.array().cast("array<int>"))
    places = F.concat(
        F.transform(every("queries"), lambda i: place(i, own("targets"), False)),
        F.transform(as_query, lambda j: place(own("queries"), j, True)),
    )
    placed = rows.select("bucket", "band", "node", "component", "bands", "fine", F.inline(places))

    @releasing_at_end
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for members in whole_blocks(batches):
            a, b = block_pairs(members, threshold, nearest)
            if len(a):
                yield pd.DataFrame({"a": a, "b": b})

    keys = ["bucket", "i", "j"]
    pairs = placed.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(compare, "a binary, b binary")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicate_groups(
    docs: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its id, `n_shingles`, `component_id`, `kept` and `text_hash`.

    Documents are linked at a Jaccard similarity of `percent` / 100 or more.
    `component_id` is the smallest id that links reach, and `kept` marks it.
    """
    shared_root(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sketches = texts.select("id", F.xxhash64("text").alias("text_hash"), sketch("text").alias("s")).select("id", "text_hash", "s.*").checkpoint()
    one_each = [F.min("id").alias("id"), F.first("minima").alias("minima")]
    nodes = sketches.where("node IS NOT NULL").groupBy("node").agg(*one_each).checkpoint()

    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band")
    banded = nodes.select("node", "minima", band).select("node", "band", band_key(F.col("minima"), F.col("band")).alias("bucket"))
    firsts = banded.groupBy("bucket").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1").checkpoint()
    buckets = join_hot(banded, firsts.select("bucket", "first"), "bucket").checkpoint()

    wanted = nodes.join(buckets.select("node").distinct(), "node", "left_semi")
    wanted = wanted.select("node", band_hashes(F.col("minima")).alias("bands"), F.col("id").alias("wanted_id")).checkpoint()
    ids = sent_whole_if_few(wanted.select("wanted_id").distinct(), wanted.count())
    sets = (
        texts.join(ids, F.col("id").eqNullSafe(F.col("wanted_id")), "left_semi")
        .select(full_set.asNondeterministic()("text").alias("s")).select("s.*")  # else it also runs below the join
        .join(wanted.select("node", "bands"), "node")
        .dropDuplicates(["node"])
        .checkpoint()
    )

    similar = F.col("shared") * 100 >= F.col("united") * percent
    meetings = buckets.where("node != first").groupBy("node", "first").agg(F.count("*").alias("n"))
    stars = meetings.groupBy(F.col("node").alias("a")).agg(F.max_by("first", "n").alias("b"))
    labels = connected_components(with_similarity(stars, sets).where(similar))
    for nearest in (True, False):
        pairs = open_links(buckets, sets, labels, percent / 100, nearest)
        found = with_similarity(pairs, sets).where(similar).select("a", "b").checkpoint()
        if not found.isEmpty():
            links = labels.select(F.col("node").alias("a"), F.col("component").alias("b")).union(found)
            labels = connected_components(links)

    labelled = sketches.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.where("node IS NOT NULL").groupBy("component").agg(F.min("id").alias("component_id"))
    return (
        join_hot(labelled, smallest, "component", "left")
        .withColumn("component_id", F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")))
        .select(
            F.col("id").alias(id_column),
            "n_shingles",
            "component_id",
            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
            "text_hash",
        )
    )


def without_near_duplicates(
    docs: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The documents without near duplicates, in their own columns: the smallest id of each group stays."""
    groups = near_duplicate_groups(docs, percent, id_column, text_column)
    dropped = groups.where("NOT kept").select(F.col(id_column).alias("dropped_id"), "text_hash").checkpoint()
    dropped = sent_whole_if_few(dropped, dropped.count())
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(text_column).alias("own_hash"))
    is_dropped = (F.col(f"row.{id_column}") == F.col("dropped_id")) & (F.col("own_hash") == F.col("text_hash"))
    return rows.join(dropped, is_dropped, "left_anti").select("row.*")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose shingle sets are at least 85 % alike."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), percent=85)
