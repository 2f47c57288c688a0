"""Exact duplicates: whole texts, compared byte by byte in radix tries.

Texts are equal when they are identical after all ASCII white space is removed.
Each task first puts its own rows into a trie, so that a text leaves it once,
however many copies it has. The distinct texts are then partitioned by length
and content hash, and the tasks there merge them in tries of full byte
strings. A terminal node keeps the best owner: the row with the most characters
in its original text, then the smallest id.

A trie over its memory limit gives up its largest subtree: in the first step
the subtree's owners go out early, and the second step merges them again. The
second step reads its rows in order of length and hash, so that it holds one
such key at a time.

Defined results: a null text counts as empty, and all empty texts are equal. A
null id comes after every other. Rows that share id and text are all marked as
kept; `without_exact_duplicates` keeps one of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.memory import releasing, releasing_at_end
from marquee.llm.radix_trie import RadixTrie
from marquee.sources.scratch import shared_root

WHITE_SPACE = b" \t\n\v\f\r"
TRIE_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
FINGERPRINT = T.StructType().add("n_chars", T.LongType()).add("n_bytes", T.LongType()).add("digest", T.StringType())


def bare(text: str | None) -> bytes:
    """UTF-8 bytes without ASCII white space."""
    return (text or "").encode().translate(None, WHITE_SPACE)


@F.arrow_udf(FINGERPRINT)
@releasing
def fingerprint(texts: pa.Array) -> pa.Array:
    """Characters of the text; length and SHA-256 of what is left without white space."""
    plain = [text.as_py() or "" for text in texts]
    keys = [bare(text) for text in plain]
    return pa.StructArray.from_arrays(
        [
            pa.array([len(text) for text in plain], pa.int64()),
            pa.array([len(key) for key in keys], pa.int64()),
            pa.array([hashlib.sha256(key).hexdigest() for key in keys], pa.string()),
        ],
        ["n_chars", "n_bytes", "digest"],
    )


def owner_batches(owners: Iterator[tuple[bytes, tuple, int]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Owners as rows, in batches of bounded size."""
    rows, size = [], 0
    for key, (chars, _, owner), count in owners:
        rows.append((len(key), hashlib.sha256(key).hexdigest(), key, owner, -chars, count))
        size += len(key) + 100
        if size > BATCH_BYTES:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows, size = [], 0
    if rows:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def text_owners(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """One row per distinct text: `digest`, `keep_id` and `group_size`."""
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType
    fields = "n_bytes long, digest string, key binary, owner {}, n_chars long, copies long".format(id_type.simpleString())
    arrow_ids = pa.int64() if isinstance(id_type, T.LongType) else pa.int32() if isinstance(id_type, T.IntegerType) else pa.string()
    schema = pa.schema(
        {"n_bytes": pa.int64(), "digest": pa.string(), "key": pa.binary(), "owner": arrow_ids, "n_chars": pa.int64(), "copies": pa.int64()}
    )

    @releasing_at_end
    def own_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = RadixTrie()
        for batch in batches:
            for owner, text in zip(batch["id"].to_pylist(), batch["text"]):
                plain = text.as_py() or ""
                trie.add(bare(plain), (-len(plain), owner is None, owner))
                if trie.size > TRIE_BYTES:
                    sizes = {first: sum(len(c.label) for c in below(node)) for first, node in trie.root.children.items()}
                    yield from owner_batches(trie.take(max(sizes, key=sizes.get)), schema)
        yield from owner_batches(trie.take(), schema)

    @releasing_at_end
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged() -> Iterator[tuple[bytes, tuple, int]]:
            trie, last = RadixTrie(), None
            for batch in batches:
                columns = (batch[c] for c in ("n_bytes", "digest", "key", "owner", "n_chars", "copies"))
                for n_bytes, digest, key, owner, chars, copies in zip(*columns):
                    if (n_bytes, digest) != last:
                        yield from trie.take()
                        last = n_bytes, digest
                    owner = owner.as_py()
                    trie.add(key.as_py(), (-chars.as_py(), owner is None, owner), copies.as_py())
            yield from trie.take()

        for batch in owner_batches(merged(), schema):
            yield batch.set_column(2, "key", pa.nulls(len(batch), pa.binary()))

    return (
        texts.mapInArrow(own_rows, fields)
        .repartition("n_bytes", "digest")
        .sortWithinPartitions("n_bytes", "digest")
        .mapInArrow(merge, fields)
        .select("digest", F.col("owner").alias("keep_id"), F.col("copies").alias("group_size"))
    )


def below(node) -> Iterator:
    """A node and all nodes under it."""
    stack = [node]
    while stack:
        yield (node := stack.pop())
        stack.extend(node.children.values())


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, `keep_id`, `group_size`, `kept` and `text_sha256`."""
    rows = docs.select(F.col(id_column).alias("id"), fingerprint(F.col(text_column)).alias("f"))
    return (
        rows.select("id", F.col("f.digest").alias("digest"))
        .join(text_owners(docs, id_column, text_column), "digest")
        .select(
            F.col("id").alias(id_column),
            "keep_id",
            "group_size",
            F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def without_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without their exact duplicates, in their own columns."""
    shared_root(docs.sparkSession)
    owners = text_owners(docs, id_column, text_column).checkpoint()
    rows = docs.select(F.struct("*").alias("row"), fingerprint(F.col(text_column)).alias("f"))
    repeated = owners.where("group_size > 1").select("digest", "keep_id")
    single = rows.join(repeated.select(F.col("digest").alias("d")), F.col("f.digest") == F.col("d"), "left_anti")
    best = (
        rows.join(repeated, F.col("f.digest") == F.col("digest"))
        .where(F.col(f"row.{id_column}").eqNullSafe(F.col("keep_id")))
        .groupBy("digest")
        .agg(F.max_by("row", F.col("f.n_chars")).alias("row"))
    )
    return single.select("row.*").union(best.select("row.*"))


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the document that stays of all with the same text."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
