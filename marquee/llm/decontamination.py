"""Benchmark passages in documents, found by winnowing.

A window is 13 consecutive words of a benchmark item. Wherever a document
repeats a window, all its words there are hit.

Winnowing keeps, of every nine consecutive five-word hashes, the least one. Two
texts that share 13 words share nine such hashes, so they keep the same one:
every shared window leads to a common fingerprint. Where fingerprints of a
document and an item meet, the texts are aligned and compared word for word,
and runs of 13 equal words or more are hits. An item of fewer than 13 words is
a single window of its own length, for which every run of as many words is a
fingerprint.

Benchmark items are the small side. They are taken in blocks of bounded size;
each block is broadcast and passes over the documents, which are never shuffled.

Defined results: null texts have no words and no hits; an item without words
has no window; items without an id hit words but aren't named.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.memory import releasing
from marquee.llm.words import ALPHANUMERIC, gram_hashes, word_blocks, word_hashes

WINDOW_WORDS, GRAM_WORDS = 13, 5
KEPT_OF = WINDOW_WORDS - GRAM_WORDS + 1
#: Words of benchmark items that are broadcast at once, about 100 MB as an index.
BLOCK_WORDS = 2_000_000
HITS = (
    T.StructType()
    .add("n_words", T.LongType())
    .add("n_hit", T.LongType())
    .add("spans", T.ArrayType(T.LongType()))
    .add("items", T.ArrayType(T.StringType()))
)

HITS_ARROW = pa.struct(
    {"n_words": pa.int64(), "n_hit": pa.int64(), "spans": pa.list_(pa.int64()), "items": pa.list_(pa.string())}
)


def fingerprints(grams: np.ndarray) -> np.ndarray:
    """Places of the leftmost least hash in every KEPT_OF consecutive ones."""
    if len(grams) < KEPT_OF:
        return np.empty(0, np.int64)
    least, width = grams, 1
    while width < KEPT_OF:
        step = min(width, KEPT_OF - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    place = np.full(len(least), -1)
    for i in range(KEPT_OF - 1, -1, -1):
        place[grams[i : i + len(least)] == least] = i
    return np.unique(place + np.arange(len(least)))


class ItemIndex:
    """Fingerprints of a block of benchmark items."""

    def __init__(self, items: list[tuple[str | None, np.ndarray]]):
        self.ids = [item for item, _ in items]
        self.words = [words for _, words in items]
        lengths = {WINDOW_WORDS, *(len(words) for words in self.words if len(words) < WINDOW_WORDS)}
        self.tables = {}
        for length in lengths:
            found = []
            for i, words in enumerate(self.words):
                if min(len(words), WINDOW_WORDS) == length:
                    grams = gram_hashes(words, min(length, GRAM_WORDS) if length == WINDOW_WORDS else length)
                    places = fingerprints(grams) if length == WINDOW_WORDS else np.zeros(1, np.int64)
                    found.append((grams[places], np.full(len(places), i), places))
            if found:
                hashes, owners, places = map(np.concatenate, zip(*found))
                order = np.argsort(hashes)
                self.tables[length] = hashes[order], owners[order], places[order]

    def meetings(self, words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Items and the place in `words` where each would begin, for every common fingerprint."""
        hashes, owners, places = self.tables[length]
        grams = gram_hashes(words, GRAM_WORDS if length == WINDOW_WORDS else length)
        at = fingerprints(grams) if length == WINDOW_WORDS else np.arange(len(grams))
        begin, end = np.searchsorted(hashes, grams[at], "left"), np.searchsorted(hashes, grams[at], "right")
        met = end > begin
        at, begin, end = at[met], begin[met], end[met]
        counts = end - begin
        entries = np.repeat(end - np.cumsum(counts), counts) + np.arange(counts.sum())
        pairs = np.stack([owners[entries], np.repeat(at, counts) - places[entries]])
        return tuple(np.unique(pairs, axis=1))

    def hits(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Begin, end and item of every run of words that covers whole windows of an item."""
        for length in self.tables:
            for item, offset in zip(*self.meetings(words, length)):
                own = self.words[item]
                begin, end = max(offset, 0), min(offset + len(own), len(words))
                equal = np.zeros(end - begin + 2, bool)
                equal[1:-1] = words[begin:end] == own[begin - offset : end - offset]
                edges = np.flatnonzero(equal[1:] != equal[:-1])
                for first, last in zip(edges[::2], edges[1::2]):
                    if last - first >= length:
                        yield int(begin + first), int(begin + last), int(item)


def benchmark_blocks(items: DataFrame, id_column: str, text_column: str) -> Iterator[ItemIndex]:
    """Indexes of items with about BLOCK_WORDS words each; at least one."""
    block, size, made = [], 0, False
    for item, text in items.select(F.col(id_column).cast("string"), F.col(text_column)).toLocalIterator():
        if len(words := word_hashes(text, ALPHANUMERIC)):
            block.append((item, words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield ItemIndex(block)
            block, size, made = [], 0, True
    if block or not made:
        yield ItemIndex(block)


def merged_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words as ordered spans that don't touch."""
    merged: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if merged and begin <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((begin, end))
    return merged


def find_hits(texts: list[str | None], before: list[dict | None], index: ItemIndex) -> list[dict]:
    """Hits of each text, together with those that earlier blocks found."""
    rows: list[dict] = []
    for words, bounds in word_blocks(texts, ALPHANUMERIC):
        sizes = np.diff(bounds)
        # A word that no item has stands between two texts, so that no run crosses them.
        begins = bounds[:-1] + np.arange(len(sizes))
        found: dict[int, list[tuple[int, int, int]]] = {}
        for begin, end, item in index.hits(np.insert(words, bounds[1:], np.uint64(0))):
            i = int(np.searchsorted(begins, begin, "right")) - 1
            found.setdefault(i, []).append((begin - int(begins[i]), end - int(begins[i]), item))
        first = len(rows)
        for i, size in enumerate(sizes.tolist()):
            earlier = before[first + i] or {"spans": [], "items": []}
            flat, new = earlier["spans"], found.get(i, [])
            spans = merged_spans([*zip(flat[::2], flat[1::2]), *((b, e) for b, e, _ in new)])
            ids = {index.ids[item] for _, _, item in new} - {None} | set(earlier["items"])
            rows.append(
                {"n_words": size, "n_hit": sum(e - b for b, e in spans), "spans": [*chain(*spans)], "items": sorted(ids)}
            )
    return rows


def add_hits(block: Broadcast) -> Callable[[Column, Column], Column]:
    """A function of texts and earlier hits that adds the hits of a block of items."""

    @F.arrow_udf(HITS)
    @releasing
    def match(texts: pa.Array, before: pa.Array) -> pa.Array:
        return pa.array(find_hits(texts.to_pylist(), before.to_pylist(), block.value), HITS_ARROW)

    return match


def benchmark_hits(docs: DataFrame, items: DataFrame, text: Column, item_id: str = "item_id", item_text: str = "text") -> Column:
    """A struct for each text of `docs`: `n_words`, `n_hit`, `spans` of hit words (begin, end, begin, ...) and `items`."""
    hits = F.lit(None).cast(HITS)
    for index in benchmark_blocks(items, item_id, item_text):
        hits = add_hits(docs.sparkSession.sparkContext.broadcast(index))(text, hits)
    return hits


def is_contaminated(hits: Column) -> Column:
    """At least one word in twenty is hit."""
    return (hits["n_hit"] > 0) & (hits["n_hit"] * 20 >= hits["n_words"])


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit words, items found and the verdict for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = docs.select("doc_id", benchmark_hits(docs, items, F.col("text")).alias("hits"))
    return found.select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(F.col("hits")).alias("contaminated"),
    )
