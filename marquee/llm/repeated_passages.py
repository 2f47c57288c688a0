"""Passages that an earlier document already has, removed byte by byte.

Every string of 50 bytes belongs to the document with the smallest id that
holds it. In all other documents the bytes it covers are removed; passages may
overlap, and are judged on the texts as they came in.

Sorting every suffix would mean exchanging 50 bytes for each byte of text, so
each string is represented by an anchor: of its 31 runs of 20 bytes, the one
with the least hash. Equal strings have equal anchors, and neighbouring strings
mostly share theirs, which makes about 16 of them one piece.

1. Documents are dealt to groups of bounded size. Each group sends the hashes
   of its anchors, and learns which of them other documents have too.
2. For these, it sorts the suffixes that begin at the anchors, each as far as
   its piece reaches, followed by what stands before the anchor. Equal ones
   become one, with the smallest id. The sorted run goes out front-coded.
3. Runs are merged in a loser tree. Suffixes that agree on an anchor arrive one
   after another, and give the owner of every string of 50 bytes in them.
4. Each group removes what its documents don't own.

A passage in a third of all documents is sent once by each group, so no task
gets a row for each copy. Texts are shuffled once; all steps read that shuffle.

Defined results: a null text is empty. Ids are integers; a null id comes after
all others. Documents that share an id don't remove each other's passages.
Cuts may fall inside a character, so the text that stays is binary.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.sorted_runs import decoded, front_coded, merged
from marquee.llm.words import BACK, STEP, mixed, powers_of

SPAN, GRAM = 50, 20
CHOICES = SPAN - GRAM + 1
#: Bytes of text in a group, and those that are hashed at once.
GROUP_BYTES, SLICE = 16 << 20, 1 << 19
POSITION = np.uint64((1 << 20) - 1)
BYTE_HASHES = mixed(np.arange(5001, 5257, dtype=np.uint64))
#: UTF-8 never has this byte, so it marks where a suffix ends.
SUFFIX_END = b"\xff"
#: Bits of the hash that tells the anchors of a bucket apart. A clash only lets some bytes travel in vain.
NAME_BITS = 40
NO_ID = np.iinfo(np.int64).max


@dataclass
class Pieces:
    """Runs of strings of SPAN bytes that share their anchor: where each begins, how many strings, bytes before the anchor."""

    begin: np.ndarray
    strings: np.ndarray
    before: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    owner: np.ndarray

    def cut(self, rows: np.ndarray) -> Pieces:
        return Pieces(*(column[rows] for column in vars(self).values()))


class Group:
    """The texts of a group, one after another.

    An anchor is named by its bucket and a hash of NAME_BITS, of which only the hash is sent.
    """

    def __init__(self, table: pa.Table, buckets: int):
        self.buckets = buckets
        texts = table["text"].combine_chunks().fill_null(b"")
        self.ids = table["id"].to_numpy()
        self.ends = np.cumsum([0, *pa.compute.binary_length(texts).to_pylist()])
        self.text = b"".join(text.as_buffer() for text in texts)

    def anchor_names(self, grams: np.ndarray) -> np.ndarray:
        """Anchors have small hashes, so these are mixed again to spread them over all buckets."""
        hashes = mixed(grams)
        bucket = (hashes >> np.uint64(NAME_BITS)) % np.uint64(self.buckets)
        return bucket << np.uint64(NAME_BITS) | hashes & np.uint64((1 << NAME_BITS) - 1)

    def pieces(self) -> Pieces:
        data = np.frombuffer(self.text, np.uint8)
        found = [self.slice_pieces(data[at : at + SLICE + SPAN - 1], at) for at in range(0, max(len(data), 1), SLICE)]
        columns = [np.concatenate(parts) for parts in zip(*found)]
        return Pieces(*columns, self.ids[np.searchsorted(self.ends, columns[0], "right") - 1])

    def slice_pieces(self, data: np.ndarray, at: int) -> tuple[np.ndarray, ...]:
        if len(data) < SPAN:
            return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_HASHES[data] * powers_of(STEP, len(data)), out=sums[1:])
        back = powers_of(BACK, len(data) + 1)
        grams = mixed((sums[GRAM:] - sums[:-GRAM]) * back[: len(data) - GRAM + 1])
        least, width = grams & ~POSITION | np.arange(len(grams), dtype=np.uint64), 1
        while width < CHOICES:
            step = min(width, CHOICES - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        anchors = (least & POSITION).astype(np.int64)
        first, last = np.searchsorted(self.ends, [at, at + len(data)], "right")
        for end in (self.ends[first:last] - at).tolist():  # strings don't cross the end of a text
            anchors[max(end - SPAN + 1, 0) : end] = -1
        edges = np.flatnonzero(np.diff(anchors, prepend=-2, append=-2))
        begin, end = edges[:-1], edges[1:]
        whole = anchors[begin] >= 0
        begin, end = begin[whole], end[whole]
        content = mixed((sums[end + SPAN - 1] - sums[begin]) * back[begin])
        return begin + at, end - begin, anchors[begin] - begin, self.anchor_names(grams[anchors[begin]]), content


def is_among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array."""
    return np.append(known, values[:1])[np.searchsorted(known, values)] == values if len(known) else np.zeros(len(values), bool)


def bucket_bounds(names: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins in sorted names of anchors, and the end."""
    return np.append(np.searchsorted(names, np.arange(buckets, dtype=np.uint64) << np.uint64(NAME_BITS)), len(names))


def packed(names: np.ndarray) -> bytes:
    """The hashes of anchors in one bucket."""
    return names.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : NAME_BITS // 8].tobytes()


def unpacked(hashes: pa.Scalar, bucket: int = 0) -> np.ndarray:
    """The names of anchors, given their hashes and their bucket."""
    data = np.frombuffer(hashes.as_buffer(), np.uint8).reshape(-1, NAME_BITS // 8)
    return np.pad(data, ((0, 0), (0, 8 - NAME_BITS // 8))).view("<u8").ravel() | np.uint64(bucket << NAME_BITS)


def anchor_hashes(table: pa.Table, buckets: int) -> pa.Table:
    """A group's anchors by bucket; those of several documents come twice."""
    pieces = Group(table, buckets).pieces()
    order = np.lexsort((pieces.owner, pieces.anchor))
    anchor, owner = pieces.anchor[order], pieces.owner[order]
    first = np.diff(anchor, prepend=anchor[:1] ^ np.uint64(1)) != 0
    other = ~first & (np.diff(owner, prepend=owner[:1]) != 0)
    values = np.sort(np.concatenate([anchor[first], np.unique(anchor[other])]))
    bounds = bucket_bounds(values, buckets)
    rows = [packed(values[a:b]) for a, b in zip(bounds, bounds[1:])]
    group = pa.array([table["group"][0].as_py()] * buckets, pa.int32())
    return pa.table({"bucket": pa.array(range(buckets), pa.int32()), "group": group, "anchors": pa.array(rows, pa.binary())})


def shared_anchors(table: pa.Table) -> pa.Table:
    """For each group, those of its anchors in a bucket that several documents have."""
    runs = [unpacked(run) for run in table["anchors"]]
    every = np.sort(np.concatenate(runs))
    several = every[1:][every[1:] == every[:-1]]
    rows = []
    for run in runs:
        own = run[is_among(run, several)]
        rows.append(packed(own[np.diff(own, prepend=own[:1] ^ np.uint64(1)) != 0]))
    return pa.table({"bucket": table["bucket"], "group": table["group"], "anchors": pa.array(rows, pa.binary())})


def suffix_runs(table: pa.Table, shared: pa.Table, buckets: int) -> pa.Table:
    """A group's sorted, front-coded suffixes at shared anchors, by bucket, with their smallest ids."""
    group = Group(table, buckets)
    pieces = group.pieces()
    names = (unpacked(hashes, bucket.as_py()) for bucket, hashes in zip(shared["bucket"], shared["anchors"]))
    known = np.sort(np.concatenate([np.empty(0, np.uint64), *names]))
    pieces = pieces.cut(is_among(pieces.anchor, known))
    pieces = pieces.cut(np.lexsort((pieces.owner, pieces.content, pieces.anchor)))
    pieces = pieces.cut(np.diff(pieces.content, prepend=pieces.content[:1] ^ np.uint64(1)) != 0)
    bounds, text, rows = bucket_bounds(pieces.anchor, buckets), group.text, []
    for bucket, (first, last) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
        own = pieces.cut(slice(first, last))
        anchor, end = own.begin + own.before, own.begin + own.strings + SPAN - 1
        strings = [text[b:c] + SUFFIX_END + text[a:b] for a, b, c in zip(own.begin.tolist(), anchor.tolist(), end.tolist())]
        order = sorted(range(len(strings)), key=strings.__getitem__)
        if order:
            coded = front_coded(map(strings.__getitem__, order))
            rows.append((bucket, table["group"][0].as_py(), *coded, own.content[order].tobytes(), own.owner[order].tobytes()))
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows), RUNS)] if rows else [[]] * len(RUNS), schema=RUNS)


RUNS = pa.schema(
    {"bucket": pa.int32(), "group": pa.int32(), "shared": pa.binary(), "sizes": pa.binary(), "rest": pa.binary()}
    | {"content": pa.binary(), "owner": pa.binary()}
)


def string_owners(members: list[tuple[bytes, int]]) -> Iterator[list[tuple[int, int]]]:
    """For each suffix with the same anchor: the owners of its strings, as (first string, owner) wherever the owner changes."""
    owners: dict[bytes, int] = {}
    pieces: dict[bytes, list[bytes]] = {}
    for suffix, owner in members:
        if suffix not in pieces:
            right, _, left = suffix.partition(SUFFIX_END)
            piece = left + right
            pieces[suffix] = [piece[i : i + SPAN] for i in range(len(piece) - SPAN + 1)]
        for string in pieces[suffix]:
            if owners.get(string, NO_ID) >= owner:
                owners[string] = owner
    for suffix, _ in members:
        found, last = [], None
        for i, string in enumerate(pieces[suffix]):
            if (owner := owners[string]) != last:
                found.append((i, owner))
                last = owner
        yield found


def piece_owners(table: pa.Table) -> pa.Table:
    """Merge the runs of a bucket; for each group, the owners of the strings in its pieces."""
    columns = (table[name].to_pylist() for name in ("shared", "sizes", "rest"))
    runs = [decoded(*run) for run in zip(*columns)]
    least = [iter(array("q", owners)) for owners in table["owner"].to_pylist()]
    places, offsets, owners = [array("i") for _ in runs], [bytearray() for _ in runs], [array("q") for _ in runs]
    counts = [0] * len(runs)

    def settle(members: list[tuple[bytes, int]], sources: list[int], alike: bool) -> None:
        found = [[(0, min((owner for _, owner in members), default=NO_ID))]] * len(members) if alike else string_owners(members)
        for run, changes in zip(sources, found):
            for offset, owner in changes:
                places[run].append(counts[run])
                offsets[run].append(offset)
                owners[run].append(owner)
            counts[run] += 1

    members, sources, alike = [], [], True
    for same, suffix, run in merged(runs):
        if same < GRAM:
            settle(members, sources, alike)
            members, sources, alike = [], [], True
        elif same < len(suffix) or len(members[-1][0]) != same:
            alike = False
        members.append((suffix, next(least[run])))
        sources.append(run)
    settle(members, sources, alike)
    content = [np.frombuffer(c.as_buffer(), np.uint64)[np.frombuffer(p, np.int32)].tobytes() for c, p in zip(table["content"], places)]
    rows = [content, [*map(bytes, offsets)], [o.tobytes() for o in owners]]
    return pa.table([table["group"], *(pa.array(c, pa.binary()) for c in rows)], names=["group", "content", "offset", "owner"])


def foreign_spans(group: Group, found: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of bytes begin and end that lie in strings of other documents."""
    content, offset, owner = (
        np.concatenate([np.empty(0, t), *(np.frombuffer(run.as_buffer(), t) for run in found[name])])
        for name, t in (("content", np.uint64), ("offset", np.uint8), ("owner", np.int64))
    )
    order = np.lexsort((offset, content))
    content, offset, owner = content[order], offset[order].astype(np.int64), owner[order]
    # The strings of an entry end where the next entry of the same piece begins.
    until = np.full(len(content), SPAN)
    until[:-1] = np.where(content[1:] == content[:-1], offset[1:], SPAN)
    pieces = group.pieces()
    pieces = pieces.cut(is_among(pieces.content, content))
    first, last = (np.searchsorted(content, pieces.content, side) for side in ("left", "right"))
    counts = last - first
    piece = np.repeat(np.arange(len(counts)), counts)
    entry = np.arange(len(piece)) + np.repeat(last - np.cumsum(counts), counts)
    foreign = pieces.owner[piece] > owner[entry]
    piece, entry = piece[foreign], entry[foreign]
    begin = pieces.begin[piece] + offset[entry]
    end = pieces.begin[piece] + np.minimum(until[entry], pieces.strings[piece]) + SPAN - 1
    # Both ascend, as strings of one length do. A span begins behind a gap or with a text.
    text = np.searchsorted(group.ends, begin, "right")
    opens = np.append(True, (begin[1:] > end[:-1]) | (text[1:] != text[:-1]))[: len(begin)]
    return begin[opens], end[np.append(opens[1:], True)[: len(end)]]


def kept_texts(table: pa.Table, found: pa.Table) -> pa.Table:
    """Each document of a group without the passages that others own."""
    group = Group(table, buckets=1)
    begins, ends = foreign_spans(group, found)
    bounds = np.searchsorted(begins, group.ends)
    gone = np.append(0, np.cumsum(ends - begins))[bounds]
    starts, stops, kept = begins.tolist(), ends.tolist(), []
    for i, (begin, end) in enumerate(zip(group.ends.tolist(), group.ends[1:].tolist())):
        own = slice(bounds[i], bounds[i + 1])
        kept.append(b"".join(group.text[a:b] for a, b in zip([begin, *stops[own]], [*starts[own], end])))
    columns = {"n_bytes": np.diff(group.ends), "n_removed": np.diff(gone), "n_spans": np.diff(bounds)}
    return pa.table(
        {"id": table["row_id"]} | {name: pa.array(c, pa.int64()) for name, c in columns.items()} | {"kept": pa.array(kept, pa.binary())}
    )


def without_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, `n_bytes`, `n_removed`, `n_spans` (runs of removed bytes) and `kept`, as binary."""
    rows = docs.select(F.col(id_column).alias("row_id"), F.col(text_column).cast("binary").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = buckets = -(-size // GROUP_BYTES) or 1
    own_group = F.pmod(F.xxhash64("row_id", "text"), F.lit(groups)).cast("int")
    texts = rows.select("row_id", F.coalesce(F.col("row_id").cast("long"), F.lit(NO_ID)).alias("id"), "text", own_group.alias("group"))

    def hashes(table: pa.Table) -> pa.Table:
        return anchor_hashes(table, buckets)

    def runs(table: pa.Table, shared: pa.Table) -> pa.Table:
        return suffix_runs(table, shared, buckets)

    by_group = texts.groupBy("group")
    sent = by_group.applyInArrow(hashes, "bucket int, group int, anchors binary")
    shared = sent.groupBy("bucket").applyInArrow(shared_anchors, "bucket int, group int, anchors binary")
    suffixes = by_group.cogroup(shared.groupBy("group")).applyInArrow(
        runs, "bucket int, group int, shared binary, sizes binary, rest binary, content binary, owner binary"
    )
    owners = suffixes.groupBy("bucket").applyInArrow(piece_owners, "group int, content binary, offset binary, owner binary")
    id_type = rows.schema["row_id"].dataType.simpleString()
    kept = by_group.cogroup(owners.groupBy("group")).applyInArrow(
        kept_texts, f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return kept.withColumnRenamed("id", id_column)


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document; a digest stands for the text."""
    kept = without_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
