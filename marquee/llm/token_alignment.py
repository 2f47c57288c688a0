"""Alignment of the tokens of two tokenizers, and how consistent it is over a corpus.

Tokenizer A is byte-level BPE (a `tokenizers` file), B is a `sentencepiece`
model. Both tokenize the whole text with a space in front. Where a token of A
and one of B end at the same byte, the two are linked, and such ends cut the
text into groups.

Most shared ends lie before a token that both tokenizers mark with a space.
These are the anchors: they cut a text into windows of a few tokens, which
repeat all over a corpus. Windows are therefore aligned once and remembered by
their token ids.

Of two linked tokens, one ends the other, so the vocabularies alone tell which
pairs can be linked: less than the sum of all token lengths. Their counts over
the whole corpus thus fit in a table of fixed size, whatever the number of
documents, and each document's links are then looked up in it.

Defined results: null and empty texts have no tokens. Neither have texts that
the tokens of A or B don't spell out exactly, as when a text holds U+2581,
which B writes for a space. Special tokens inside texts are plain text. Every
row counts for itself, whether or not ids or texts repeat.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.transducer import byte_symbols
from marquee.sources.scratch import new_folder

#: How byte-level BPE cuts texts before it merges.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE_MARK = "▁"
#: Half of the windows that are remembered at once, and the most tokens that one of them has.
REMEMBERED, WINDOW_TOKENS = 100_000, 24
#: Windows that are looked up together.
BLOCK_WINDOWS = 50_000
#: Texts that are aligned together have about so many bytes.
BLOCK_BYTES = 1 << 20


class Aligner:
    """Both tokenizers, the pairs of tokens that can be linked, and the windows aligned so far."""

    def __init__(self, path_a: str, path_b: str):
        with open(path_a, encoding="utf-8") as file:
            model = json.load(file)
        own = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        added = {token["content"] for token in model["added_tokens"]}
        ranks = {bytes(map(own.get, token)): i for token, i in model["model"]["vocab"].items() if token not in added}
        self.a = tiktoken.Encoding("A", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [self.piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.sizes_a, self.sizes_b = (np.array(list(map(len, tokens))) for tokens in (self.bytes_a, self.bytes_b))
        self.all_bytes_b = np.frombuffer(b"".join(self.bytes_b), np.uint8)
        self.starts_b = np.cumsum(self.sizes_b) - self.sizes_b
        self.spaced_a, self.spaced_b = (np.array([t[:1] == b" " for t in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        self.windows: dict[tuple[bytes, bytes], tuple[str, bytes]] = {}
        self.older = self.windows
        self.written = [f"{i}{mark}" for i in range(max(len(self.bytes_a), len(self.bytes_b))) for mark in ",|;"]
        self.written_sizes = np.array(list(map(len, self.written)))
        self.pairs = self.possible_pairs(ranks)

    def piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        if self.b.is_control(i) or self.b.is_unknown(i):
            return b""
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()

    def possible_pairs(self, ranks: dict[bytes, int]) -> np.ndarray:
        """All pairs of which one token ends the other, as sorted numbers a * 2^32 + b."""
        by_bytes: dict[bytes, list[int]] = {}
        for i, token in enumerate(self.bytes_b):
            if token:
                by_bytes.setdefault(token, []).append(i)
        pairs = {(a << 32) + b for token, a in ranks.items() for k in range(len(token)) for b in by_bytes.get(token[k:], ())}
        pairs |= {(ranks[t[k:]] << 32) + b for t, ids in by_bytes.items() for k in range(1, len(t)) if t[k:] in ranks for b in ids}
        return np.array(sorted(pairs))

    def aligned(self, keys: list[tuple[bytes, bytes]]) -> list[tuple[str, bytes]]:
        """The groups of each window as text, and its links as places in `pairs`.

        Both sides of a window have the same bytes, so all are aligned as one text.
        """
        a, b = (np.frombuffer(b"".join(key[side] for key in keys), np.int32) for side in (0, 1))
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        shared = np.zeros(int(ends_a[-1]) + 1, np.int8)
        shared[ends_a] += 1
        shared[ends_b] += 1
        last_a, last_b = shared[ends_a] == 2, shared[ends_b] == 2
        links = np.searchsorted(self.pairs, (a[last_a].astype(np.int64) << 32) + b[last_b]).astype("<i4").tobytes()
        # Each group's tokens of A stand before its tokens of B; `written` has every id with each mark that may follow.
        before_a = np.append(0, np.flatnonzero(last_b) + 1)[np.cumsum(last_a) - last_a]
        before_b = (np.flatnonzero(last_a) + 1)[np.cumsum(last_b) - last_b]
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before_a] = 3 * a + last_a
        order[np.arange(len(b)) + before_b] = 3 * b + 2 * last_b
        text = "".join(map(self.written.__getitem__, order.tolist()))
        tokens_a, tokens_b = (np.cumsum([len(key[side]) // 4 for key in keys]) for side in (0, 1))
        chars = np.cumsum(self.written_sizes[order])[tokens_a + tokens_b - 1].tolist()
        cuts = (4 * np.cumsum(last_a)[tokens_a - 1]).tolist()
        return [(text[i : j - 1], links[k:m]) for i, j, k, m in zip([0, *chars], chars, [0, *cuts], cuts)]

    def look_up(self, keys: list[tuple[bytes, bytes]]) -> list[tuple[str, bytes]]:
        """The alignments of windows, given their ids as 32-bit integers. New ones are remembered if they are short.

        When enough new windows have come, only those seen since the last such moment stay.
        """
        found = list(map(self.windows.get, keys))
        missing = {key for key, known in zip(keys, found) if known is None}
        if not missing:
            return found
        new = [key for key in missing if key not in self.older]
        known = {key: self.older[key] for key in missing.difference(new)}
        known.update(zip(new, self.aligned(new) if new else ()))
        if len(self.windows) >= REMEMBERED:
            self.windows, self.older = {}, self.windows
        self.windows.update((key, own) for key, own in known.items() if len(key[0]) + len(key[1]) <= 4 * WINDOW_TOKENS)
        return [own or known[key] for key, own in zip(keys, found)]

    def spelled(self, b: np.ndarray) -> np.ndarray:
        """The bytes of tokens of B, one after the other."""
        sizes = self.sizes_b[b]
        shift = self.starts_b[b] - np.cumsum(sizes) + sizes
        return self.all_bytes_b[np.repeat(shift, sizes) + np.arange(sizes.sum())]

    def tokens(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids of both tokenizers for all texts, and how many each text has. It has none if B doesn't spell it out."""
        own_b = [np.array(self.b.encode(text or ""), np.int32) for text in texts]
        b = np.concatenate(own_b)
        n_b = np.array([len(own) for own in own_b])
        data = self.spelled(b).tobytes()
        ends = np.append(0, np.cumsum(self.sizes_b[b]))[np.cumsum(n_b)].tolist()
        is_exact = np.array([bool(t) and data[i:j] == f" {t}".encode() for t, i, j in zip(texts, [0, *ends], ends)])
        # Byte-level tokens spell out any text.
        own_a = [self.a.encode_to_numpy(f" {t}", disallowed_special=()) if ok else np.empty(0, np.uint32) for t, ok in zip(texts, is_exact)]
        return np.concatenate(own_a).astype(np.int32), b[np.repeat(is_exact, n_b)], np.array([len(own) for own in own_a]), n_b * is_exact

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, str, bytes]]:
        """For each text: tokens of A, tokens of B, groups, links."""
        a, b, n_a, n_b = self.tokens(texts)
        bounds_a, bounds_b = np.append(0, np.cumsum(n_a)), np.append(0, np.cumsum(n_b))
        starts_a = np.append(0, np.cumsum(self.sizes_a[a]))
        starts_b = np.append(0, np.cumsum(self.sizes_b[b]))
        # Anchors: bytes where both tokenizers begin a token with a space. A text begins with one.
        anchors = np.zeros(int(starts_a[-1]) + 1, np.int8)
        anchors[starts_a[:-1][self.spaced_a[a]]] += 1
        anchors[starts_b[:-1][self.spaced_b[b]]] += 1
        cuts_a = np.append(np.flatnonzero(anchors[starts_a[:-1]] == 2), len(a))
        cuts_b = np.append(np.flatnonzero(anchors[starts_b[:-1]] == 2), len(b))
        firsts = np.searchsorted(cuts_a, bounds_a)
        data_a, data_b, windows_a, windows_b = a.tobytes(), b.tobytes(), (4 * cuts_a).tolist(), (4 * cuts_b).tolist()
        found = []
        for i in range(0, len(cuts_a) - 1, BLOCK_WINDOWS):
            own_a, own_b = windows_a[i : i + BLOCK_WINDOWS + 1], windows_b[i : i + BLOCK_WINDOWS + 1]
            found += self.look_up([(data_a[i:j], data_b[k:m]) for i, j, k, m in zip(own_a, own_a[1:], own_b, own_b[1:])])
        for n, m, first, last in zip(n_a.tolist(), n_b.tolist(), firsts.tolist(), firsts[1:].tolist()):
            own = found[first:last]
            yield n, m, ";".join([groups for groups, _ in own]), b"".join([links for _, links in own])


@cache
def aligner(path_a: str, path_b: str) -> Aligner:
    """One aligner for each worker process."""
    return Aligner(path_a, path_b)


def text_blocks(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts in lists of about BLOCK_BYTES."""
    block, size = [], 0
    for text in texts:
        block.append(text.as_py())
        size += len(block[-1] or "") + 1
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def aligned_tokens(docs: DataFrame, path_a: str, path_b: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, `n_a`, `n_b`, `groups` as text, and `links`.

    `groups` reads `a1,a2|b1;a3|b2,b3`. `links` are places in `Aligner.pairs` as little-endian 32-bit integers.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def align_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in text_blocks(batch.column(1)):
                n_a, n_b, groups, links = zip(*aligner(path_a, path_b).align(block))
                columns = [batch.column(0).slice(at, len(block)), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64())]
                columns += [pa.array(groups, pa.string()), pa.array(links, pa.binary())]
                yield pa.record_batch(columns, names=["id", "n_a", "n_b", "groups", "links"])
                at += len(block)

    fields = f"id {texts.schema[0].dataType.simpleString()}, n_a long, n_b long, groups string, links binary"
    return texts.mapInArrow(align_rows, fields).withColumnRenamed("id", id_column)


def link_counts(aligned: DataFrame, pairs: int) -> np.ndarray:
    """How many links of all documents hold each of the possible pairs. Tasks count their own rows first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(pairs, np.int64)
        for batch in batches:
            for links in batch.column(0):
                np.add.at(total, np.frombuffer(links.as_buffer(), "<i4"), 1)
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], names=["pair", "n"])

    counts = np.zeros(pairs, np.int64)
    summed = aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts[summed["pair"].to_numpy()] = summed["n"].to_numpy()
    return counts


def with_link_statistics(aligned: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Adds `n_links`, `n_best` and `count_sum` to stored alignments.

    `count_sum` adds up, over a document's links, how often the corpus links
    the same two tokens. `n_best` counts the links to the token of A that is
    linked most often to their token of B, ties included.
    """
    pairs = aligner(path_a, path_b).pairs
    counts = link_counts(aligned, len(pairs))
    token_b = pairs & 0xFFFFFFFF
    most = np.zeros(int(token_b.max()) + 1, np.int64)
    np.maximum.at(most, token_b, counts)
    table = aligned.sparkSession.sparkContext.broadcast((counts, counts == most[token_b]))

    @F.arrow_udf("n_links long, n_best long, count_sum long")
    def statistics(links: pa.Array) -> pa.Array:
        count, is_best = table.value
        own = [np.frombuffer(row.as_buffer(), "<i4") for row in links]
        columns = [[len(x) for x in own], [int(is_best[x].sum()) for x in own], [int(count[x].sum()) for x in own]]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n_links", "n_best", "count_sum"])

    return aligned.select(F.struct("*").alias("row"), statistics("links").alias("s")).select("row.*", "s.*")


def run_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens, groups and links of every document; a digest stands for the groups."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = aligned_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), *paths)
    folder = new_folder(spark, "aligned-tokens")
    n_groups = F.octet_length("links") / 4  # each group ends with a link
    digest = F.when(F.col("groups") != "", F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    aligned.select(
        "doc_id", "n_a", "n_b", n_groups.cast("long").alias("n_groups"), digest.alias("groups_sha256"), "links"
    ).write.parquet(folder)
    found = with_link_statistics(spark.read.parquet(folder), *paths)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
