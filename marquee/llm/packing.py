"""Packing of tokenized documents into training sequences of equal attention cost.

A piece of n tokens costs n for its linear layers and n^2 / sequence length for
its attention. Documents are taken in descending order of length; each goes to
the sequence of the lowest cost that still has room for all of it, and where
none has, it is cut to fill the one with the most room.

Tasks pack their own rows in pools of bounded size, so nothing is shuffled. A
pool has as many sequences as its tokens need. What is left over after the full
ones makes a few shorter ones whose lengths are powers of two, which need no
padding.

Defined results: a null text is an empty document, which is its end token
alone. Ids may be null or repeat; each row is packed for itself.
"""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.memory import releasing_at_end
from marquee.llm.token_counts import BLOCK_CHARS, blocks, byte_stream, library, needs_library, normalized
from marquee.llm.transducer import END, WORD_END, byte_symbols

SEQUENCE_TOKENS = 4096
#: Tokens that are packed together.
POOL_TOKENS = 1_000_000


@cache
def encoder(path: str) -> tiktoken.Encoding:
    """The tokenizer for texts cut into pre-tokens; END behind each of them stands for the vocabulary's mark of a word's end.

    Token ids are numbered in the order of merges, so they serve as the ranks too.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    own = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
    added = {token["content"] for token in model["added_tokens"]}
    ranks = {}
    for token, i in model["model"]["vocab"].items():
        if token not in added:
            body = token.removesuffix(WORD_END)
            ranks[bytes(map(own.get, body)) + bytes([END]) * (body != token)] = i
    return tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})


def token_ids(texts: list[str | None], path: str) -> list[bytes]:
    """Token ids of each text as little-endian 32-bit integers."""
    found: list[list[bytes]] = [[] for _ in texts]
    special = {i for i, text in enumerate(texts) if text and needs_library(text, path)}
    for i in special:
        found[i].append(np.array(library(path).encode(texts[i], add_special_tokens=False).ids, "<u4").tobytes())
    plain = (normalized("" if i in special else text or "") for i, text in enumerate(texts))
    for rows, text in blocks(plain):
        stream, bounds = byte_stream(rows, text)
        data, cuts = stream.tobytes(), bounds.tolist()
        for (row, _), begin, end in zip(rows, cuts, cuts[1:]):
            ids = encoder(path).encode_to_numpy(data[begin:end].decode(), disallowed_special=())
            found[row].append(ids.astype("<u4").tobytes())
    return [b"".join(parts) for parts in found]


def capacities(tokens: int, length: int) -> np.ndarray:
    """Full sequences, then the powers of two that make up the rest."""
    rest = tokens % length
    return np.array([length] * (tokens // length) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1])


def pack(sizes: np.ndarray, length: int = SEQUENCE_TOKENS) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces of documents of the given sizes: document, start, length, sequence and offset there."""
    room = capacities(int(sizes.sum()), length)
    filled = np.zeros_like(room)
    cost = np.where(room == length, 0.0, np.inf)  # shorter sequences come last
    for document in np.argsort(-sizes, kind="stable").tolist():
        start, left = 0, int(sizes[document])
        while left:
            fits = np.flatnonzero(room >= left)
            sequence = int(fits[cost[fits].argmin()] if len(fits) else room.argmax())
            n = min(left, int(room[sequence]))
            yield document, start, n, sequence, int(filled[sequence])
            room[sequence] -= n
            filled[sequence] += n
            cost[sequence] += n + n * n / length
            start, left = start + n, left - n


def packed_sequences(
    docs: DataFrame, tokenizer_path: str, end_token: int, length: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id", text_column: str = "text", group_column: str | None = None,
) -> DataFrame:
    """One row per piece of a document, with its token ids and its place in a sequence.

    `ids` are little-endian 32-bit integers. Each document ends with `end_token`.
    With `group_column`, a text column, documents of different groups never share
    a sequence, and the pieces keep their group.
    """
    group = F.col(group_column) if group_column else F.lit(None)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), group.cast("string").alias("group"))
    id_type = texts.schema[0].dataType.simpleString()
    end = np.array([end_token], "<u4").tobytes()

    @releasing_at_end
    def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        for group, names, documents in pools(batches, tokenizer_path, end):
            sizes = np.array([len(ids) // 4 for ids in documents])
            rows = sorted(pack(sizes, length), key=lambda piece: piece[3:])
            document, start, size, sequence, offset = map(np.array, zip(*rows))
            ids = [documents[d][4 * s : 4 * (s + n)] for d, s, n, _, _ in rows]
            yield pa.record_batch(
                [names.take(pa.array(document)), start, size, pa.array(ids, pa.binary()), sizes[document], sequence + first, offset,
                 pa.array([group] * len(rows), pa.string())],
                names=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "group"],
            )
            first += int(sequence.max()) + 1

    fields = f"id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, group string"
    packed = texts.mapInArrow(pack_rows, fields).withColumnRenamed("id", id_column)
    return packed.withColumnRenamed("group", group_column) if group_column else packed.drop("group")


def pools(batches: Iterator[pa.RecordBatch], path: str, end: bytes) -> Iterator[tuple[str | None, pa.Array, list[bytes]]]:
    """Group, ids and token ids of documents, in pools of one group each. About POOL_TOKENS tokens wait at most; then the largest pool goes."""
    names, documents, sizes = defaultdict(list), defaultdict(list), Counter()
    for batch in batches:
        begins = np.append(0, np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0)))
        begin = 0
        while begin < len(batch):  # as many texts at once as a block has characters, or one
            stop = max(begin + 1, int(np.searchsorted(begins, begins[begin] + BLOCK_CHARS)))
            part = batch.slice(begin, min(stop, len(batch)) - begin)
            begin = stop
            tokens = [ids + end for ids in token_ids(part.column(1).to_pylist(), path)]
            groups = part.column(2).to_pylist()
            for group in dict.fromkeys(groups):
                rows = [i for i, own in enumerate(groups) if own == group]
                names[group].append(part.column(0).take(pa.array(rows)))
                documents[group] += [tokens[i] for i in rows]
                sizes[group] += sum(len(tokens[i]) for i in rows) // 4
            while sizes.total() >= POOL_TOKENS:
                group = max(sizes, key=sizes.get)
                yield group, pa.concat_arrays(names.pop(group)), documents.pop(group)
                del sizes[group]
    for group in names:
        yield group, pa.concat_arrays(names[group]), documents[group]


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens; checksums stand for the token ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_sequences(docs, path, end_token=2).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
