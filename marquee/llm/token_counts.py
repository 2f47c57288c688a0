"""Token counts of whole texts, from a tokenizer compiled to a finite-state transducer.

The tokenizer is a `tokenizers` file of byte-pair encoding with word ends:
text is composed (NFC), lower-cased and cut into runs of letters, single
digits, runs of other characters and English contractions; each piece is then
tokenized for itself.

Defined results: a null or empty text has no tokens. Texts that spell out added
special tokens, or hold characters newer than Python's Unicode tables, go to the
tokenizer library itself.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm.transducer import END, TokenCounter

#: Characters with Unicode's White_Space property.
WHITE_SPACE = [*range(9, 14), 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]
SPACE, LETTER, NUMBER, OTHER, UNKNOWN = range(5)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Characters that are segmented together; it bounds a task's memory.
BLOCK_CHARS = 500_000


@cache
def character_kinds() -> np.ndarray:
    """For each code point: white space, letter, number, other, or unknown to Python."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        category = unicodedata.category(chr(code))
        if category[0] in "LN":
            kinds[code] = LETTER if category[0] == "L" else NUMBER
        elif category == "Cn":
            kinds[code] = UNKNOWN
    kinds[WHITE_SPACE] = SPACE
    return kinds


@cache
def counter(path: str) -> TokenCounter:
    """One compiled tokenizer for each worker process."""
    return TokenCounter(path)


@cache
def special_tokens(path: str) -> re.Pattern:
    with open(path, encoding="utf-8") as file:
        added = [t["content"] for t in json.load(file)["added_tokens"]]
    return re.compile("|".join(map(re.escape, added)) or r"(?!)")


@cache
def library(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def needs_library(text: str, path: str) -> bool:
    """Whether a text has special tokens or unknown characters."""
    if "<" in text and special_tokens(path).search(text):
        return True
    return not text.isascii() and bool((character_kinds()[np.frombuffer(text.encode("utf-32-le"), np.uint32)] == UNKNOWN).any())


def normalized(text: str) -> str:
    """Composed and lower-cased one character at a time, so without the final form of sigma."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def pieces(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The pre-tokens of a text as code points, each followed by END, and the place in `text` that each code point has."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = character_kinds()[codes]
    starts = np.ones(len(codes) + 1, bool)
    starts[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == NUMBER)
    quotes = np.flatnonzero((codes == ord("'")) & starts[:-1])
    for i in quotes.tolist():
        if ending := next((c for c in CONTRACTIONS if text.startswith(c, i + 1)), None):
            starts[i + 1] = False
            starts[i + 1 + len(ending)] = True
    black = kinds != SPACE
    places = np.flatnonzero(black)
    ends = starts[1:][black]
    at = np.arange(len(places)) + np.cumsum(ends) - ends
    stream = np.full(len(places) + int(ends.sum()), END, np.uint32)
    stream[at] = codes[black]
    where = np.empty(len(stream), np.int64)
    where[at] = places
    where[at[ends] + 1] = places[ends]
    return stream, where


def blocks(texts: Iterable[str], limit: int = BLOCK_CHARS) -> Iterator[tuple[list[int], str]]:
    """Texts joined to blocks of about `limit` characters: for each, the rows and the lengths of their parts, and the text.

    A longer text is cut behind white space, which no pre-token crosses.
    """
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        begin = 0
        while begin < len(text):
            end = begin + limit - size
            if end < len(text):
                space = re.compile(r"\s").search(text, end)
                end = space.end() if space else len(text)
            part = text[begin:end] + " "
            rows.append((row, len(part)))
            parts.append(part)
            size += len(part)
            begin = end
            if size >= limit:
                yield rows, "".join(parts)
                rows, parts, size = [], [], 0
    if rows:
        yield rows, "".join(parts)


def byte_stream(rows: list[tuple[int, int]], text: str) -> tuple[np.ndarray, np.ndarray]:
    """The pre-tokens of a block as bytes, each followed by END, and where each of its parts begins and ends there."""
    codes, where = pieces(text)
    stream = np.frombuffer(codes.tobytes().decode("utf-32-le").encode(), np.uint8)
    # One byte of each code point begins it, so places in the text carry over to bytes.
    first = np.append(np.flatnonzero((stream & 0xC0) != 0x80), len(stream))
    ends = np.cumsum([length for _, length in rows])
    return stream, np.append(0, first[np.searchsorted(where, ends)])


def count_tokens(texts: list[str | None], path: str) -> np.ndarray:
    """Tokens of each text."""
    counts = np.zeros(len(texts), np.int64)
    plain = [text or "" for text in texts]
    for i, text in enumerate(plain):
        if needs_library(text, path):
            counts[i] = len(library(path).encode(text, add_special_tokens=False).ids)
            plain[i] = ""
    for rows, text in blocks(map(normalized, plain)):
        stream, bounds = byte_stream(rows, text)
        if len(stream):
            total = np.append(0, np.cumsum(counter(path).emissions(stream), dtype=np.int64))
            np.add.at(counts, [row for row, _ in rows], np.diff(total[bounds]))
    return counts


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens of a text column under the tokenizer file `tokenizer`."""

    @F.arrow_udf("long")
    def tokens(column: pa.Array) -> pa.Array:
        return pa.array(count_tokens(column.to_pylist(), tokenizer))

    return tokens(text)


def run_token_counts(spark: SparkSession, data_dir: str, context: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > context)
