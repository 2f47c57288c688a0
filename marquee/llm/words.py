"""Words of whole texts as 64-bit hashes, computed with NumPy over the UTF-8 bytes.

A-Z count as a-z. Which bytes belong to words is a parameter. Equal words have
equal hashes; different words collide with probability about 2^-64.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np

SLICE_BYTES = 1 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers in which every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_bytes(breaks: bytes) -> np.ndarray:
    """A table that is true for the bytes of words, given all the bytes between words."""
    table = np.ones(256, bool)
    table[list(breaks)] = False
    return table


#: Words end at ASCII white space.
SPACED = word_bytes(b" \t\n\v\f\r")
#: Words are runs of ASCII letters, digits and characters beyond ASCII.
ALPHANUMERIC = word_bytes(bytes(b for b in range(128) if not re.match(rb"[0-9A-Za-z]", bytes([b]))))

BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * MULTIPLIER)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
STEP = np.uint64(0xD1342543DE82EF95)
BACK = np.uint64(pow(int(STEP), -1, 1 << 64))
powers = {step: np.ones(1, np.uint64) for step in (STEP, BACK)}


def powers_of(step: np.uint64, n: int) -> np.ndarray:
    if len(powers[step]) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), step)
        factors[0] = 1
        powers[step] = np.cumprod(factors)
    return powers[step][:n]


def hashed_words(data: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of UTF-8 bytes and the byte where it starts."""
    hashes, places, begin = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while begin < len(data):
        end = min(begin + SLICE_BYTES, len(data))
        while end < len(data) and table[data[end]]:  # a word stays whole
            end += 1
        part = data[begin:end]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = table[part]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[part] * powers_of(STEP, len(part)), out=sums[1:])
        hashes.append(mixed((sums[ends] - sums[starts]) * powers_of(BACK, len(part) + 1)[starts]))
        places.append(starts + begin)
        begin = end
    return np.concatenate(hashes), np.concatenate(places)


def word_hashes(text: str | None, table: np.ndarray) -> np.ndarray:
    """The hash of each word in order; none for null."""
    return hashed_words(np.frombuffer((text or "").encode(), np.uint8), table)[0]


def word_blocks(texts: Iterable[str | None], table: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of many texts, in blocks of about SLICE_BYTES.

    Each block has the hashes of its texts in order and their bounds: text i of
    the block has the words from bounds[i] to bounds[i + 1].
    """
    parts, size = [], 0
    for text in texts:
        parts.append((text or "").encode())
        size += len(parts[-1]) + 1
        if size >= SLICE_BYTES:
            yield hashed_parts(parts, table)
            parts, size = [], 0
    if parts:
        yield hashed_parts(parts, table)


def hashed_parts(parts: list[bytes], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes, starts = hashed_words(np.frombuffer(b"\n".join(parts), np.uint8), table)
    begins = np.cumsum([0, *(len(part) + 1 for part in parts)])
    return hashes, np.searchsorted(starts, begins)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of n words; none if there are fewer."""
    count = max(len(words) - n + 1, 0)
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total = total * MULTIPLIER + words[i : i + count]
    return mixed(total)
