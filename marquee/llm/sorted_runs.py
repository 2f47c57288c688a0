"""Sorted runs of strings: front-coded for transport, and merged without comparing known prefixes again.

A front-coded run stores of each string only what it doesn't share with the one
before it. The merge reads the shared lengths along with the strings. Every
loser in its tree remembers how long a prefix it shares with the string that
beat it; two contenders are then compared by these lengths, and by bytes only
where the lengths are equal, from there on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

#: Strings must be shorter than this, so that a length fits in a byte.
MOST_BYTES = 256


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that share `known` bytes at least."""
    end = min(len(a), len(b))
    if a[known:end] == b[known:end]:
        return end
    while known < end and a[known] == b[known]:
        known += 1
    return known


def front_coded(strings: Iterable[bytes]) -> tuple[bytes, bytes, bytes]:
    """Of sorted strings: the lengths shared with the string before, the lengths of the rest, and the rest itself."""
    shared, sizes, rest, last = bytearray(), bytearray(), [], b""
    for string in strings:
        same = common_prefix(last, string)
        shared.append(same)
        sizes.append(len(string) - same)
        rest.append(string[same:])
        last = string
    return bytes(shared), bytes(sizes), b"".join(rest)


def decoded(shared: bytes, sizes: bytes, rest: bytes) -> Iterator[tuple[int, bytes]]:
    """The strings of a front-coded run, each with the length it shares with the one before."""
    string, at = b"", 0
    for same, size in zip(shared, sizes):
        string = string[:same] + rest[at : at + size]
        at += size
        yield same, string


def merged(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, bytes, int]]:
    """All strings of sorted runs in order: the length shared with the string before, the string, and the number of its run."""
    if not runs:
        return
    ended = -1, b""
    strings = [b""] * len(runs)
    #: Of each inner node from 1 on: the run that lost there and the length it shares with the string that beat it.
    losers = [(0, 0)] * len(runs)

    def advance(run: int) -> int:
        same, strings[run] = next(runs[run], ended)
        return same

    def play(node: int, run: int, same: int) -> tuple[int, int]:
        """Let a run meet the loser at a node; the winner goes on."""
        other, other_same = losers[node]
        if same == other_same and same >= 0:
            a, b = strings[run], strings[other]
            same = common_prefix(a, b, same)
            if a[same:] <= b[same:]:
                losers[node] = other, same
                return run, other_same
            losers[node] = run, same
            return other, other_same
        if same > other_same:
            return run, same
        losers[node] = run, same
        return other, other_same

    def first_winner(node: int) -> tuple[int, int]:
        if node >= len(runs):
            return node - len(runs), advance(node - len(runs))
        losers[node] = first_winner(2 * node)
        return play(node, *first_winner(2 * node + 1))

    run, same = first_winner(1)
    while same >= 0:
        yield same, strings[run], run
        node, same = (run + len(runs)) // 2, advance(run)
        while node:
            run, same = play(node, run, same)
            node //= 2
