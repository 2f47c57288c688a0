"""Byte-pair tokenizer compiled, on demand, to a deterministic transducer that counts tokens.

The input is a stream of bytes in which every pre-token ends with END. A state
stands for all beginnings of a pre-token that tokenize alike from here on. It
remembers, for each recent position that a longer token could still start
from, the last token there and how many tokens ago that was. Each transition
carries the change in the number of tokens; it may be negative, since a byte
can merge earlier tokens. Transitions are compiled when a text first takes
them.
"""

from __future__ import annotations

import json

import numpy as np

END = 10  # a line feed; pre-tokens hold no white space
WORD_END = "</w>"
CHUNK = 128
SHORT_HEAD = 12
#: Rounds in which the state maps of chunks inside long pre-tokens are tabulated.
MAP_ROUNDS = 6
#: Share of the states that may stay when the table is full.
MOST_KEPT = 0.9
#: Limit of a compiled table, and about what Python's objects for a state and for a remembered pair of tokens take.
TABLE_BYTES, STATE_BYTES, KEPT_BYTES = 176 << 20, 300, 180
#: The compiled table doubles until it grows by so many states at a time.
MOST_NEW_ROWS = 16_384


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


class TokenCounter:
    """Counts tokens of byte streams. `table_bytes` bounds what is compiled; beyond it, states not met lately go."""

    def __init__(self, path: str, table_bytes: int = TABLE_BYTES):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.rank = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(model["merges"])}
        self.tokens: dict[str, int] = model["vocab"]
        #: Tokens and their beginnings, so that states share one object for each.
        self.begun = {t: t for t in self.tokens}
        for token in self.tokens:
            for i in range(1, len(token.removesuffix(WORD_END)) + 1):
                self.begun.setdefault(token[:i], token[:i])
        self.symbols = byte_symbols()
        self.table_bytes = table_bytes
        self.column = np.full(256, -1, np.int64)
        self.width = 64
        #: Arrays of states that must stay valid while others are forgotten.
        self.held: list[np.ndarray] = []
        self.reset()

    def output_tables(self, rows: int) -> list[np.ndarray]:
        """What transitions output: here, the change in the number of tokens by state and column."""
        return [np.zeros((rows, self.width), np.int16)]

    def reset(self) -> None:
        """Forget the compiled table. State 0 is the start of a pre-token."""
        self.states = [("", (None,), (0,))]
        self.ids = {self.states[0]: 0}
        self.kept: dict[tuple[str, str], bool] = {}
        self.distances: dict[tuple, tuple] = {}
        self.marking = False
        self.next = np.full((1024, self.width), -1, np.int32)
        self.met = np.zeros(1024, bool)
        self.outputs = self.output_tables(1024)

    def is_full(self) -> bool:
        """Whether the table has reached its limit, in bytes. From nine tenths on, states are marked as they are met."""
        row = self.next[0].nbytes + sum(table[0].nbytes for table in self.outputs) + STATE_BYTES
        size = len(self.states) * row + len(self.kept) * KEPT_BYTES
        if not self.marking and 10 * size > 9 * self.table_bytes:
            self.marking = True
            self.met[:] = False
        return size > self.table_bytes

    def forget_unused(self, states: np.ndarray) -> np.ndarray:
        """Drop all states not met lately; returns the new numbers of the given ones.

        If most were met, only the given ones and those held stay.
        """
        keep = self.met[: len(self.states)]
        if keep.mean() > MOST_KEPT:
            keep[:] = False
        for needed in (states, *self.held):
            keep[needed] = True
        keep[0] = True
        old = np.flatnonzero(keep)
        new = np.append(np.where(keep, np.cumsum(keep) - 1, -1), -1)  # the last one is for transitions not compiled yet
        spare = ((0, MOST_NEW_ROWS), (0, 0))
        self.next = np.pad(new[self.next[old]].astype(np.int32), spare, constant_values=-1)
        self.outputs = [np.pad(table[old], spare[: table.ndim]) for table in self.outputs]
        self.met = np.zeros(len(self.next), bool)
        self.states = [self.states[i] for i in old.tolist()]
        self.ids = {state: i for i, state in enumerate(self.states)}
        self.kept, self.distances, self.marking = {}, {}, False
        for held in self.held:
            held[...] = new[held]
        return new[states]

    def number(self, state: tuple) -> int:
        """The number of a state, which is added if it is new."""
        to = self.ids.setdefault(state, len(self.ids))
        if to == len(self.states):
            self.states.append(state)
            if to == len(self.next):
                more = min(to, MOST_NEW_ROWS)
                self.next = np.pad(self.next, ((0, more), (0, 0)), constant_values=-1)
                self.met = np.pad(self.met, (0, more))
                self.outputs = [np.concatenate([old, new]) for old, new in zip(self.outputs, self.output_tables(more))]
        return to

    def columns(self, stream: np.ndarray) -> np.ndarray:
        """The table column of each byte; bytes get columns as they first appear."""
        for byte in np.flatnonzero(np.bincount(stream, minlength=256)):
            if self.column[byte] < 0:
                self.column[byte] = self.column.max() + 1
                if self.column[byte] == self.width:
                    self.width += 32
                    self.next = np.pad(self.next, ((0, 0), (0, 32)), constant_values=-1)
                    self.outputs = [np.pad(old, ((0, 0), (0, 32))) if old.ndim == 2 else old for old in self.outputs]
        return self.column[stream]

    def merged(self, symbols: list[str]) -> list[str]:
        """Apply merges by rank, the leftmost first, until none applies."""
        while len(symbols) > 1:
            ranks = [self.rank.get(pair, 1 << 30) for pair in zip(symbols, symbols[1:])]
            if (least := min(ranks)) == 1 << 30:
                break
            i = ranks.index(least)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols

    def stay(self, left: str | None, right: str) -> bool:
        """Whether the two tokens, side by side, tokenize as themselves."""
        if (known := self.kept.get((left, right))) is None:
            body = right.removesuffix(WORD_END)
            symbols = [*body[:-1], body[-1] + right[len(body) :]]
            known = self.merged([*(left or ""), *symbols]) == ([left, right] if left else [right])
            self.kept[left, right] = known
        return known

    def last_token(self, text: str, last: tuple, end: str) -> int:
        """Length of the last token of a beginning that ends in `text`; last[k] is the token before its last k symbols."""
        for n in range(min(len(text), len(last)), 0, -1):
            token = text[-n:] + end
            if token in self.tokens and self.stay(last[n - 1], token):
                return n
        raise ValueError(f"no token ends {text!r}")

    def compile(self, state: int, byte: int) -> None:
        """Fill in one transition."""
        text, last, back = self.states[state]
        if byte == END:
            n = self.last_token(text, last[1:], WORD_END) if text else 0
            to, change, token = 0, (1 - back[n] if n else 0), (text[-n:] + WORD_END if n else "")
        else:
            text += self.symbols[byte]
            n = self.last_token(text, last, "")
            change, token = 1 - back[n - 1], self.begun[text[-n:]]
            while text not in self.begun:
                text = text[1:]
            depth = len(text) + 1
            back = (0, *(b + change for b in back))[:depth]
            to = self.number((self.begun[text], (token, *last)[:depth], self.distances.setdefault(back, back)))
        self.next[state, self.column[byte]] = to
        self.add_output(state, self.column[byte], to, change, token)

    def add_output(self, state: int, column: int, to: int, change: int, token: str) -> None:
        """Remember the output of a transition, given the change in the number of tokens and the last token; "" for none."""
        self.outputs[0][state, column] = change

    def output(self, states: np.ndarray, columns: np.ndarray, reached: np.ndarray) -> np.ndarray:
        return self.outputs[0][states, columns]

    def run(self, rows: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run every row of bytes from its own state, in step. Returns the states reached and what each byte emitted."""
        columns = self.columns(rows.ravel()).reshape(rows.shape)
        emitted = np.empty(rows.shape[::-1], self.outputs[0].dtype)
        for i, column in enumerate(columns.T):
            reached = self.next[states, column]
            if (reached < 0).any():
                if self.is_full():
                    states = self.forget_unused(states)
                    reached = self.next[states, column]
                new = np.flatnonzero(reached < 0)
                for state, byte in set(zip(states[new].tolist(), rows[new, i].tolist())):
                    self.compile(state, byte)
                reached = self.next[states, column]
            emitted[i] = self.output(states, column, reached)
            if self.marking:
                self.met[reached] = True
            states = reached
        return states, emitted.T

    def emissions(self, stream: np.ndarray) -> np.ndarray:
        """What each byte of a stream that ends with END emits.

        The stream is cut into chunks that run side by side. What follows the
        first END of a chunk doesn't depend on the state before it, so it runs
        first. It ends in the state in which the next chunk starts, unless a
        pre-token is longer than a chunk; then state maps tell. The heads of
        all chunks run last.
        """
        chunks = np.full((-(-len(stream) // CHUNK), CHUNK), END, np.uint8)
        chunks.ravel()[: len(stream)] = stream
        is_end = chunks == END
        head = np.where(is_end.any(1), is_end.argmax(1) + 1, CHUNK)[:, None]
        in_head = np.arange(CHUNK) < head
        left, emitted = self.run(np.where(in_head, END, chunks).astype(np.uint8), np.zeros(len(chunks), np.int64))
        starts = np.concatenate([[0], left[:-1]])
        if len(inner := np.flatnonzero(~is_end.any(1))):
            self.start_inner_chunks(chunks, starts, inner)
        heads = np.where(in_head, chunks, END).astype(np.uint8)
        self.held = [starts]
        is_short = head[:, 0] <= SHORT_HEAD
        for rows in np.flatnonzero(is_short), np.flatnonzero(~is_short):  # so that few long ones don't hold up the rest
            width = head[rows].max(initial=0)
            emitted[rows, :width] += self.run(heads[rows, :width], starts[rows])[1]
        self.held = []
        return emitted.ravel()[: len(stream)]

    def start_inner_chunks(self, chunks: np.ndarray, starts: np.ndarray, inner: np.ndarray) -> None:
        """Find the states in which chunks start that follow chunks without END.

        The state map of a chunk is tabulated for the states that the chunk
        before it can end in: first from a guess, then from the guess's result,
        and so on. Mostly one or two rounds do, as what stands far back hardly
        matters. A parallel prefix scan composes the maps. Where a map lacks
        the state that arrives, that chunk runs by itself.
        """
        follows = np.append(False, np.diff(inner) == 1)
        entries, exits = [np.where(follows, 0, starts[inner])], []
        self.held = [starts, *entries]
        for _ in range(MAP_ROUNDS):
            exits.append(self.run(chunks[inner], entries[-1])[0].astype(np.int64))
            self.held.append(exits[-1])
            arriving = np.where(follows, np.append(0, exits[-1][:-1]), entries[0])
            if (arriving == np.stack(entries)).any(0).all():
                break
            entries.append(arriving)
            self.held.append(arriving)
        known, results = np.stack(entries[: len(exits)]), np.stack(exits)
        # steps[i, c]: where chunk i's map has the state in which column c of the map before it ends.
        unknown = len(known)
        steps = np.full((len(inner), unknown + 1), unknown)
        for column, result in enumerate(results):
            match = known[:, 1:] == result[:-1]
            steps[1:, column] = np.where(match.any(0), match.argmax(0), unknown)
        steps[~follows] = 0
        width = 1
        while width < len(steps):
            steps[width:] = np.take_along_axis(steps[width:], steps[:-width], 1)
            width *= 2
        found = steps[:, 0]
        self.held = [starts, known, results]
        for i, chunk in enumerate(inner.tolist()):
            if found[i] < unknown:
                state = results[found[i], i]
            else:
                state = self.run(chunks[chunk : chunk + 1], starts[chunk : chunk + 1])[0][0]
            starts[chunk + 1 : chunk + 2] = state
        self.held = []
