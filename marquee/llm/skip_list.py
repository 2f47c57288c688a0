"""An indexable skip list over the units of a text.

The lowest lane holds short segments of the text; each express lane above it
joins WIDTH nodes of the lane below to one. A node carries how many units
begin in it and how many code points do, so that a descent from the top finds
where the unit of any rank begins, in bytes and in code points, and looks at
single bytes in one segment only.

A unit is a run of ASCII letters or any other single character.
"""

from __future__ import annotations

import numpy as np

SEGMENT_BYTES = 1024
WIDTH = 16
SLICE_SEGMENTS = 1024
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True


def beginnings(data: np.ndarray, before: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether a unit and whether a code point begins at each byte of UTF-8, given the byte before the first or 0."""
    letter = LETTER[data]
    points = (data & 0xC0) != 0x80
    units = points.copy()
    units[1:] &= ~(letter[1:] & letter[:-1])
    units[:1] &= not (LETTER[before] and letter[0])
    return units, points


class UnitIndex:
    """Finds units of a text, given as UTF-8 bytes, by their rank."""

    def __init__(self, data: np.ndarray):
        self.data = data
        step = SEGMENT_BYTES * SLICE_SEGMENTS
        widths = [np.empty((0, 2), np.int64)]
        for at in range(0, len(data), step):
            part = data[at : at + step]
            places = np.arange(0, len(part), SEGMENT_BYTES)
            begins = beginnings(part, data[at - 1] if at else 0)
            widths.append(np.stack([np.add.reduceat(b, places, dtype=np.int64) for b in begins], 1))
        self.lanes = [np.concatenate(widths)]
        while len(self.lanes[-1]) > 1:
            self.lanes.append(np.add.reduceat(self.lanes[-1], np.arange(0, len(self.lanes[-1]), WIDTH)))
        self.units, self.points = self.lanes[-1].sum(0).tolist()

    def beginning(self, rank: int) -> tuple[int, int]:
        """The byte and the code point where the unit of this rank begins; the end of the text for the number of units."""
        if rank == self.units:
            return len(self.data), self.points
        node, units, points = 0, 0, 0
        for lane in reversed(self.lanes):
            node *= WIDTH
            while units + lane[node, 0] <= rank:
                units += int(lane[node, 0])
                points += int(lane[node, 1])
                node += 1
        at = node * SEGMENT_BYTES
        starts, characters = beginnings(self.data[at : at + SEGMENT_BYTES], self.data[at - 1] if at else 0)
        inside = int(np.flatnonzero(starts)[rank - units])
        return at + inside, points + int(characters[:inside].sum())
