"""A small classification tree over a table of numbers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Tree:
    """A leaf with its answer, or a question: is this column at most this value?"""

    answer: bool
    column: int = -1
    value: float = 0.0
    yes: Tree | None = None
    no: Tree | None = None

    def decide(self, row: tuple[float, ...]) -> bool:
        node = self
        while node.yes is not None:
            node = node.yes if row[node.column] <= node.value else node.no
        return node.answer


def impurity(labels: np.ndarray) -> float:
    """Rows times Gini impurity."""
    share = labels.mean() if len(labels) else 0.0
    return len(labels) * share * (1 - share)


def grow(rows: np.ndarray, labels: np.ndarray) -> Tree:
    """Split where impurity falls most, until leaves are pure or rows are equal; ties go to the first column."""
    leaf = Tree(bool(labels.mean() >= 0.5))
    if labels.all() or not labels.any():
        return leaf
    choices = []
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for value in (values[1:] + values[:-1]) / 2:
            below = rows[:, column] <= value
            choices.append((impurity(labels[below]) + impurity(labels[~below]), column, value))
    if not choices:
        return leaf
    _, column, value = min(choices)
    below = rows[:, column] <= value
    return Tree(leaf.answer, column, value, grow(rows[below], labels[below]), grow(rows[~below], labels[~below]))
