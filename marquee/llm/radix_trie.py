"""A Patricia trie over byte strings whose terminal nodes hold the owner of equal strings."""

from __future__ import annotations

from collections.abc import Iterator


class Node:
    """One compressed edge and what lies below it."""

    __slots__ = ("children", "count", "label", "owner")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, Node] = {}
        self.owner: tuple | None = None
        self.count = 0


def common_length(key: bytes, at: int, label: bytes) -> int:
    """Length of the longest common beginning of key[at:] and label, by bisection."""
    low, high = 0, min(len(label), len(key) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if key.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


class RadixTrie:
    """Distinct byte strings with the least owner and the number of their copies."""

    def __init__(self) -> None:
        self.root = Node(b"")
        self.size = 0

    def add(self, key: bytes, owner: tuple, count: int = 1) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                child = node.children[key[at]] = Node(key[at:])
                self.size += len(key) - at + 200  # about what a node takes
                at = len(key)
            elif key.startswith(child.label, at):
                at += len(child.label)
            else:
                shared = common_length(key, at, child.label)
                fork = node.children[key[at]] = Node(child.label[:shared])
                self.size += 200
                child.label = child.label[shared:]
                fork.children[child.label[0]] = child
                child, at = fork, at + shared
            node = child
        node.owner = owner if node.owner is None else min(node.owner, owner)
        node.count += count

    def take(self, subtree: int | None = None) -> Iterator[tuple[bytes, tuple, int]]:
        """Remove the subtree under a first byte, or all, and return its strings with owner and count."""
        if subtree is None:
            stack, self.root, self.size = [(b"", self.root)], Node(b""), 0
        else:
            stack = [(b"", self.root.children.pop(subtree))]
        while stack:
            before, node = stack.pop()
            key = before + node.label
            if subtree is not None:
                self.size -= len(node.label) + 200
            if node.owner is not None:
                yield key, node.owner, node.count
            stack.extend((key, child) for child in node.children.values())
