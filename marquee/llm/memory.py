"""Memory of Python workers, which live on from task to task and share an executor's memory with the others."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def release_memory() -> None:
    """Give back to the system what is free but still held by the allocators."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def releasing(function: Callable) -> Callable:
    """A function for Arrow batches that gives memory back after each call."""

    @wraps(function)
    def wrapped(*columns: pa.Array) -> pa.Array:
        try:
            return function(*columns)
        finally:
            release_memory()

    return wrapped


def releasing_at_end(function: Callable) -> Callable:
    """A function from batches to batches that gives memory back when all are done."""

    @wraps(function)
    def wrapped(batches: Iterator) -> Iterator:
        yield from function(batches)
        release_memory()

    return wrapped
