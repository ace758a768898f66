"""Keeping the memory of Python workers small, since Spark uses them again for later jobs."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]

ROWS = 1000


def release_memory() -> None:
    """Give what this process no longer needs back to the system."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def in_slices(step: Callable[[Batches], Batches], rows: int = ROWS) -> Callable[[Batches], Batches]:
    """A step for mapInArrow that takes batches a few rows at a time and leaves no memory behind."""

    def run(batches: Batches) -> Batches:
        yield from step(batch.slice(at, rows) for batch in batches for at in range(0, len(batch), rows))
        release_memory()

    return run
