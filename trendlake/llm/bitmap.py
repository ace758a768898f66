"""A bitmap of the keys that a later join can meet, to drop other rows before they are shuffled.

Its size is fixed, however many keys there are.  Rows that it lets through by
chance are dropped by the join itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trendlake.llm.words import mix

BITS = 1 << 25


def _places(keys: np.ndarray) -> np.ndarray:
    return mix(keys.view(np.uint64)) % np.uint64(BITS)


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    marks = np.zeros(BITS, dtype=bool)
    for batch in batches:
        marks[_places(batch.column(0).to_numpy())] = True
    yield pa.RecordBatch.from_arrays([pa.array([np.packbits(marks, bitorder="little").tobytes()])], names=["bits"])


def key_bitmap(keys: DataFrame) -> np.ndarray:
    """The 4 MB bitmap of a column of non-null longs."""
    wanted = np.zeros(BITS // 8, dtype=np.uint8)
    for row in keys.coalesce(8).mapInArrow(_mark, "bits binary").toLocalIterator():
        wanted |= np.frombuffer(row.bits, dtype=np.uint8)
    return wanted


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys may be among those marked; never false for one that is."""
    place = _places(keys)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
