"""Helpers shared by the corpus operators: columns without name clashes and texts as numpy arrays.

Inside tasks, texts arrive as Arrow columns.  ``slices`` cuts them into runs of
whole rows holding a bounded number of bytes, so memory does not depend on how
many rows a batch has; one longer text forms a slice of its own.  ``word_hashes``
finds the words of a slice without creating a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

SLICE_BYTES = 1 << 21

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def packed(df: DataFrame, *columns: str) -> DataFrame:
    """All columns of ``df`` in one struct ``row``, beside the ``columns`` an operator works on.

    Whatever else the table holds, and however it is named, is out of the way of
    the operator's own column names; ``row.*`` brings it back.
    """
    return df.select(F.struct("*").alias("row"), *[F.col(c) for c in columns])


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once per row, however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words_of(text: Column) -> Column:
    """The words of a text as an array, in order (null for null)."""
    return F.array_remove(F.split(text, SPACE), "")


def slices(batches: Iterable[pa.RecordBatch], text: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with at most ``max_bytes`` of text, or one longer row."""
    for batch in batches:
        ends = flat_bytes(batch.column(batch.schema.get_field_index(text)))[1][1:]
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows end to end, and the offsets that part them (null counts as empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the finaliser of SplitMix64), so that any of their bits can be used."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, A-Z lower-cased, of all rows end to end, and the word offsets of the rows.

    The hash is a polynomial in the word's bytes, taken from running sums, then scattered.
    """
    data, offsets = flat_bytes(column)
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_IS_SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:n]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | edge[1:n]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * _powers(_BASE, n), out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, n)[starts])
    return hashes, np.searchsorted(starts, offsets).astype(np.int64)


def word_lines(column: pa.Array) -> np.ndarray:
    """For every word that ``word_hashes`` finds, a number that the words of its line share and no others."""
    data, offsets = flat_bytes(column)
    inside = ~_IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[offsets[:-1][np.diff(offsets) > 0]] |= inside[offsets[:-1][np.diff(offsets) > 0]]
    starts = np.flatnonzero(first)
    return np.cumsum(data == 10)[starts] + np.searchsorted(offsets, starts, side="right") if len(starts) else starts
