"""Hashed byte n-grams of Arrow string columns, computed with NumPy on whole batches.

Every n-gram of a text's UTF-8 bytes falls into one of 2**bits buckets. Batches are
walked in pieces of a few million bytes, so one very long text needs no more memory
than many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE = 1 << 21
_MIX = np.uint64(0x9E3779B97F4A7C15)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes end to end, and each row's start in them (one entry more than rows)."""
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[starts[0]:starts[-1]], starts - starts[0]


def buckets(data: np.ndarray, n: int, bits: int) -> np.ndarray:
    """The bucket of the n-gram (n up to 8) that starts at each byte of data."""
    size = max(0, len(data) - n + 1)
    grams = np.zeros(size, dtype=np.uint64)
    for i in range(n):
        grams <<= np.uint64(8)
        grams |= data[i:i + size]
    grams *= _MIX
    grams >>= np.uint64(64 - bits)
    return grams.astype(np.int32)


def pieces(column: pa.Array, n: int, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pieces of the column as (buckets, rows, bounds).

    ``rows`` are the texts that have n-grams in the piece, in order; those of ``rows[i]``
    are ``buckets[bounds[i, 0]:bounds[i, 1]]``. N-grams never cross two texts.
    """
    data, starts = text_bytes(column)
    last = starts[1:] - n + 1  # n-grams of a row start before this
    for lo in range(0, len(data), PIECE):
        hi = min(lo + PIECE, len(data))
        first, end = np.searchsorted(starts[1:], lo, "right"), np.searchsorted(starts, hi, "left")
        rows = np.arange(first, min(end, len(last)))
        bounds = np.stack([np.maximum(starts[rows], lo), np.minimum(last[rows], hi)], 1) - lo
        full = bounds[:, 1] > bounds[:, 0]
        yield buckets(data[lo:hi + n - 1], n, bits), rows[full], bounds[full]


def sums(column: pa.Array, weights: np.ndarray, n: int, bits: int) -> np.ndarray:
    """Each text's total weight over its n-grams: one row per text, one column per weight column."""
    out = np.zeros((len(column), weights.shape[1]))
    columns = [np.ascontiguousarray(w) for w in weights.T]
    for found, rows, bounds in pieces(column, n, bits):
        if len(rows):
            value = np.zeros(len(found) + 1)  # one more, so that an edge may be the end
            for k, weight in enumerate(columns):
                np.take(weight, found, out=value[:-1], mode="clip")
                out[rows, k] += np.add.reduceat(value, bounds.ravel())[::2]
    return out


def word_counts(column: pa.Array) -> np.ndarray:
    """Each text's runs of bytes above the space character."""
    data, starts = text_bytes(column)
    total = np.zeros(len(column), dtype=np.int64)
    for lo in range(0, len(data), PIECE):
        hi = min(lo + PIECE, len(data))
        inside = data[lo:hi] > 32
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[0] &= lo == 0 or data[lo - 1] <= 32
        first = starts[:-1][(starts[:-1] >= lo) & (starts[:-1] < hi)] - lo
        begins[first] = inside[first]
        before = np.append(0, np.cumsum(begins))
        total += before[np.clip(starts[1:] - lo, 0, hi - lo)] - before[np.clip(starts[:-1] - lo, 0, hi - lo)]
    return total


def counts(column: pa.Array, chosen: np.ndarray, n: int, bits: int) -> np.ndarray:
    """N-grams per bucket over the texts whose entry of ``chosen`` is true."""
    total = np.zeros(1 << bits, dtype=np.int64)
    for found, rows, bounds in pieces(column, n, bits):
        inside = np.zeros(len(found) + 1, dtype=np.int8)
        keep = chosen[rows]
        np.add.at(inside, bounds[keep, 0], 1)
        np.add.at(inside, bounds[keep, 1], -1)
        total += np.bincount(found[np.cumsum(inside[:-1], dtype=np.int8) > 0], minlength=1 << bits)
    return total


def holders(column: pa.Array, n: int, bits: int) -> np.ndarray:
    """Texts per bucket that hold an n-gram of it; a text in several pieces counts in each."""
    total = np.zeros(1 << bits, dtype=np.int64)
    for found, _, bounds in pieces(column, n, bits):
        for start, end in bounds:
            total[np.unique(found[start:end])] += 1
    return total
