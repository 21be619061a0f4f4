"""Vectorised hashing of words and other byte runs in Arrow text columns.

Texts arrive as Arrow columns, so their UTF-8 bytes lie in one buffer.  The
functions here cut that buffer into slices of whole texts, find runs of bytes
in it and give every run a 64-bit hash without a Python loop over words.
Equal runs have equal hashes in every process; different runs collide with a
chance of about 2**-64 each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; longer texts form a slice of their own.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: Lower case for A-Z only; every other byte stands for itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: True for bytes of words: all but space and the control characters 9 to 13.
WORD_BYTES = np.ones(256, bool)
WORD_BYTES[[32, 9, 10, 11, 12, 13]] = False

_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
LOWER_VALUES = _BYTE_VALUES[LOWER]
EXACT_VALUES = _BYTE_VALUES

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            table = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


def text_slices(column: pa.Array | pa.ChunkedArray,
                most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of whole texts; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of True that cross no text boundary."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= ~inside[:-1]
    after[:-1] |= ~inside[1:]
    return np.flatnonzero(inside & before), np.flatnonzero(inside & after) + 1


def hash_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of runs, from one 64-bit value per byte."""
    powers, inverses = _powers_to(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                inside: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words of a slice, and where each text's words begin and end."""
    starts, ends = runs(inside[data], offsets)
    return hash_runs(LOWER_VALUES[data], starts, ends), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words in each text, and each text's bounds among them.

    A text with fewer words, but not none, has its whole sequence as one run.
    """
    counts = np.diff(bounds)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(sizes)])
    factors = mix(np.arange(7, 7 + width, dtype=np.uint64)) | np.uint64(1)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    first = np.repeat(bounds[:-1] - out_bounds[:-1], sizes) + np.arange(out_bounds[-1])
    limit = np.repeat(bounds[1:], sizes)
    total = np.zeros(len(first), np.uint64)
    for i in range(width):
        total += np.where(first + i < limit, padded[first + i], np.uint64(0)) * factors[i]
    return mix(total), out_bounds


def texts_of(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES):
    """Yield (columns other than the text as a batch slice, bytes, offsets) over all batches."""
    for batch in batches:
        others = batch.select([n for n in batch.schema.names if n != column])
        for first, data, offsets in text_slices(batch.column(column), most):
            yield others.slice(first, len(offsets) - 1), data, offsets
