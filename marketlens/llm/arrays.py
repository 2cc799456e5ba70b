"""Vectorised text primitives for tasks that work on Arrow batches.

A batch of texts is handled as one flat array (UTF-8 bytes or code points)
plus offsets, so splitting and hashing cost a few numpy passes per character
and no Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}

# Space, tab, line feed, vertical tab, form feed and carriage return.
IS_BLANK = np.zeros(256, bool)
IS_BLANK[[0x20, *range(0x09, 0x0E)]] = True
KEEP_CASE = np.arange(256, dtype=np.uint8)
LOWER_ASCII = KEEP_CASE.copy()
LOWER_ASCII[ord("A"):ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambler (shift-multiply rounds)."""
    v = values.astype(np.uint64)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


BYTE_VALUES = mix(np.arange(1, 257))


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 20), base, np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        if len(known) <= 1 << 21:  # one very long text does not stay in memory
            _powers[base] = known
    return known[:n]


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of values[start:end] for every span, from one prefix sum."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    spans = (sums[ends] - sums[starts]) * _power(_INVERSE, len(values) + 1)[starts]
    return mix(spans + (ends - starts).astype(np.uint64))


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset of each; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every blank-separated word, and for each text the
    index of its first word (one more entry than texts). Words end with their text."""
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    word = ~IS_BLANK[data]
    before = np.empty(len(data), bool)
    before[:1] = False
    before[1:] = word[:-1]
    starts = np.flatnonzero(word & (~before | edge[:-1]))
    after = np.empty(len(data), bool)
    after[-1:] = False
    after[:-1] = word[1:]
    ends = np.flatnonzero(word & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of every range, one range after another."""
    if not len(starts):
        return np.zeros(0, np.int64)
    ends = np.cumsum(lengths)
    return np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)


def binary_rows(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per data[bounds[i]:bounds[i + 1]], without a copy per value."""
    offsets = np.ascontiguousarray(bounds * data.itemsize, dtype=np.int64)
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))],
    ).cast(pa.binary())


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of rows with about `size` bytes of text, so that
    memory follows the text and not the row count. A longer text stays whole."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        _, offsets = flat_bytes(column)
        row = 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
            yield batch.slice(row, stop - row)
            row = stop
    pa.default_memory_pool().release_unused()  # the worker may wait for long, or go on with other work
