"""Repeated word passages through a compressed FM-index per shard.

A shard's passages are indexed by their Burrows-Wheeler transform, kept as a
wavelet matrix of packed bits. Documents are then streamed against it: backward
search gives the interval of all places where a window stands, and the interval
gives the smallest document among them. One symbol stands for ten words, so a
window of fifty words takes five steps.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame

from marketlens.llm.arrays import ragged
from marketlens.llm.passages import Units, gram_hashes, without_repeats

STREAM = 1 << 16  # windows searched at once


class WaveletMatrix:
    """Counts of a symbol in any prefix of a sequence, from packed bits."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.zeros(len(ones) // 64 * 8 + 8, np.uint8)
            packed[:-(-len(ones) // 8)] = np.packbits(ones, bitorder="little")
            words = packed.view("<u8")
            before = np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64))
            self.levels.append((bit, words, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, *ends: np.ndarray) -> list[np.ndarray]:
        """How often each symbol stands before each of `ends`."""
        places = [np.zeros_like(symbol), *ends]
        for bit, words, before, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            for k, i in enumerate(places):
                word = i >> 6
                mask = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
                ones = before[word] + np.bitwise_count(words[word] & mask)
                places[k] = np.where(one, zeros + ones, i - ones)
        return [p - places[0] for p in places[1:]]


class FmIndex:
    """Backward search for patterns of up to `depth` symbols (all above 0)."""

    def __init__(self, text: np.ndarray, depth: int):
        order, step = text, 1
        while step < depth:
            after = np.append(order[step:], np.zeros(min(step, len(order)), order.dtype))
            _, order = np.unique(order * (int(order.max()) + 1) + after, return_inverse=True)
            step *= 2
        self.suffixes = np.argsort(order, kind="stable")
        self.smaller = np.append(0, np.cumsum(np.bincount(text)))
        self.ranks = WaveletMatrix(text[self.suffixes - 1], max(int(text.max()).bit_length(), 1))

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Interval of suffixes that begin with each pattern (one per row)."""
        last = patterns[:, -1]
        low, high = self.smaller[last], self.smaller[last + 1]
        for symbol in patterns[:, -2::-1].T:
            low, high = self.ranks.rank(symbol, low, high)
            low, high = low + self.smaller[symbol], high + self.smaller[symbol]
        return low, high


def in_smaller_document(content: np.ndarray, places: np.ndarray, docs: np.ndarray, window: int) -> np.ndarray:
    """Whether each window of `content` also starts in a smaller document."""
    stride = math.gcd(window, 10)
    steps = window // stride
    # Windows that follow one another in a passage form `stride` symbol rows.
    new = np.flatnonzero(np.append(True, places[1:] != places[:-1] + 1))
    lengths = np.append(new[1:], len(places)) - new + window - stride
    at = ragged(places[new], lengths)
    passage = np.repeat(np.arange(len(new)), lengths)
    offset = at - places[new][passage]
    _, symbols = np.unique(gram_hashes(content, stride)[at], return_inverse=True)
    order = np.lexsort((offset, offset % stride, passage))
    row = passage[order] * stride + offset[order] % stride
    slot = np.arange(len(order)) + np.cumsum(np.append(0, row[1:] != row[:-1]))  # a 0 ends every row
    text = np.zeros(slot[-1] + 2, np.int64)
    text[slot] = symbols[order] + 1
    index = FmIndex(text, steps)
    where = np.empty(len(order), np.int64)
    where[order] = slot
    starts = np.cumsum(lengths) - lengths
    own = where[np.arange(len(places)) - np.repeat(new - starts, np.diff(np.append(new, len(places))))]
    holder = np.full(len(text), np.iinfo(np.int64).max)
    holder[own] = docs
    holder = np.append(holder[index.suffixes], np.iinfo(np.int64).max)
    found = np.empty(len(places), bool)
    for a in range(0, len(places), STREAM):
        some = own[a:a + STREAM]
        low, high = index.search(text[some[:, None] + np.arange(steps)])
        low, first, back = np.unique(low, return_index=True, return_inverse=True)
        least = np.minimum.reduceat(holder, np.stack([low, high[first]], 1).ravel())[::2]
        found[a:a + STREAM] = least[back] < docs[a:a + STREAM]
    return found


WORDS = Units(words=True, gram=8)


def remove_repeated_words(docs: DataFrame, window: int = 50, carry: list[str] | None = None) -> DataFrame:
    """Removes every word covered by a `window`-word passage that also starts in
    a document with a smaller doc_id; see `without_repeats` for the columns.

    Words are separated by blanks and compared as they are, by 64-bit hashes.
    Passages are judged on the input. A null, empty or short text loses nothing,
    nor does a row without id. Rows that share an id do not remove each other's
    text. Other columns are ignored unless `carry` names them.
    """
    return without_repeats(docs, WORDS, window, in_smaller_document, carry)
