"""Repeated byte passages through a logarithmic family of suffix arrays.

Documents arrive in batches, in id order. Each batch gets a suffix array, which
is scanned side by side with those of the levels before it. Then it becomes a
level itself, and levels of about equal size are merged. A suffix so takes part
in a number of merges that grows with the logarithm of the text. Scans and merges
walk both arrays in slices, so only a few suffixes are ever written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from marketlens.llm.passages import Units, without_repeats

BATCH = 1 << 19  # suffixes per batch
SLICE = 1 << 16  # suffixes compared at a time


@dataclass
class Level:
    """Starts of suffixes that differ in their first `window` bytes, in text
    order, each with the smallest document that holds it."""

    starts: np.ndarray
    docs: np.ndarray
    batches: int


class SuffixLevels:
    """Suffix arrays over one text, compared by the first `window` bytes."""

    def __init__(self, text: np.ndarray, window: int, batch: int = BATCH, part: int = SLICE):
        self.windows = np.lib.stride_tricks.sliding_window_view(text, window)
        self.kind = f"S{window}"
        self.batch, self.part = batch, part
        self.levels: list[Level] = []

    def prefixes(self, starts: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(self.windows[starts]).view(self.kind).ravel()

    def side_by_side(self, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[int, np.ndarray, int, np.ndarray]]:
        """Walks two suffix arrays at once: where each slice begins, and its
        prefixes. What is equal in both comes up in the same step."""
        i = j = 0
        while i < len(a) and j < len(b):
            left, right = self.prefixes(a[i:i + self.part]), self.prefixes(b[j:j + self.part])
            end = min(left[-1], right[-1])
            left, right = left[:np.searchsorted(left, end, "right")], right[:np.searchsorted(right, end, "right")]
            yield i, left, j, right
            i, j = i + len(left), j + len(right)

    def add(self, starts: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Adds a batch (in ascending document order) and tells which of its
        suffixes a smaller document has as well."""
        prefixes = self.prefixes(starts)
        order = np.argsort(prefixes, kind="stable")
        prefixes = prefixes[order]
        first = np.append(True, prefixes[1:] != prefixes[:-1])
        del prefixes
        new = Level(starts[order][first], docs[order][first], 1)
        least = new.docs.copy()
        for level in self.levels:
            for i, known, j, own in self.side_by_side(level.starts, new.starts):
                at, same = places_of(own, known)
                part = least[j:j + len(own)]
                part[same] = np.minimum(part[same], level.docs[i + at[same]])
        found = np.empty(len(starts), bool)
        found[order] = least[np.cumsum(first) - 1] < docs[order]
        self.levels.append(new)
        while len(self.levels) > 1 and self.levels[-2].batches <= self.levels[-1].batches:
            newer, older = self.levels.pop(), self.levels.pop()
            self.levels.append(self.merged(older, newer))
        return found

    def merged(self, older: Level, newer: Level) -> Level:
        """One suffix array of two; of equal suffixes the older level's stays, as
        its document is smaller."""
        starts, docs, i, j = [], [], 0, 0
        for i, left, j, right in self.side_by_side(older.starts, newer.starts):
            at, same = places_of(right, left)
            for out, old, new in ((starts, older.starts, newer.starts), (docs, older.docs, newer.docs)):
                out.append(np.insert(old[i:i + len(left)], at[~same], new[j:j + len(right)][~same]))
            i, j = i + len(left), j + len(right)
        return Level(np.concatenate([*starts, older.starts[i:], newer.starts[j:]]),
                     np.concatenate([*docs, older.docs[i:], newer.docs[j:]]), older.batches + newer.batches)

    def add_all(self, starts: np.ndarray, docs: np.ndarray) -> np.ndarray:
        batches = [self.add(starts[a:a + self.batch], docs[a:a + self.batch]) for a in range(0, len(starts), self.batch)]
        return np.concatenate(batches) if batches else np.zeros(0, bool)


def places_of(wanted: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each sorted value belongs in another sorted array, and whether it is there."""
    at = np.searchsorted(among, wanted)
    if not len(among):
        return at, np.zeros(len(wanted), bool)
    return at, (at < len(among)) & (among[np.minimum(at, len(among) - 1)] == wanted)


def in_smaller_document(content: np.ndarray, places: np.ndarray, docs: np.ndarray, window: int) -> np.ndarray:
    """Whether each window of `content` also starts in a smaller document."""
    return SuffixLevels(content, window).add_all(places, docs)


BYTES = Units(words=False, gram=24)


def remove_repeated_bytes(docs: DataFrame, window: int = 50, carry: list[str] | None = None) -> DataFrame:
    """Removes every byte covered by a `window`-byte passage that also starts in
    a document with a smaller doc_id; see `without_repeats` for the columns.

    Texts are compared as UTF-8 bytes and judged on the input. What is left may
    begin or end within a character. A null, empty or short text loses nothing,
    nor does a row without id. Rows that share an id do not remove each other's
    text. Other columns are ignored unless `carry` names them.
    """
    return without_repeats(docs, BYTES, window, in_smaller_document, carry)
