"""Byte-level BPE encoding with a table of encoded pre-tokens.

Merges never cross a pre-token, so a text's ids are the ids of its pre-tokens
in order. Pre-tokens are found with array operations, looked up by a 64-bit
hash, and only those not met before go through the tokenizer's merges.
"""

from __future__ import annotations

import collections
import functools
import hashlib
import itertools
import sys
import unicodedata

import numpy as np

from marketlens.llm.arrays import hash_spans, mix, ragged

BLANK, LETTER, NUMBER, OTHER, UNSURE = range(5)
# White space as the split pattern sees it.
BLANKS = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Endings that the split pattern cuts off together with their apostrophe.
ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")


@functools.cache
def char_classes() -> np.ndarray:
    """Class of every code point. Unassigned ones differ between Unicode
    versions, so texts that hold one are left to the library."""
    kinds = collections.defaultdict(lambda: OTHER, Cn=UNSURE)
    kinds |= dict.fromkeys(("Lu", "Ll", "Lt", "Lm", "Lo"), LETTER) | dict.fromkeys(("Nd", "Nl", "No"), NUMBER)
    chars = map(chr, range(sys.maxunicode + 1))
    table = np.fromiter(map(kinds.__getitem__, map(unicodedata.category, chars)), np.uint8, sys.maxunicode + 1)
    table[BLANKS] = BLANK
    return table


def pretoken_starts(chars: np.ndarray, kinds: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pre-tokens of the texts in `chars` start."""
    n = len(chars)
    first = np.zeros(n + 1, bool)
    first[offsets] = True
    blank = kinds == BLANK
    start = np.ones(n, bool)
    # A word, number or sign run starts where the class changes ...
    start[1:] = kinds[1:] != kinds[:-1]
    # ... but takes one space in front of it along.
    start[1:] &= ~((chars[:-1] == 32) & ~blank[1:])
    # The last blank before a word stands apart from the blanks before it.
    start[:-1] |= blank[:-1] & ~blank[1:] & ~first[1:-1]
    start |= first[:-1]
    quotes = np.flatnonzero((chars == 39) & start)
    end_of = offsets[np.searchsorted(offsets, quotes, "right")] if len(quotes) else quotes
    for ending in ENDINGS:
        stop = quotes + 1 + len(ending)
        at = quotes[stop <= end_of]
        for k, c in enumerate(ending):
            at = at[chars[at + 1 + k] == ord(c)]
        start[at + 1] = False
        stop = at + 1 + len(ending)
        start[stop[stop < n]] = True
    return np.flatnonzero(start)


class IdTable:
    """Ids of the keys met so far; it starts anew beyond `most` keys."""

    def __init__(self, most: int = 3_000_000, kind: type = np.int32):
        self.most, self.kind = most, kind
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int32)
        self.counts = np.zeros(0, np.int32)
        self.ids = np.zeros(0, self.kind)

    def add(self, keys: np.ndarray, encoded: list[list[int]]) -> None:
        """Takes the ids of new, distinct keys."""
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        self.add_flat(keys, counts, np.fromiter((i for ids in encoded for i in ids), self.kind, counts.sum()))

    def add_flat(self, keys: np.ndarray, counts: np.ndarray, flat: np.ndarray) -> None:
        """As `add`, with the ids of all keys in a row and the number of each."""
        starts = (len(self.ids) + np.cumsum(counts) - counts).astype(np.int32)
        order = np.argsort(keys)
        at = np.searchsorted(self.keys, keys[order])
        self.keys = np.insert(self.keys, at, keys[order])
        self.starts = np.insert(self.starts, at, starts[order])
        self.counts = np.insert(self.counts, at, counts[order].astype(np.int32))
        self.ids = np.concatenate([self.ids, flat])

    def missing(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        return self.keys[at] != keys if len(self.keys) else np.ones(len(keys), bool)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.keys, keys)


class Encoder:
    """Ids of whole texts, equal to the library's without added special tokens."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.line_break, = self.encode_whole(["\n"])[0]
        self.table = IdTable()
        self.seed_whole_tokens()

    def seed_whole_tokens(self) -> None:
        """Finds the vocabulary strings that the tokenizer encodes, alone, as
        one token. Pre-tokens equal to one need no merges."""
        vocabulary = [self.tokenizer.decode([i], skip_special_tokens=False) for i in range(self.tokenizer.get_vocab_size())]
        words = [w for w in dict.fromkeys(vocabulary) if w and "�" not in w and w not in self.special]
        encoded = self.encode_whole(words)
        alone = [(w, ids) for w, ids in zip(words, encoded) if len(ids) == 1]
        keys = self.keys_of([w for w, _ in alone])
        # Strings of several pre-tokens can not occur as one and do no harm.
        keys, first = np.unique(keys, return_index=True)
        self.table.add(keys, [alone[i][1] for i in first])

    def encode_whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)] if texts else []

    def encode_words(self, words: list[str], per_line: int = 100) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each pre-token, and the ids of all in a row. None may
        end in white space: then line breaks part them as texts do, and the
        library takes many at once."""
        lines = ["\n".join(words[i:i + per_line]) for i in range(0, len(words), per_line)]
        found = itertools.chain.from_iterable([*ids, self.line_break] for ids in self.encode_whole(lines))
        ids = np.fromiter(found, self.table.kind)
        breaks = ids == self.line_break
        return np.diff(np.flatnonzero(breaks), prepend=-1) - 1, ids[~breaks]

    @staticmethod
    def keys_of(words: list[str]) -> np.ndarray:
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        return hash_spans(mix(chars), np.concatenate([[0], ends[:-1]]).astype(np.int64), ends)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Table slots of all pre-tokens, and for each text the index of its
        first one (one more entry than texts); see `counts` and `ids`."""
        texts = [t or "" for t in texts]
        joined = "".join(texts)
        chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        offsets = np.zeros(len(texts) + 1, np.int64)
        np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)), out=offsets[1:])
        kinds = char_classes()[chars]
        starts = pretoken_starts(chars, kinds, offsets) if len(chars) else np.zeros(0, np.int64)
        ends = np.append(starts[1:], len(chars))[:len(starts)]
        keys = hash_spans(mix(chars), starts, ends)
        bounds = np.searchsorted(starts, offsets)
        # A text with a special string, or with characters of unsure class, is one unit.
        alone = kinds[ends - 1] == BLANK
        odd = {int(i) for i in np.searchsorted(offsets, np.flatnonzero(kinds == UNSURE), "right") - 1}
        if any(s in joined for s in self.special):
            odd |= {i for i, t in enumerate(texts) if any(s in t for s in self.special)}
        if odd:
            keep = np.ones(len(starts), bool)
            for i in odd:
                keep[bounds[i] + 1:bounds[i + 1]] = False
                digest = hashlib.blake2b(texts[i].encode("utf-8", "surrogatepass"), digest_size=8).digest()
                keys[bounds[i]] = int.from_bytes(digest, "little")
                ends[bounds[i]], alone[bounds[i]] = offsets[i + 1], True
            keys, starts, ends, alone = keys[keep], starts[keep], ends[keep], alone[keep]
            bounds = np.searchsorted(starts, offsets)
        if len(self.table.keys) > self.table.most:
            self.table.clear()
        distinct, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        new = self.table.missing(distinct)
        for single in (False, True):
            chosen = new & (alone[first] == single)
            if chosen.any():
                at = first[chosen]
                words = [joined[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())]
                if single:
                    self.table.add(distinct[chosen], self.encode_whole(words))
                else:
                    self.table.add_flat(distinct[chosen], *self.encode_words(words))
        return self.table.slots(distinct)[inverse], bounds

    def counts(self, texts: list[str | None]) -> np.ndarray:
        """Number of tokens of each text."""
        slots, bounds = self.encode(texts)
        sums = np.concatenate([[0], np.cumsum(self.table.counts[slots])])
        return sums[bounds[1:]] - sums[bounds[:-1]]

    def ids(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offset of each text's first."""
        slots, bounds = self.encode(texts)
        counts = self.table.counts[slots]
        sums = np.concatenate([[0], np.cumsum(counts)])
        return self.table.ids[ragged(self.table.starts[slots], counts)], sums[bounds]


@functools.lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> Encoder:
    """One encoder per Python worker, kept between its tasks."""
    return Encoder(tokenizer_json)
