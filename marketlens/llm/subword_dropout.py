"""Subword encoding with seeded merge dropout, and its exact decoding.

The pieces and scores come from a SentencePiece BPE model. Merging works off an
agenda, best score first, then leftmost; with dropout, a keyed hash decides for
each candidate merge whether it is skipped. The key holds the document and the
word's place in it, so a word varies within a document as well. The same seed
gives the same ids on every run and machine, and every segmentation decodes to
the text it came from.

Each distinct word is merged once without dropout, and the merges made are kept.
Where none of them is skipped, the stored ids are right. All other occurrences
are merged on their own.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.llm.arrays import hash_spans, mix, pieces, ragged
from marketlens.llm.bpe import IdTable

SPACE = "▁"  # how the model's pieces write a space
SHORT = 32  # words of up to so many characters are merged together, as arrays
NO_MERGE = np.iinfo(np.int32).max
AT, PIECE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F  # odd factors that keep merge codes apart


def merge_codes(at: np.ndarray, piece: np.ndarray) -> np.ndarray:
    """A code for each merge: where in its word it starts, and what it makes."""
    return at.astype(np.uint64) * np.uint64(AT) + piece.astype(np.uint64) * np.uint64(PIECE)


class Subwords:
    """Encodes and decodes with one model, seed and dropout rate."""

    def __init__(self, model: bytes, rate: float, seed: int):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = library.get_piece_size()
        text = [library.id_to_piece(i) for i in range(n)]
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        plain = [i for i in range(n) if not (library.is_control(i) or library.is_unknown(i)
                                             or library.is_unused(i) or library.is_byte(i))]
        self.pieces = {text[i]: (-library.get_score(i), i) for i in plain}
        self.skip_below = int(rate * (1 << 32))
        self.seed = seed
        self.table, self.merges = IdTable(500_000), IdTable(500_000, np.uint64)
        # Merges never cross a character that only occurs as a piece of its own.
        joined = {c for p in self.pieces if len(p) > 1 for c in p}
        self.inner = np.array(sorted(map(ord, joined - {SPACE})), np.uint32)
        self.words_apart = not any(SPACE in p.lstrip(SPACE) for p in self.pieces)
        out = [b""] * n
        for p, (_, i) in self.pieces.items():
            out[i] = p.replace(SPACE, " ").encode()
        for b, i in enumerate(self.bytes):
            out[i] = bytes([b])
        # Pieces of several characters by score, and the pairs of pieces that make them.
        ranked = sorted((score, i, p) for p, (score, i) in self.pieces.items() if len(p) > 1)
        # Runs of spaces share one score; words that hold one are merged one by one.
        scores = [score for score, _, p in ranked if not p.startswith(2 * SPACE)]
        self.short = SHORT if self.words_apart and len(set(scores)) == len(scores) else 0
        self.ranked = np.array([i for _, i, _ in ranked], np.int64)
        pairs = sorted((self.pieces[p[:k]][1] * n + self.pieces[p[k:]][1], rank) for rank, (_, _, p) in enumerate(ranked)
                       for k in range(1, len(p)) if p[:k] in self.pieces and p[k:] in self.pieces)
        self.pairs, self.pair_ranks = np.array([*pairs, (np.iinfo(np.int64).max, NO_MERGE)], np.int64).T.copy()
        self.of_char = np.full(0x110000, -1, np.int64)
        for p, (_, i) in self.pieces.items():
            if len(p) == 1:
                self.of_char[32 if p == SPACE else ord(p)] = i
        self.out_lengths = np.array([len(b) for b in out])
        self.out_starts = np.cumsum(self.out_lengths) - self.out_lengths
        self.out = np.frombuffer(b"".join(out), np.uint8)

    def skipped(self, keys: np.ndarray, merges: np.ndarray) -> np.ndarray:
        """Whether the keyed hash skips each merge (see `merge_codes`)."""
        h = keys ^ merges
        h = (h ^ h >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        return h >> np.uint64(32) < np.uint64(self.skip_below)

    def merge(self, word: str, key: int | None) -> tuple[list[int], list[int]]:
        """Ids of one word, and the codes of the merges made; `key` seeds the
        choice of skipped merges, and None skips none."""
        # A literal U+2581 is written as bytes, so that it does not decode to a space.
        symbols = [SPACE if c == " " else None if c == SPACE else c for c in word]
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        text = [c or "" for c in symbols]
        pieces, skip_below, agenda, made = self.pieces, self.skip_below, [], []

        def propose(i: int, j: int) -> None:
            if text[i] and text[j] and (found := pieces.get(text[i] + text[j])):
                agenda.append((found[0], i, j, len(text[i]) + len(text[j]), found[1]))

        for i in range(n - 1):
            propose(i, i + 1)
        heapq.heapify(agenda)
        while agenda:
            _, i, j, length, piece = heapq.heappop(agenda)
            if after[i] != j or len(text[i]) + len(text[j]) != length or not text[i]:
                continue  # a part has been merged meanwhile
            code = (i * AT + piece * PIECE) & 0xFFFFFFFFFFFFFFFF
            if key is not None:
                h = key ^ code
                h = ((h ^ h >> 29) * 0xBF58476D1CE4E5B9) & 0xFFFFFFFFFFFFFFFF
                if h >> 32 < skip_below:
                    continue
            made.append(code)
            text[i] += text[j]
            text[j] = ""
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and text[a] and text[b] and (found := pieces.get(text[a] + text[b])):
                    heapq.heappush(agenda, (found[0], a, b, len(text[a]) + len(text[b]), found[1]))
        ids, i = [], 0
        while i < n:
            if text[i] in pieces:
                ids.append(pieces[text[i]][1])
            else:
                ids += [self.bytes[b] for b in (text[i] or SPACE).encode("utf-8", "surrogatepass")]
            i = after[i]
        return ids, made

    def candidates(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, keys: np.ndarray | None) -> np.ndarray:
        """Rank of the merge of each pair of pieces, or NO_MERGE where there is
        none or the hash skips it. `at` is where the left piece starts in its word."""
        pairs = left * len(self.out_lengths) + right
        found = np.searchsorted(self.pairs, pairs)
        hit = np.flatnonzero(self.pairs[found] == pairs)
        ranks = self.pair_ranks[found[hit]]
        if keys is not None:
            ranks = np.where(self.skipped(keys[hit], merge_codes(at[hit], self.ranked[ranks])), NO_MERGE, ranks)
        out = np.full(len(pairs), NO_MERGE, np.int32)
        out[hit] = ranks
        return out

    def merge_together(self, symbols: np.ndarray, keys: np.ndarray | None) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """As `merge`, for words of equal length (one per row) whose characters
        are all pieces. Each step takes the best merge off every word's agenda.
        Returns the rows that ended up equally long, their ids and merges."""
        done = []
        width, rows = symbols.shape[1], np.arange(len(symbols))
        at = np.broadcast_to(np.arange(width), symbols.shape)
        made = np.zeros((len(symbols), 0), np.uint64)
        agenda = self.candidates(symbols[:, :-1].ravel(), symbols[:, 1:].ravel(), at[:, :-1].ravel(),
                                 None if keys is None else np.repeat(keys, width - 1)).reshape(len(symbols), width - 1)
        while width > 1 and len(rows):
            best = agenda.argmin(1)  # the leftmost of equal ones
            rank = agenda[np.arange(len(rows)), best]
            going = rank != NO_MERGE
            if not going.all():
                done.append((rows[~going], symbols[~going], made[~going]))
                symbols, at, agenda, rows, best, rank, made = (a[going] for a in (symbols, at, agenda, rows, best, rank, made))
            each, width = np.arange(len(rows)), width - 1
            made = np.column_stack([made, merge_codes(at[each, best], self.ranked[rank])])
            column = np.arange(width)
            left = column + (column > best[:, None])
            symbols, at = np.take_along_axis(symbols, left, 1), np.take_along_axis(at, left, 1)
            symbols[each, best] = self.ranked[rank]
            column = column[:-1]
            agenda = np.take_along_axis(agenda, column + (column >= best[:, None]), 1)
            for pair in (best - 1, best):  # the merged piece has new neighbours
                row = np.flatnonzero((pair >= 0) & (pair < width - 1))
                pair = pair[row]
                agenda[row, pair] = self.candidates(symbols[row, pair], symbols[row, pair + 1], at[row, pair],
                                                    None if keys is None else keys[rows[row]])
        return [*done, (rows, symbols, made)]

    def merge_words(self, joined: str, chars: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                    keys: np.ndarray | None) -> tuple[np.ndarray, list[np.ndarray]]:
        """Merges words given by their places in the text. Returns their order in
        the results, and for ids and merges: how many each has, and all in a row."""
        lengths = ends - starts
        known = np.append(0, np.cumsum(self.of_char[chars] < 0))
        together = (lengths <= self.short) & (known[ends] == known[starts])
        together &= chars[np.minimum(starts + 1, len(chars) - 1)] != 32
        done = []
        for length in np.unique(lengths[together]).tolist():
            at = np.flatnonzero(together & (lengths == length))
            symbols = self.of_char[chars[starts[at, None] + np.arange(length)]]
            done += [(at[rows], *found) for rows, *found in self.merge_together(symbols, None if keys is None else keys[at])]
        for k in np.flatnonzero(~together).tolist():
            found = self.merge(joined[starts[k]:ends[k]], None if keys is None else int(keys[k]))
            done.append((np.array([k]), *(np.array([part], kind) for part, kind in zip(found, (np.int64, np.uint64)))))
        flat = []
        for part, kind in ((1, np.int32), (2, np.uint64)):
            flat.append(np.concatenate([np.full(len(d[0]), d[part].shape[1]) for d in done]))
            flat.append(np.concatenate([d[part].ravel() for d in done]).astype(kind))
        return np.concatenate([d[0] for d in done]), flat

    def encode(self, texts: list[str | None], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offset of each text's first.
        `keys` tell documents apart in the choice of skipped merges."""
        texts = [" " + t if t else "" for t in texts]  # the model starts a text with a space
        joined = "".join(texts)
        chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        offsets = np.zeros(len(texts) + 1, np.int64)
        np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)), out=offsets[1:])
        start = np.zeros(len(chars) + 1, bool)
        if self.words_apart:
            start[1:-1] = (chars[1:] == 32) & (chars[:-1] != 32)
        small = chars < 128
        alone = np.zeros(128, bool)
        alone[np.setdiff1d(np.arange(128), np.append(self.inner, 32))] = True
        lone = np.flatnonzero(small & alone[np.where(small, chars, 0)])
        start[lone] = start[lone + 1] = True
        start[offsets] = True
        starts = np.flatnonzero(start[:-1])
        ends = np.append(starts[1:], len(chars))[:len(starts)]
        bounds = np.searchsorted(starts, offsets)
        hashes = hash_spans(mix(chars), starts, ends)
        if len(self.table.keys) > self.table.most:
            self.table.clear()
            self.merges.clear()
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        new = self.table.missing(distinct)
        if new.any():
            at = first[new]
            order, (counts, ids, made, merges) = self.merge_words(joined, chars, starts[at], ends[at], None)
            self.table.add_flat(distinct[new][order], counts, ids)
            self.merges.add_flat(distinct[new][order], made, merges)
        slots = self.table.slots(distinct)[inverse]
        counts, begins, pool = self.table.counts[slots].astype(np.int64), self.table.starts[slots].astype(np.int64), self.table.ids
        if self.skip_below and len(slots):
            # The word's place in its document and the document's key seed its choices.
            place = np.arange(len(slots)) - np.repeat(bounds[:-1], np.diff(bounds))
            seeds = mix(np.repeat(mix(keys.astype(np.uint64) ^ np.uint64(self.seed)), np.diff(bounds)) + place.astype(np.uint64))
            made = self.merges.counts[slots]
            word = np.repeat(np.arange(len(slots)), made)
            merges = self.merges.ids[ragged(self.merges.starts[slots], made)]
            own = np.unique(word[self.skipped(seeds[word], merges)])
            if len(own):
                order, (lengths, ids, _, _) = self.merge_words(joined, chars, starts[own], ends[own], seeds[own])
                own = own[order]
                counts[own], begins[own] = lengths, len(pool) + np.cumsum(lengths) - lengths
                pool = np.append(pool, ids)
        sums = np.concatenate([[0], np.cumsum(counts)])
        return pool[ragged(begins, counts)], sums[bounds]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """UTF-8 bytes of every text."""
        lengths = self.out_lengths[ids]
        sums = np.concatenate([[0], np.cumsum(lengths)])[offsets]
        data = self.out[ragged(self.out_starts[ids], lengths)].tobytes()
        return [data[a + 1:b] for a, b in zip(sums[:-1].tolist(), sums[1:].tolist())]


@functools.lru_cache(maxsize=1)
def subwords(model: bytes, rate: float, seed: int) -> Subwords:
    """One encoder per Python worker, kept between its tasks."""
    return Subwords(model, rate, seed)


def encode_subwords(docs: DataFrame, model: bytes, rate: float = 0.1, seed: int = 0,
                    carry: list[str] | None = None) -> DataFrame:
    """Ids of every whole text, checked by decoding them again.

    Returns doc_id, n_tokens, ids and restored: whether the decoded ids equal
    the text. A null or empty text has no ids. Rows with equal id and text get
    equal ids; a null id counts as 0 in the choice of segmentations and stays
    null. Other columns are ignored, or follow the result if `carry` names them.
    `model` is the content of a SentencePiece
    BPE model with byte fallback, `rate` the share of merges to skip. Nothing is
    shuffled, and memory follows a few MB of text at a time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one model file, below a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = subwords(shared.value, rate, seed)
        for batch in pieces(batches):
            texts = batch.column(1).to_pylist()
            ids, offsets = coder.encode(texts, batch.column(0).fill_null(0).to_numpy(zero_copy_only=False))
            back = [a == (b or "").encode() for a, b in zip(coder.decode(ids, offsets), texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(offsets)),
                 pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32)), pa.array(back, pa.bool_()), *batch.columns[2:]],
                names=["doc_id", "n_tokens", "ids", "restored", *carried.names])

    carried = docs.select(*(carry or [])).schema
    kind = StructType.fromDDL("doc_id long, n_tokens long, ids array<int>, restored boolean")
    return docs.select(F.col("doc_id").cast("long"), "text", *carried.names).mapInArrow(run, StructType(kind.fields + carried.fields))


def decode_subwords(encoded: DataFrame, model: bytes) -> DataFrame:
    """The texts (doc_id, text) of rows with doc_id and ids. Null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = subwords(shared.value, 0.0, 0)
        for batch in batches:
            rows = batch.column(1).to_pylist()
            offsets = np.concatenate([[0], np.cumsum([len(r or ()) for r in rows])]).astype(np.int64)
            ids = np.array([i for r in rows for i in r or ()], np.int64)
            texts = [None if r is None else b.decode() for r, b in zip(rows, coder.decode(ids, offsets))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")
