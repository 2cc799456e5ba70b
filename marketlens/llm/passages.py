"""Passages that repeat across documents, found by sharded text indexes.

Two equal windows of text hold the same anchor: the one of their short grams
with the smallest hash. So windows can be dealt to shards by anchor, and only
those whose anchor also occurs in another document need to go there at all.

1. Anchors of all documents are counted, as 32-bit hashes packed per shard.
   This finds the anchors that several documents hold.
2. The text around shared anchors goes to its shard, where an index (see
   `fm_index` and `suffix_levels`) tells which windows also start in a document
   with a smaller id.
3. The spans found go back to their documents and are taken out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.arrays import BYTE_VALUES, binary_rows, flat_bytes, hash_spans, mix, pieces, ragged, word_spans

DOCS_PER_BLOCK = 256
PIECE = 1 << 19
ANCHORS = 1 << 20  # held per task before they are packed

# content, start of each window in it, document id of each window -> whether a
# smaller document has the window too. Windows come in ascending id order.
Index = Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]


@dataclass(frozen=True)
class Units:
    """What a window counts: UTF-8 bytes, or hashes of blank-separated words."""

    words: bool
    gram: int  # units per anchor gram

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flat_bytes(texts)
        if not self.words:
            return data, offsets
        starts, ends, first = word_spans(data, offsets)
        return hash_spans(BYTE_VALUES[data], starts, ends), first

    @property
    def kind(self) -> type:
        return np.uint64 if self.words else np.uint8


def gram_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of `width` values, from runs of 1, 2, 4, ... values."""
    step, base, done, total = 1, 0x9E3779B97F4A7C15, 0, None
    while True:
        if width & step:
            total = values if total is None else total[:len(values) - done] * np.uint64(base | 1) + values[done:done + len(total)][:len(values) - done]
            done += step
        if done == width:
            return mix(total[:max(len(total), 0)])
        base = base * 0xD1342543DE82EF95 & 0xFFFFFFFFFFFFFFFF
        values = values[:-step] * np.uint64(base | 1) + values[step:] if len(values) > step else values[:0]
        step *= 2


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:len(values) - (width - step)], values[width - step:])


def anchor_runs(units: np.ndarray, offsets: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor: its hash, first and last window.
    Windows do not cross from one text into the next."""
    none = np.zeros(0, np.int64)
    if len(units) < window:
        return none.astype(np.uint64), none, none
    keys = gram_hashes(BYTE_VALUES[units] if units.dtype == np.uint8 else units, gram)
    high, low = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)
    least = sliding_min(keys & high | np.arange(len(keys), dtype=np.uint64), window - gram + 1)
    valid = np.ones(len(units) + 1, bool)
    tails = np.maximum(offsets[:-1], offsets[1:] - window + 1)
    valid[ragged(tails, offsets[1:] - tails)] = False
    starts = np.flatnonzero(valid[:len(least)])
    if not len(starts):
        return none.astype(np.uint64), none, none
    anchor = (least[starts] & low).astype(np.int64)
    cut = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    return mix(keys[anchor[cut]]), starts[cut], starts[np.append(cut[1:], len(starts)) - 1]


def passage_names(content: np.ndarray, at: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each passage, which follow one another in `content`."""
    names = np.empty(len(at), np.uint64)
    cuts = np.flatnonzero(np.diff(at // PIECE, prepend=-1))
    for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(at)]):
        part = content[at[a]:at[b - 1] + lengths[b - 1]]
        starts = at[a:b] - at[a]
        names[a:b] = hash_spans(BYTE_VALUES[part] if part.dtype == np.uint8 else part, starts, starts + lengths[a:b])
    return names


def split_key(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    return (keys >> np.uint64(32)) % np.uint64(shards), keys & np.uint64(0xFFFFFFFF)


def anchors_by_shard(batches: Iterator[pa.RecordBatch], units: Units, window: int, shards: int) -> Iterator[pa.RecordBatch]:
    """(shard, blocks, sizes, grams): the anchors of (doc_id, text, block) rows,
    one row per shard for many texts at a time, in whatever order these come.
    `blocks` names the blocks of documents, `sizes` says how many grams each has."""

    def packed(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        keys, block, doc = map(np.concatenate, zip(*held))
        shard, gram = (x.astype(kind) for x, kind in zip(split_key(keys, shards), (np.int32, np.uint32)))
        order = np.lexsort((gram, block, shard))  # documents stay in order
        shard, block, gram, doc = shard[order], block[order], gram[order], doc[order]
        new = np.ones(len(doc), bool)  # an anchor counts once per document
        new[1:] = (doc[1:] != doc[:-1]) | (gram[1:] != gram[:-1]) | (shard[1:] != shard[:-1])
        shard, block, gram = shard[new], block[new], gram[new]
        third = np.zeros(len(gram), bool)  # two documents of a block prove that an anchor is shared
        third[2:] = (gram[2:] == gram[:-2]) & (block[2:] == block[:-2]) & (shard[2:] == shard[:-2])
        shard, block, gram = shard[~third], block[~third], gram[~third]
        row = np.append(True, shard[1:] != shard[:-1])[:len(shard)]
        runs = np.flatnonzero(row | np.append(True, block[1:] != block[:-1])[:len(block)])
        row = np.flatnonzero(row)
        bounds = np.append(np.searchsorted(runs, row), len(runs))
        return pa.RecordBatch.from_arrays(
            [pa.array(shard[row], pa.int32()), binary_rows(block[runs], bounds),
             binary_rows(np.diff(np.append(runs, len(gram))).astype(np.int32), bounds), binary_rows(gram, np.append(row, len(gram)))],
            names=["shard", "blocks", "sizes", "grams"])

    held, size, seen = [], 0, 0
    for batch in pieces(batches, size=PIECE):
        values, offsets = units.of(batch.column(1))
        keys, first, _ = anchor_runs(values, offsets, window, units.gram)
        doc = np.searchsorted(offsets, first, "right") - 1
        held.append((keys, batch.column(2).to_numpy()[doc], doc + seen))
        size, seen = size + len(keys), seen + batch.num_rows
        if size >= ANCHORS:
            yield packed(held)
            held, size = [], 0
    if held:
        yield packed(held)


def shared_anchors(docs: DataFrame, units: Units, window: int, shards: int) -> DataFrame:
    """(block, shard, grams): anchors of each block that several documents hold."""

    def find(table: pa.Table) -> pa.Table:
        block, sizes, gram = (
            np.frombuffer(b"".join(table[name].to_pylist()), kind)
            for name, kind in (("blocks", np.int64), ("sizes", np.int32), ("grams", np.uint32)))
        block = np.repeat(block, sizes)
        _, place, counts = np.unique(gram, return_inverse=True, return_counts=True)
        shared = np.flatnonzero(counts[place] > 1)
        shared = shared[np.argsort(block[shared], kind="stable")]
        block, gram = block[shared], gram[shared]
        cut = np.flatnonzero(np.append(True, block[1:] != block[:-1])[:len(block)])
        return pa.table({"block": block[cut], "shard": np.full(len(cut), table["shard"][0].as_py(), np.int32),
                         "grams": binary_rows(gram, np.append(cut, len(gram)))})

    anchors = docs.mapInArrow(
        lambda batches: anchors_by_shard(batches, units, window, shards), "shard int, blocks binary, sizes binary, grams binary")
    return anchors.groupBy("shard").applyInArrow(lambda table: find(table), "block long, shard int, grams binary")


def without_repeats(docs: DataFrame, units: Units, window: int, index: Index, carry: list[str] | None = None) -> DataFrame:
    """Removes the units covered by windows that also start in a document with a
    smaller id: doc_id, n_units, n_removed, n_spans (maximal removed runs) and
    kept, what is left of each text. Kept words are joined by single spaces, kept
    bytes as they are. The columns in `carry` come along in the struct `carried`.

    The work is spread over as many shards as the session has shuffle
    partitions, so their size follows that setting. The texts are dealt by block
    once; finding and removing passages read the same shuffle.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = T._parse_datatype_string("doc_id long, n_units long, n_removed long, n_spans long, kept binary")
    carried = [F.struct(*carry).alias("carried")] if carry else []
    if carry:
        kind = kind.add("carried", docs.select(*carried).schema["carried"].dataType)
    # Rows without id take part in nothing and are spread by their text.
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"), *carried).withColumn(
        "block", F.coalesce(F.expr(f"doc_id div {DOCS_PER_BLOCK}"), -1 - F.pmod("text_key", F.lit(1_000_003))))
    shared = shared_anchors(rows.filter("doc_id is not null").select("doc_id", "text", "block"), units, window, shards)

    def gather(texts: pa.Table, known: pa.Table) -> pa.Table:
        """The text around shared anchors, packed by shard."""
        found = [np.frombuffer(g, np.uint32).astype(np.uint64) | np.uint64(s << 32)
                 for s, g in zip(known["shard"].to_pylist(), known["grams"].to_pylist())]
        found = np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)
        out = []
        texts = texts.select(["doc_id", "text", "text_key"]).filter(texts["doc_id"].is_valid())
        for batch in pieces(iter(texts.to_batches()), size=PIECE) if len(found) else ():
            values, offsets = units.of(batch.column(1))
            keys, first, last = anchor_runs(values, offsets, window, units.gram)
            shard, gram = split_key(keys, shards)
            keys = shard << np.uint64(32) | gram
            hit = np.flatnonzero(found[np.minimum(np.searchsorted(found, keys), len(found) - 1)] == keys)
            hit = hit[np.argsort(shard[hit], kind="stable")]
            shard, first, windows = shard[hit].astype(np.int64), first[hit], last[hit] - first[hit] + 1
            doc = np.searchsorted(offsets, first, "right") - 1
            lengths = windows + window - 1
            content = values[ragged(first, lengths)]
            cut = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])[:len(shard)])
            ends = np.append(cut, len(shard))
            facts = np.stack([batch.column(0).to_numpy()[doc], batch.column(2).to_numpy()[doc], first - offsets[doc], windows], 1)
            out.append(pa.RecordBatch.from_arrays(
                [pa.array(shard[cut], pa.int32()), binary_rows(facts.ravel(), 4 * ends),
                 binary_rows(content, np.append(0, np.cumsum(lengths))[ends])], names=["shard", "facts", "content"]))
        return pa.Table.from_batches(out, SEGMENTS)

    def search(table: pa.Table) -> pa.Table:
        facts = np.frombuffer(b"".join(table["facts"].to_pylist()), np.int64).reshape(-1, 4)
        content = np.frombuffer(b"".join(table["content"].to_pylist()), units.kind)
        doc, key, start, windows = facts.T
        lengths = windows + window - 1
        at = np.cumsum(lengths) - lengths
        # Equal passages are indexed once, for their smallest document. The
        # others repeat it as a whole.
        names = passage_names(content, at, lengths)
        order = np.lexsort((doc, names))
        first = np.append(True, names[order][1:] != names[order][:-1])
        least = np.empty(len(doc), np.int64)
        least[order] = doc[order][np.flatnonzero(first)[np.cumsum(first) - 1]]
        copy = np.flatnonzero(doc > least)
        order = np.flatnonzero(doc == least)
        order = order[np.argsort(doc[order], kind="stable")]
        small = np.int32 if len(content) < 1 << 31 else np.int64  # one entry per window follows
        rank = np.unique(doc, return_inverse=True)[1].astype(small)
        part = np.repeat(order.astype(small), windows[order])
        places = ragged(at[order], windows[order]).astype(small)
        covered = index(content, places, rank[part], window)
        part, places = part[covered], places[covered]
        begins = np.append(True, (part[1:] != part[:-1]) | (places[1:] != places[:-1] + 1))[:len(part)]
        cut = np.flatnonzero(begins)
        last = np.append(cut[1:], len(part))[:len(cut)] - 1
        part = part[cut]
        low = places[cut] - at[part] + start[part]
        high = low + places[last] - places[cut] + window
        part = np.append(part, copy)
        return pa.table({"doc_id": doc[part], "text_key": key[part], "start": np.append(low, start[copy]),
                         "end": np.append(high, start[copy] + lengths[copy])})

    def remove(texts: pa.Table, spans: pa.Table) -> pa.Table:
        def row_of(t: pa.Table | pa.RecordBatch) -> np.ndarray:
            ids = t["doc_id"].fill_null(0).to_numpy()
            return mix(ids.astype(np.uint64)) ^ t["text_key"].to_numpy().view(np.uint64)

        keys = row_of(spans)
        order = np.argsort(keys)
        keys, low, high = keys[order], spans["start"].to_numpy()[order], spans["end"].to_numpy()[order]
        out = []
        for batch in pieces(iter(texts.to_batches()), size=PIECE):
            own = row_of(batch)
            first = np.searchsorted(keys, own)
            counts = np.searchsorted(keys, own, "right") - first
            at = ragged(first, counts)
            found = cut(batch["text"], units, np.repeat(np.arange(len(own)), counts), low[at], high[at])
            out.append(pa.RecordBatch.from_arrays(
                [batch["doc_id"], *found, *([batch["carried"]] if carry else [])], names=kind.names))
        return pa.Table.from_batches(out) if out else EMPTY

    segments = rows.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        lambda texts, known: gather(texts, known), "shard int, facts binary, content binary")
    spans = segments.groupBy("shard").applyInArrow(
        lambda table: search(table), "doc_id long, text_key long, start long, end long")
    spans = spans.withColumn("block", F.expr(f"doc_id div {DOCS_PER_BLOCK}"))
    return rows.groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(lambda texts, found: remove(texts, found), kind)


SEGMENTS = pa.schema([("shard", pa.int32()), ("facts", pa.binary()), ("content", pa.binary())])
EMPTY = pa.table({"doc_id": pa.array([], pa.int64())})


def cut(texts: pa.Array, units: Units, rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[pa.Array]:
    """Units, removed units, removed runs and the rest of each text, after the
    units low to high (excluded) of the texts `rows` are taken out."""
    data, offsets = flat_bytes(texts)
    first = offsets
    if units.words:
        starts, ends, first = word_spans(data, offsets)
    change = np.zeros(first[-1] + 1, np.int32)
    np.add.at(change, low + first[rows], 1)
    np.add.at(change, high + first[rows], -1)
    gone = np.cumsum(change[:-1]) > 0
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    at = first[:-1][first[:-1] < len(gone)]
    begins[at] |= gone[at]

    def per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(mask))[first])

    if units.words:
        # Each kept word takes a space behind it, but for the last one of a text.
        lengths = (ends - starts + 1)[~gone]
        kept = np.append(data, np.uint8(32))[ragged(starts[~gone], lengths)]
        stops = np.cumsum(lengths)
        kept[stops - 1] = 32
        bounds = np.append(0, stops)[np.append(0, np.cumsum(per_text(~gone)))]
        full = np.diff(bounds) > 0
        kept = np.delete(kept, bounds[1:][full] - 1)
        bounds = bounds - np.append(0, np.cumsum(full))
    else:
        kept = data[~gone]
        bounds = np.append(0, np.cumsum(~gone))[offsets]
    return [pa.array(np.diff(first)), pa.array(per_text(gone)), pa.array(per_text(begins)), binary_rows(kept, bounds)]
