"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

Two fixed permutations make all signature coordinates: the first spreads a
shingle over the 32-bit circle, the second is read at that place plus k for
coordinate k. Bands of coordinates give candidate buckets, and every link is
confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.llm.arrays import BYTE_VALUES, LOWER_ASCII, flat_bytes, hash_spans, mix, pieces, word_spans
from marketlens.operators.components import connected_components
from marketlens.session import materialize, new_run_folder

FEW_PAIRS = 100_000  # two ids each, so below 2 MB
PAIRS_PER_DOCUMENT = 16  # up to which all remaining pairs are compared at once
STEP = 1 << 16  # shingles per pass, so that all coordinates are computed in cache
SPREAD = 0x9E3779B1


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for short arrays much faster than np.unique."""
    values = np.sort(values)
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct `width`-word shingles. A shorter
    text has its whole word sequence as one shingle, one without words none."""
    data, offsets = flat_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    words = hash_spans(BYTE_VALUES[LOWER_ASCII[data]], starts, ends)
    n = max(len(words) - width + 1, 0)
    joined = np.zeros(n, np.uint64)
    for k in range(width):
        joined = mix(joined + words[k:k + n])
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            sets.append(distinct(joined[a:b - width + 1]))
        else:
            whole = np.zeros(min(b - a, 1), np.uint64)
            for k in range(a, b):
                whole = mix(whole + words[k:k + 1] + np.uint64(b - a))
            sets.append(whole)
    return sets


def signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """Circulant MinHash signatures, one row per (not empty) set."""
    place = (mix(np.concatenate(sets)) >> np.uint64(32)).astype(np.uint32)  # first permutation
    place *= np.uint32(SPREAD)
    bounds = np.cumsum([0, *map(len, sets)])
    out = np.full((len(sets), coordinates), 0xFFFFFFFF, np.uint32)
    values, high = np.empty((2, STEP), np.uint32)
    for low in range(0, len(place), STEP):
        part = place[low:low + STEP]
        a = int(np.searchsorted(bounds, low, "right")) - 1
        b = int(np.searchsorted(bounds, low + len(part), "left"))
        cuts = np.maximum(bounds[a:b] - low, 0)
        v, h = values[:len(part)], high[:len(part)]
        for k in range(coordinates):
            np.add(part, np.uint32(k * SPREAD & 0xFFFFFFFF), out=v)  # second permutation, shifted by k
            np.right_shift(v, np.uint32(15), out=h)
            np.bitwise_xor(v, h, out=v)
            np.multiply(v, np.uint32(0x85EBCA77), out=v)
            np.minimum(out[a:b, k], np.minimum.reduceat(v, cuts), out=out[a:b, k])
    return out


def sketch(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """doc_id, n_shingles, set_a and set_b (a 128-bit name of the shingle set)
    and the bucket of each band; no buckets for an empty set or a null id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, size=2 << 20):
            sets = shingle_sets(batch.column(1), width)
            sizes = np.array([len(s) for s in sets], np.int64)
            named = np.zeros((2, len(sets)), np.uint64)
            buckets = np.zeros((len(sets), bands), np.uint64)
            full = np.flatnonzero(sizes)
            if len(full):
                some = [sets[i] for i in full]
                cuts = np.cumsum(sizes[full]) - sizes[full]
                every = np.concatenate(some)
                named[0, full] = np.add.reduceat(mix(every), cuts)
                named[1, full] = np.add.reduceat(mix(every ^ np.uint64(0x5851F42D4C957F2D)), cuts)
                values = signatures(some, bands * rows).reshape(len(some), bands, rows)
                keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(some), bands))
                for k in range(rows):
                    keys = mix(keys + values[:, :, k])
                buckets[full] = keys
            counts = np.where((sizes > 0) & batch.column(0).is_valid().to_numpy(zero_copy_only=False), bands, 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), *(pa.array(x.view(np.int64)) for x in named),
                 pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32),
                                          buckets[counts > 0].reshape(-1).view(np.int64))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "buckets"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, buckets array<long>")


def confirm(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (src, dst) whose shingle sets reach `percent` % Jaccard similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, known = None, np.zeros(0, np.uint64)
        for batch in pieces(batches, "dst_text", 2 << 20):
            keep = []
            for src, text, other in zip(batch.column(0).to_pylist(), batch.column(2), shingle_sets(batch.column(3), width)):
                if src != hub:  # rows come sorted by src
                    hub, known = src, shingle_sets(pa.array([text.as_py()], pa.string()), width)[0]
                common = len(np.intersect1d(known, other, assume_unique=True))
                keep.append(100 * common >= percent * (len(known) + len(other) - common))
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    # Few pairs go to the texts; only many pairs are worth a shuffle of all texts.
    pairs = materialize(pairs)
    few = F.broadcast if pairs.count() <= FEW_PAIRS else lambda rows: rows
    others = texts.toDF("dst", "dst_text").join(few(pairs), "dst")
    hubs = texts.toDF("src", "src_text").join(few(pairs.select("src").distinct()), "src")
    return (
        others.join(hubs.hint("merge"), "src").sortWithinPartitions("src")
        .select("src", "dst", "src_text", "dst_text").mapInArrow(run, "src long, dst long"))


def rare_shingles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The rarest shingles of each text, as far as they can decide on a link:
    shingle, node, size (of the set) and place (0 for the rarest).

    Two sets that are similar enough share one of these, because each has at
    most size - percent % of size shingles that the other lacks. Shingles that
    only one text holds take a place but are not returned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, size=1 << 20):
            sets = shingle_sets(batch.column(1), width)
            sizes = np.array([len(s) for s in sets], np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(sets).view(np.int64)), pa.array(np.repeat(batch.column(0).to_numpy(), sizes)),
                 pa.array(np.repeat(sizes, sizes))], names=["shingle", "node", "size"])

    every = materialize(texts.toDF("node", "text").mapInArrow(run, "shingle long, node long, size long"))
    common = every.groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1")
    order = Window.partitionBy("node").orderBy(F.coalesce("n", F.lit(1)), "shingle")
    return materialize(
        every.join(common, "shingle", "left").withColumn("place", F.row_number().over(order) - 1)
        .filter(f"n > 1 and 100 * (size - place) >= {percent} * size").select("shingle", "node", "size", "place"))


def possible_pairs(rare: DataFrame, components: DataFrame, percent: int) -> tuple[int, DataFrame]:
    """All pairs (src, dst) of different components that their rare shingles do
    not rule out, and an upper bound of their number.

    From its place on, a set can share at most size - place shingles. Per
    shingle, sets are first held against the sizes that occur, not against one
    another. The smaller component of a pair is the one that asks.
    """
    side = components.join(components.groupBy("component").agg(F.count("*").alias("n")), "component").select(
        "node", F.struct("n", "component").alias("side"))
    rare = materialize(rare.join(side, "node"))
    sizes = rare.groupBy("shingle", "size").agg(F.min("place").alias("place"), F.max("side").alias("side"), F.count("*").alias("n"))
    fits = " and ".join(f"{100 + percent} * ({x}.size - {x}.place) >= {percent} * (a.size + b.size)" for x in "ab") + " and a.side < b.side"
    asked = materialize(
        rare.alias("a").join(sizes.alias("b"), (F.col("a.shingle") == F.col("b.shingle")) & F.expr(fits))
        .select("a.*", F.col("b.size").alias("other"), "b.n"))
    pairs = asked.alias("a").join(
        rare.alias("b"), (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.other") == F.col("b.size")) & F.expr(fits))
    return asked.agg(F.sum("n")).first()[0] or 0, pairs.select(F.col("a.node").alias("src"), F.col("b.node").alias("dst")).distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, bands: int = 24, rows: int = 6) -> DataFrame:
    """Groups of documents linked by `percent` % or more shingle overlap.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable by
    links) and kept (the document is the smallest of its group). With the
    default bands, a pair of similarity 0.85 shares no bucket with probability
    1e-5, one of 0.80 with 6e-4.

    Equal shingle sets are compared once. In a bucket, the member that shares
    most buckets with others is compared with all those not yet in its
    component. Of the documents that are then still apart, only the pairs that
    their rare shingles do not rule out are compared; while these are too many,
    more members of each bucket are compared with all first. So a large group
    of copies costs about one comparison each, and no pair is left out. A null, empty or blank
    text has no shingles and no links; a row without id has a null component and
    is kept. Rows that share an id count as one document. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "near_duplicates")
    sketch(docs, width, bands, rows).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    names = ["set_a", "set_b"]
    sets = materialize(
        sketches.filter(F.size("buckets") > 0).groupBy(*names).agg(F.min("doc_id").alias("node"), F.first("buckets").alias("buckets")))
    # Most buckets hold one document. They go first, so that the rest is small.
    members = sets.select(F.explode("buckets").alias("bucket"), "node")
    shared = members.groupBy("bucket").agg(F.min("node").alias("a"), F.max("node").alias("b")).filter("a < b").select("bucket")
    members = materialize(members.join(shared, "bucket").distinct())
    near = members.join(members.groupBy("bucket").agg(F.count("*").alias("n")), "bucket").groupBy("node").agg(F.sum("n").alias("near"))
    members = materialize(members.join(near, "node").select("bucket", "node", "near"))
    (docs.selectExpr("cast(doc_id as long) doc_id", "text").join(members.select(F.col("node").alias("doc_id")).distinct(), "doc_id")
     .dropDuplicates(["doc_id"]).write.parquet(f"{folder}/texts"))
    texts = spark.read.parquet(f"{folder}/texts")

    links, groups, rare, hubs = None, None, None, 1
    while True:
        labelled = members.withColumn("component", F.col("node")) if groups is None else members.join(
            groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        unsettled = labelled.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b")).filter("a < b")
        labelled = materialize(labelled.join(unsettled.select("bucket"), "bucket"))
        if labelled.isEmpty():
            break
        if groups is not None:
            apart = materialize(labelled.select("node", "component").distinct())
            if rare is None:
                rare = rare_shingles(texts.join(apart.select(F.col("node").alias("doc_id")), "doc_id"), width, percent)
            most, pairs = possible_pairs(rare, apart, percent)
            if most <= PAIRS_PER_DOCUMENT * apart.count():
                links = links.union(materialize(confirm(pairs, texts, width, percent)))
                groups = connected_components(links)
                break
        order = Window.partitionBy("bucket").orderBy(F.desc("near"), "node")
        chosen = labelled.withColumn("turn", F.row_number().over(order)).filter(F.col("turn") <= hubs).select("bucket", "node", "component")
        pairs = (
            chosen.toDF("bucket", "src", "a").join(labelled.selectExpr("bucket", "node dst", "component b"), "bucket").filter("a <> b")
            .select("src", "dst").distinct())
        found = materialize(confirm(pairs, texts, width, percent))
        links = found if links is None else links.union(found)
        groups = connected_components(links)
        members = labelled.join(chosen.select("bucket", "node"), ["bucket", "node"], "left_anti").select("bucket", "node", "near")
        hubs *= 4
    named = sketches.filter(F.size("buckets") > 0).groupBy(*names).agg(F.min("doc_id").alias("node"))
    if groups is not None:
        named = named.join(groups, "node", "left").withColumn("node", F.coalesce("component", "node")).drop("component")
    return (
        sketches.join(named, names, "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("node")).otherwise(F.col("doc_id")))
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
