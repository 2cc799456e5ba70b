"""Near-duplicate vectors through a nearest-neighbour graph.

The graph starts from vectors that fall on the same sides of random planes. In
each round, the neighbours of a vector are compared with one another, and every
vector keeps the best it has met. Near copies never crowd out other neighbours,
which have places of their own in a list. A list that is full of near copies takes
twice as many in the next round. Links that do not fit into the lists are kept as
ties, which join all that is linked in a comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.operators.components import connected_components
from marketlens.session import materialize

BLOCK = 512  # groups over twice this size are compared in blocks
LINK = "src long, dst long, cosine double"  # without cosine: a tie


def unit_rows(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = pa.concat_arrays(vectors.chunks)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def paired_blocks(rows: DataFrame, group: str) -> DataFrame:
    """Adds own, low and high: large groups are split into blocks, and each row
    stands once for every pair of blocks (low, high) that holds its own."""
    sizes = rows.groupBy(group).agg(F.ceil(F.count("*") / F.lit(2 * BLOCK)).cast("int").alias("blocks"))
    return (
        rows.join(sizes, group).withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    )


def cosines(table: pa.Table, group: str) -> Iterator[tuple[int, int, np.ndarray]]:
    """Start, end and cosines of the rows of each pair of blocks in `table`,
    which is sorted by them. What is no pair of this place has cosine -2."""
    keys = np.stack([table[c].to_numpy() for c in (group, "low", "high")])
    own = table["own"].to_numpy()
    cuts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(0))).tolist()
    for a, b in zip(cuts, [*cuts[1:], len(own)]):
        rows = unit_rows(table["embedding"].slice(a, b - a))
        cosine = rows @ rows.T
        np.fill_diagonal(cosine, -2)
        if keys[1, a] != keys[2, a]:  # pairs within a block have a place of their own
            cosine[own[a:b, None] == own[None, a:b]] = -2
        yield a, b, cosine


def nearest(ids: np.ndarray, cosine: np.ndarray, most: int) -> np.ndarray:
    """src, dst and cosine (as integer bits) of each row's `most` nearest others."""
    k = min(most, len(ids) - 1)
    at = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
    best = np.take_along_axis(cosine, at, 1).ravel()
    return np.stack([np.repeat(ids, k), ids[at].ravel(), best.view(np.int64)])[:, best > -2]


def ties(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """src, dst and no cosine: each row with the first row that links lead to."""
    first = np.arange(len(ids))
    while True:
        least = np.minimum(first, np.where(linked, first, len(ids)).min(1))
        least = least[least]
        if (least == first).all():
            break
        first = least
    tied = np.flatnonzero(first != np.arange(len(ids)))
    return np.stack([ids[tied], ids[first[tied]], np.full(len(tied), np.nan).view(np.int64)])


def compare_groups(rows: DataFrame, group: str, copies: int, most: int, threshold: float) -> DataFrame:
    """Neighbours (src, dst, cosine) among rows of equal `group`: the `copies`
    nearest from the threshold up, the `most` nearest below it, and ties. A task takes many groups;
    each pair of blocks of a large one is compared apart."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("group", "ascending"), ("low", "ascending"), ("high", "ascending"), ("vec_id", "ascending")])
        ids = table["vec_id"].to_numpy()
        found = []
        for a, b, cosine in cosines(table, "group"):
            if b - a > 1:
                linked = cosine >= threshold
                if linked.any():
                    found += [ties(ids[a:b], linked), nearest(ids[a:b], np.where(linked, cosine, -2), copies)]
                    cosine[linked] = -2
                found.append(nearest(ids[a:b], cosine, most))
        src, dst, cosine = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
        return pa.table({"src": src, "dst": dst, "cosine": pa.array(cosine.view(np.float64), from_pandas=True)})

    # Groups are spread over small batches of about equal size.
    tasks = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        paired_blocks(rows.select(F.col(group).alias("group"), "vec_id", "embedding"), "group")
        .select("group", "low", "high", "own", "vec_id", "embedding")
        .withColumn("task", F.pmod(F.xxhash64("group", "low", "high"), F.lit(tasks))).groupBy("task")
        .applyInArrow(lambda table: run(table), LINK))


def keep_best(links: DataFrame, copies: int, most: int, threshold: float) -> DataFrame:
    """All ties, and of each vector's neighbours the `copies` nearest from the
    threshold up and the `most` nearest below it."""
    order = Window.partitionBy("src", F.col("cosine") >= threshold).orderBy(F.desc("cosine"), "dst")
    return links.distinct().withColumn("place", F.row_number().over(order)).filter(
        (F.col("place") <= F.when(F.col("cosine") >= threshold, copies).otherwise(most)) | F.col("cosine").isNull()).drop("place")


def neighbour_graph(vectors: DataFrame, threshold: float, most: int, rounds: int, planes: int, tables: int, seed: int) -> DataFrame:
    """Near neighbours of every vector (vec_id, label, embedding), and ties.
    Without planes, all vectors of a label are compared. Only lists that are full
    of near copies grow from round to round: others have room for all they met."""
    copies = most
    def sides(batches):
        for batch in batches:
            lengths = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
            keys = np.zeros((batch.num_rows, tables), np.int64)
            for n in np.unique(lengths):
                rows = np.flatnonzero(lengths == n)
                normals = np.random.default_rng([seed, int(n)]).standard_normal((int(n), planes * tables))
                above = (unit_rows(batch.column(2).take(pa.array(rows))) @ normals > 0).reshape(len(rows), tables, planes)
                keys[rows] = above @ (1 << np.arange(planes)) + (int(n) << planes)
            lists = pa.ListArray.from_arrays(np.arange(batch.num_rows + 1, dtype=np.int32) * tables, keys.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=["vec_id", "label", "embedding", "sides"])

    split = vectors.mapInArrow(sides, "vec_id long, label int, embedding array<float>, sides array<long>")
    first = split.select("vec_id", "label", "embedding", F.posexplode("sides")).withColumn("cell", F.xxhash64("label", "pos", "col"))
    graph = materialize(keep_best(compare_groups(first, "cell", copies, most, threshold), copies, most, threshold))
    for _ in range(rounds):
        copies *= 2
        lists = graph.filter("cosine is not null")
        near = lists.select("src", "dst").union(lists.select("dst", "src")).distinct()
        around = near.join(vectors.select(F.col("vec_id").alias("dst"), "embedding"), "dst").select(
            F.col("src").alias("hub"), F.col("dst").alias("vec_id"), "embedding")
        graph = materialize(keep_best(graph.union(compare_groups(around, "hub", copies, most, threshold)), copies, most, threshold))
    return graph


def count_links(members: DataFrame, threshold: float) -> DataFrame:
    """(vec_id, others): for every row (vec_id, component, n, embedding) the sum
    of n over the other members of its component with cosine >= threshold.
    Large components are compared block by block, each pair of blocks apart."""
    tasks = 4 * int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("component", "ascending"), ("low", "ascending"), ("high", "ascending")])
        n, others = table["n"].to_numpy(), np.zeros(table.num_rows, np.int64)
        for a, b, cosine in cosines(table, "component"):
            others[a:b] = (cosine >= threshold) @ n[a:b]
        return pa.table({"vec_id": table["vec_id"], "others": others})

    return (
        paired_blocks(members, "component")
        .withColumn("task", F.pmod(F.xxhash64("component", "low", "high"), F.lit(tasks))).groupBy("task")
        .applyInArrow(lambda table: run(table), "vec_id long, others long").groupBy("vec_id").agg(F.sum("others").alias("others")))


def audit_recall(vectors: DataFrame, graph: DataFrame, threshold: float, enough: int = 200, at_once: int = 1024) -> float:
    """Mean share of a vector's threshold neighbours that are connected to it in
    `graph` (node, component), over vectors that have any.

    Vectors chosen by hash are compared with all vectors, about `at_once` at a
    time, until `enough` of them had such neighbours or every vector was asked.
    Each counts the same, so that large groups do not hide small ones. The
    result is 1 without neighbours only if no vector at all has one.
    """
    every = vectors.join(graph, F.col("vec_id") == F.col("node"), "left").select(
        "vec_id", "label", "embedding", F.coalesce("component", "vec_id").alias("component"))
    parts = vectors.count() // at_once + 1
    seen, shares = 0, 0.0
    for part in range(parts):
        asked = every.filter(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).toArrow()
        if asked.num_rows:
            row = compare_asked(every, asked, threshold).agg(F.count("*").alias("seen"), F.sum(F.col("hit") / F.col("total")).alias("shares")).first()
            seen, shares = seen + row.seen, shares + (row.shares or 0.0)
        if seen >= enough:
            break
    return shares / seen if seen else 1.0


def compare_asked(every: DataFrame, asked: pa.Table, threshold: float) -> DataFrame:
    """For each asked vector with threshold neighbours: their number (total), and
    how many of them are in its component (hit)."""

    def run(batches):
        for batch in batches:
            lengths = [c.combine_chunks().value_lengths().to_numpy(zero_copy_only=False) if isinstance(c, pa.ChunkedArray)
                       else c.value_lengths().to_numpy(zero_copy_only=False) for c in (asked["embedding"], batch.column(2))]
            for n in np.intersect1d(*lengths):
                a, b = (np.flatnonzero(x == n) for x in lengths)
                left, right = asked.take(pa.array(a)), batch.take(pa.array(b))
                near = unit_rows(left["embedding"]) @ unit_rows(right.column(2)).T >= threshold
                near &= left["label"].to_numpy()[:, None] == right.column(1).to_numpy()[None]
                near &= left["vec_id"].to_numpy()[:, None] != right.column(0).to_numpy()[None]
                total = near.sum(1)
                near &= left["component"].to_numpy()[:, None] == right.column(3).to_numpy()[None]
                some = total > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[some]) for x in (left["vec_id"].to_numpy(), total, near.sum(1))], names=["vec_id", "total", "hit"])

    return every.mapInArrow(run, "vec_id long, total long, hit long").groupBy("vec_id").agg(F.sum("total").alias("total"), F.sum("hit").alias("hit"))


def near_vectors(vectors: DataFrame, threshold: float = 0.98, most: int = 6, rounds: int = 2, recall: float = 0.97, seed: int = 0) -> DataFrame:
    """Links between vectors of equal label with cosine >= `threshold`.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable by links) and kept. Links are searched with
    `most` neighbours per vector below the threshold and as many near copies,
    twice as many in each further round; while the audited recall is below `recall`, the search starts again with larger first groups and twice as many of them,
    in the end with all vectors of a label in one. Within a connected group, links are counted exactly.

    Vectors that are null, empty, zero or not finite, or have no label, link
    with nothing, nor do vectors of different length. Equal vectors are compared
    once and counted each. A row without id is kept and has a null component.
    Other columns are ignored.
    """
    rows = vectors.selectExpr("cast(vec_id as long) vec_id", "cast(label as int) label", "cast(embedding as array<float>) embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    usable = finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    named = rows.withColumn("key", F.when(usable, F.struct(F.xxhash64("embedding"), F.hash("embedding"), "label")))
    distinct = materialize(
        named.filter("key is not null").groupBy("key").agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("n"), F.first("label").alias("label"), F.first("embedding").alias("embedding")))
    size = distinct.count()
    # More planes for more vectors, so that the first groups stay small.
    planes = max(1, int(np.log2(max(size, 1) / 2000)) + 1)
    plain = distinct.select("vec_id", "label", "embedding")
    tables = 4
    while True:
        # Without planes one table compares all vectors of a label, and nothing is left to search.
        graph = neighbour_graph(plain, threshold, most, rounds if planes else 0, planes, tables if planes else 1, seed)
        groups = connected_components(graph.filter(F.col("cosine").isNull() | (F.col("cosine") >= threshold)).select("src", "dst"))
        if not planes or audit_recall(plain, groups, threshold) >= recall:
            break
        planes, tables = planes - 1, 2 * tables
    members = groups.join(distinct, F.col("node") == F.col("vec_id")).select("component", "vec_id", "n", "embedding")
    found = distinct.select("key", F.col("vec_id").alias("first_id"), "n").join(
        count_links(members, threshold).toDF("first_id", "others"), "first_id", "left").join(
        groups.toDF("first_id", "component"), "first_id", "left")
    return (
        named.select("vec_id", "key").join(found, "key", "left")
        .select("vec_id",
                F.coalesce(F.col("n") - 1 + F.coalesce("others", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
                F.coalesce("component", "first_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
