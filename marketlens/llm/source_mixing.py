"""Mixing sources to target weights by fair block scheduling.

Each source's documents are cut into blocks of equal volume. With weight w of
W, block i of a source may start at slot i*W/w and is due by slot (i+1)*W/w.
Serving the earliest deadline first keeps every source less than one block
away from its target at any time. The schedule repeats after W slots, so one
small table, made once, places any number of blocks.

Sources too small for a slot of their own form a pool. Its documents get
deadlines from their own sources' weights and fill its slots in that order.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CELLS_BITS = 12  # each source is summed up in so many parts (as a power of 2)


def schedule(weights: list[int]) -> list[list[int]]:
    """For each source, the slots of its blocks within one period of sum(weights)."""
    period = sum(weights)
    slots: list[list[int]] = [[] for _ in weights]
    waiting = [(0, -(-period // w), s) for s, w in enumerate(weights) if w]  # release, deadline, source
    heapq.heapify(waiting)
    ready: list[tuple[int, int]] = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, deadline, source = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, source))
        _, source = heapq.heappop(ready)
        slots[source].append(slot)
        done, weight = len(slots[source]), weights[source]
        if done < weight:
            heapq.heappush(waiting, (done * period // weight, -(-(done + 1) * period // weight), source))
    return slots


def tempered_weights(docs: DataFrame, exponent: float = 0.5, period: int = 1000) -> dict[str | None, int]:
    """Weights that grow with the volume of a source to the power `exponent`.

    Sources that are due less than 1/period of the mix are pooled under the key
    None, as are rows without a source; the pool weighs as much as its sources
    together. So at most `period` + 1 rows reach the driver.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.octet_length(F.coalesce("text", F.lit("")))).alias("size"))
    shares = sizes.filter("size > 0").select("source", F.pow("size", F.lit(exponent)).alias("share"))
    total = shares.agg(F.sum("share")).first()[0] or 1.0
    parts = {r.source: r.share for r in shares.filter((F.col("share") * period >= total) & F.col("source").isNotNull()).collect()}
    parts[None] = max(total - sum(parts.values()), 0.0)
    return {s: max(1, round(period * p / total)) for s, p in sorted(parts.items(), key=lambda x: (x[0] is None, x[0]))}


def mix_sources(docs: DataFrame, weights: dict[str | None, int], block_bytes: int = 1 << 20, seed: int = 0,
                exponent: float = 0.5, size: str | None = None) -> DataFrame:
    """Adds block (the document's block within its source), slot (the block's
    place in the mix) and turn (a shuffled order within the slot).

    Every document gets one place. Up to the slot where the first source runs
    out, the mix follows `weights`; from there on the slots of spent sources are
    missing. Sources that `weights` does not name, and rows without one, share
    the weight of None (1 if absent), each by its volume to the power `exponent`.
    A document's volume is the length of `text` in bytes, or the column `size`,
    which spares callers the texts; null or empty is none. Rows that repeat get
    places next to each other. Existing columns of the three names are replaced,
    all others are kept.

    A source is split by hash into 4096 parts whose volumes are added up
    first, so a source with a third of all rows is still ordered by many tasks.
    """
    weights = {None: 1} | {s: w for s, w in weights.items() if w > 0}
    names, period = list(weights), sum(weights.values())
    slots = schedule([weights[s] for s in names])
    plan = docs.sparkSession.createDataFrame(
        [(s, number) for number, s in enumerate(names) if s is not None],
        "plan_source string, class int")
    other = names.index(None)
    volume = F.col(size) if size else F.octet_length("text")
    kept = [c for c in docs.columns if c not in ("block", "slot", "turn")]
    rows = (
        docs.select(F.struct(*kept).alias("row"), F.xxhash64("doc_id", F.lit(seed)).alias("turn"), F.col("doc_id").alias("id"),
                    F.coalesce(volume, F.lit(0)).cast("long").alias("size"), F.col("source").isNotNull().alias("named"),
                    F.coalesce("source", F.lit("")).alias("source"))
        .join(F.broadcast(plan), F.col("named") & (F.col("source") == F.col("plan_source")), "left")  # one row per named weight
        .withColumn("class", F.coalesce("class", F.lit(other))).drop("plan_source")
        .withColumn("cell", F.shiftright("turn", 64 - CELLS_BITS))
    )
    one = ["class", "named", "source"]
    sums = rows.groupBy(*one, "cell").agg(F.sum("size").alias("sum"))
    whole = Window.partitionBy(*one)
    before = sums.select(
        *one, "cell", F.coalesce(F.sum("sum").over(whole.orderBy("cell").rowsBetween(*EARLIER)), F.lit(0)).alias("before"),
        F.sum("sum").over(whole).alias("total"))
    in_cell = Window.partitionBy(*one, "cell").orderBy("turn", "id").rowsBetween(*EARLIER)
    placed = rows.join(before, [*one, "cell"]).withColumn("start", F.col("before") + F.coalesce(F.sum("size").over(in_cell), F.lit(0)))
    placed = placed.where(F.col("class") != other).select("row", "turn", "class", "start").unionByName(
        _by_deadline(placed.where(F.col("class") == other), sums.where(F.col("class") == other), exponent))
    block = F.floor(F.col("start") / F.lit(block_bytes)).cast("long")
    spots = docs.sparkSession.createDataFrame(list(enumerate(slots)), "class int, slots array<int>")
    weight = F.size("slots")
    return (
        placed.join(F.broadcast(spots), "class").withColumn("block", block)
        .withColumn("slot", F.floor(F.col("block") / weight) * period + F.get("slots", (F.col("block") % weight).cast("int")))
        .select("row.*", "block", F.col("slot").cast("long").alias("slot"), "turn")
    )


EARLIER = (Window.unboundedPreceding, -1)


def _by_deadline(pooled: DataFrame, sums: DataFrame, exponent: float) -> DataFrame:
    """Places the documents of pooled sources one after another, earliest deadline
    first. A document is due when its source's share of the pool has grown to the
    end of its text; `start` becomes the pool's volume before it."""
    share = F.pow(F.greatest(F.sum("sum"), F.lit(1)), F.lit(exponent))
    due = (F.col("start") + F.col("size")) / F.pow(F.greatest("total", F.lit(1)), F.lit(exponent))
    # All sources are due in full at different times, the largest one last.
    last = sums.groupBy("named", "source").agg((F.sum("sum") / share).alias("due")).agg(F.greatest(F.max("due"), F.lit(1e-9)).alias("last"))
    timed = pooled.crossJoin(F.broadcast(last)).withColumn("due", due).withColumn(  # one row
        "step", F.least(F.floor(F.col("due") / F.col("last") * (1 << CELLS_BITS)), F.lit(1 << CELLS_BITS)))
    steps = timed.groupBy("step").agg(F.sum("size").alias("sum")).select(  # at most 4097 rows
        "step", F.coalesce(F.sum("sum").over(Window.partitionBy(F.lit(0)).orderBy("step").rowsBetween(*EARLIER)), F.lit(0)).alias("ahead"))
    in_step = Window.partitionBy("step").orderBy("due", "turn", "id").rowsBetween(*EARLIER)
    return timed.join(F.broadcast(steps), "step").select(
        "row", "turn", "class", (F.col("ahead") + F.coalesce(F.sum("size").over(in_step), F.lit(0))).alias("start"))
