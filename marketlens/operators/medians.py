"""Grouped statistics with exact medians, from counts per value.

`percentile`/`median` keep every distinct value of a group in one in-memory
map, so a group holding a third of all rows can exhaust a task. Here rows are
first counted per (group, value) with map-side combining. Every statistic (row
count, sum, min, max, the median and any extra counter that merges by sum, min
or max) is read off these counts, so the input is scanned once.

`value_stats` suits many groups: a running sum over each group's sorted values
finds the middle one or two. `coarse_value_stats` suits few large groups, or a
single one: a group's values are dealt to ranges, the counts per range tell
where the middle lies, and only that range is sorted. So no task ever holds the
values of a whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

# Ranges per factor of e. Each spans a thousandth of its price; prices up to a
# billion fall into some 20,000 of them, however many rows there are.
RANGES = 1000


@dataclass(frozen=True)
class Extra:
    """An extra per-group statistic: `partial` is aggregated per (group,
    value) and `merge` combines the partials per group (sum, min or max)."""

    name: str
    partial: Column
    merge: Callable[[Column], Column]


def count_where(name: str, cond: Column) -> Extra:
    return Extra(name, F.count_if(cond), lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long"))


def latest(name: str, column: str) -> Extra:
    return Extra(name, F.max(column), F.max)


def _value_counts(df: DataFrame, keys: list[str], value: str, extras: Sequence[Extra], weight: str | None = None) -> DataFrame:
    v = F.col(value)
    return df.groupBy(*keys, value).agg(
        (F.sum(weight) if weight else F.count(F.lit(1))).alias("_n"),
        F.sum(v * F.col(weight) if weight else v).alias("_sum"),
        *[e.partial.alias(e.name) for e in extras],
    ).withColumn("_nv", F.when(v.isNotNull(), F.col("_n")).otherwise(F.lit(0)))


def _with_ranks(counts: DataFrame, keys: list[str], order: Column) -> DataFrame:
    """Adds the ranks that each row's values take in their group (`_from` to
    `_upto`) and the group's number of values (`_total`)."""
    group = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    running = group.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        counts.withColumn("_upto", F.sum("_nv").over(running))
        .withColumn("_total", F.sum("_nv").over(group))
        .withColumn("_from", F.col("_upto") - F.col("_nv") + 1)
    )


def _holds_middle() -> tuple[Column, Column]:
    """Whether a ranked row holds the lower and the upper middle value; they are
    the same one for an odd count."""
    lower = F.floor((F.col("_total") + 1) / 2)
    upper = F.floor(F.col("_total") / 2) + 1
    return tuple((F.col("_nv") > 0) & (F.col("_from") <= at) & (at <= F.col("_upto")) for at in (lower, upper))


def _totals(rows: DataFrame, keys: list[str], extras: Sequence[Extra]) -> DataFrame:
    """One row per group from partial results: _n, _nv, _sum, _min, _max, the
    middle values _lo and _hi, and the extras."""
    stats = rows.groupBy(*keys).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.sum("_nv"), F.lit(0)).cast("long").alias("n_value"),
        F.sum("_sum").alias("sum"),
        F.min("_min").alias("min"),
        F.max("_max").alias("max"),
        F.max("_lo").alias("_lo"),
        F.max("_hi").alias("_hi"),
        *[e.merge(F.col(e.name)).alias(e.name) for e in extras],
    )
    return stats.select(
        *keys,
        "n",
        "n_value",
        "sum",
        (F.col("sum") / F.when(F.col("n_value") > 0, F.col("n_value"))).alias("avg"),
        "min",
        "max",
        (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.lit(0.5)).alias("median"),
        *[e.name for e in extras],
    )


def value_stats(df: DataFrame, keys: Sequence[str], value: str, extras: Sequence[Extra] = ()) -> DataFrame:
    """One row per group (one row in all when there are no keys) with:
    `n` rows, `n_value` non-NULL values, `sum`, `avg`, `min`, `max` and the
    exact `median` of the non-NULL values (mean of the two middle values for
    an even count), plus the extras.

    The input is shuffled twice, by (group, value) and then by group; the final
    aggregation reuses the window's partitioning and adds no exchange."""
    keys, v = list(keys), F.col(value)
    low, high = _holds_middle()
    ranked = _with_ranks(_value_counts(df, keys, value, extras), keys, v.asc_nulls_first())
    return _totals(ranked.select("*", v.alias("_min"), v.alias("_max"), F.when(low, v).alias("_lo"), F.when(high, v).alias("_hi")),
                   keys, extras)


def coarse_value_stats(df: DataFrame, keys: Sequence[str], value: str, extras: Sequence[Extra] = (),
                       weight: str | None = None) -> DataFrame:
    """As `value_stats`, for groups that may hold a large share of all rows. A row
    counts as often as its `weight` says, if that names a column.

    The counts per value are stored once; they are read to add up the ranges and
    again for the values of the middle range."""
    keys, v = list(keys), F.col(value)
    # Never falls as the value rises, so ranges are in the order of their values.
    place = F.floor(F.signum(v) * F.log1p(F.abs(v)) * RANGES)
    counts = materialize(_value_counts(df, keys, value, extras, weight).withColumn("_range", place))
    ranges = counts.groupBy(*keys, "_range").agg(
        *[F.sum(c).alias(c) for c in ("_n", "_nv", "_sum")], F.min(v).alias("_min"), F.max(v).alias("_max"),
        *[e.merge(F.col(e.name)).alias(e.name) for e in extras])
    low, high = _holds_middle()
    middle = _with_ranks(ranges, keys, F.col("_range").asc_nulls_first()).where(low | high).select(
        *[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)], F.col("_range").alias("_middle"),
        (F.col("_from") - 1).alias("_before"), F.col("_total").alias("_all"))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_key_{i}")) for i, k in enumerate(keys)], F.col("_range") == F.col("_middle"))
    inside = _with_ranks(counts.select(*keys, value, "_nv", "_range").join(middle, same), [*keys, "_range"], v.asc())
    inside = inside.withColumns({"_from": F.col("_from") + F.col("_before"), "_upto": F.col("_upto") + F.col("_before"),
                                 "_total": F.col("_all")})
    found = inside.where(low | high).select(*keys, F.when(low, v).alias("_lo"), F.when(high, v).alias("_hi"))
    return _totals(ranges.unionByName(found, allowMissingColumns=True), keys, extras)
