"""Ordering of small, group-sized results.

A global `orderBy` range-partitions its input and first runs a sampling job
to pick the ranges. Aggregated results here hold one row per group (a few
rows per category and day at most), so they are sent to a single partition
and sorted there: one sort, no sampling job. The exchange keeps the
aggregation before it spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def order_small(df: DataFrame, *order: Column | str) -> DataFrame:
    """Totally order a group-sized result in one partition."""
    return df.repartition(1).sortWithinPartitions(*order)
