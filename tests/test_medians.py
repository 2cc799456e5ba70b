"""Exact grouped statistics from value counts, on rows built here."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from marketlens.operators.medians import coarse_value_stats, count_where, latest, value_stats

both_ways = pytest.mark.parametrize("value_stats", [value_stats, coarse_value_stats])


@both_ways
def test_value_stats_odd_even_duplicates_and_nulls(spark, value_stats):
    rows = [("a", v) for v in (1.0, 2.0, 4.0, 9.0)]            # even: (2 + 4) / 2
    rows += [("b", v) for v in (5.0, 5.0, 5.0, 1.0, 7.0)]      # odd with repeats
    rows += [("c", None), ("c", None)]                         # no values
    rows += [("d", 3.0), ("d", None)]                          # one value, one NULL
    rows += [("e", 2.0), ("e", 2.0)]                           # even, equal middles
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: (r["n"], r["n_value"], r["avg"], r["min"], r["max"], r["median"])
           for r in value_stats(df, ["k"], "v").collect()}
    assert got == {
        "a": (4, 4, 4.0, 1.0, 9.0, 3.0),
        "b": (5, 5, 4.6, 1.0, 7.0, 5.0),
        "c": (2, 0, None, None, None, None),
        "d": (2, 1, 3.0, 3.0, 3.0, 3.0),
        "e": (2, 2, 2.0, 2.0, 2.0, 2.0),
    }


@both_ways
def test_value_stats_matches_median_on_a_skewed_group(spark, value_stats):
    # One group holds most rows; its median must equal Spark's exact median.
    df = spark.range(20000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 7).cast("string"))).alias("k"),
        (F.col("id") % 997).cast("double").alias("v"),
    )
    ours = {r["k"]: r["median"] for r in value_stats(df, ["k"], "v").collect()}
    exact = {r["k"]: r["m"] for r in df.groupBy("k").agg(F.median("v").alias("m")).collect()}
    assert ours == exact


@both_ways
def test_value_stats_global_on_empty_input_and_extras(spark, value_stats):
    empty = spark.createDataFrame([], "v double, c string, d date")
    row = value_stats(empty, [], "v", [count_where("new", F.col("c") == "New"), latest("last", "d")]).first()
    assert (row["n"], row["n_value"], row["avg"], row["median"], row["new"], row["last"]) == (0, 0, None, None, 0, None)


def test_coarse_groups_are_never_sorted_whole(spark):
    """Values on both sides of zero, close together and far apart, with null keys."""
    df = spark.range(30000).select(
        F.when(F.col("id") % 3 > 0, F.lit("hot")).alias("k"), (F.col("id") % 2).alias("part"),
        (F.pow(F.lit(-1.0), F.col("id")) * F.exp((F.col("id") * 7919 % 3001) / 150.0)).alias("v"),
        F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise(F.round(F.lit(1000) + F.rand(3) / 10, 4)).alias("near"))
    for keys, value in ((["k"], "v"), (["k", "part"], "v"), ([], "v"), (["k"], "near"), ([], "near")):
        got = coarse_value_stats(df, keys, value)
        exact = df.groupBy(*keys).agg(F.median(value).alias("m"), F.count("*").alias("n"), F.count(value).alias("c"))
        assert {(*r[:-3], r.m, r.n, r.c) for r in exact.collect()} == {
            (*[r[k] for k in keys], r["median"], r["n"], r["n_value"]) for r in got.collect()}
        plan = got._jdf.queryExecution().executedPlan().toString()
        sorted_by = re.findall(r"windowspecdefinition\(([^()]*) ASC", plan)
        assert sorted_by and all("_range" in keys for keys in sorted_by)
