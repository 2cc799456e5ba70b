"""Prices and counts for every combination of month, brand, town and condition.

The 16 levels share two small tables instead of the fact rows: rows per group
and price, and the groups that each listing was seen in.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import car_make_closed, phone_brand_report, round_half_away
from .medians import coarse_value_stats

DIMENSIONS = ("month", "brand", "location", "condition")
LEVELS = [level for n in range(len(DIMENSIONS) + 1) for level in combinations(DIMENSIONS, n)]
KEYS = ["category", "grouped_by", *DIMENSIONS]


def brand() -> Column:
    """Car make or phone brand from the closed lists; `Other` in other categories."""
    return (F.when(F.col("category") == "cars", car_make_closed("title"))
            .when(F.col("category") == "phones", phone_brand_report("title")).otherwise(F.lit("Other")))


def _at_level(level: tuple[str, ...], group: Column) -> Column:
    """A group with the columns that a level does not keep set to NULL."""
    kept = [F.when(F.lit(d in level), group[d]).alias(d) for d in DIMENSIONS]
    return F.struct(F.lit(",".join(level)).alias("grouped_by"), *kept)


def market_cube(fact: DataFrame) -> DataFrame:
    """Per category and level: fact rows, distinct listings and the exact median
    price (2 places) of every group present. `grouped_by` names the level's
    columns; the others are NULL. An unknown town is a group."""
    rows = fact.select(
        "category", "listing_url", "price_kes",
        F.struct(F.trunc("scrape_date", "month").alias("month"), brand().alias("brand"),
                 F.coalesce(F.nullif("location", F.lit("")), F.lit("Unknown")).alias("location"), "condition").alias("group"))
    counts = rows.groupBy("category", "group", "price_kes").agg(F.count("*").alias("rows"))
    levels = F.array(*[_at_level(level, F.col("group")) for level in LEVELS])
    spread = counts.select("category", "price_kes", "rows", F.explode(levels).alias("g")).select("category", "g.*", "price_kes", "rows")
    prices = coarse_value_stats(spread, KEYS, "price_kes", weight="rows")
    # A listing has a row a day at most, so its groups fit into an array. It
    # counts once in each group of a level, which takes no further shuffle.
    seen = rows.groupBy("category", "listing_url").agg(F.collect_set("group").alias("groups"))
    places = F.flatten(F.array(*[
        F.array_distinct(F.transform("groups", partial(_at_level, level))) for level in LEVELS]))
    listings = seen.select("category", F.explode(places).alias("g")).groupBy("category", "g").agg(F.count("*").alias("listing_count"))
    both = prices.select(*KEYS, F.col("n").alias("row_count"), "median").unionByName(
        listings.select("category", "g.*", "listing_count"), allowMissingColumns=True)
    return both.groupBy(*KEYS).agg(
        F.max("row_count").alias("row_count"), F.max("listing_count").alias("listing_count"),
        round_half_away(F.max("median"), 2).alias("median_price_kes"))
