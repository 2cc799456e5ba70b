"""The three aggregate marts built from the fact table.

All statistics of a mart, the exact median included, come from one
per-(group, price) count table (see `medians.value_stats`), so the fact table
is scanned once per mart. The marts hold one row per group, so ordering and
ranking them is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import car_make_closed, round_half_away, rounded_ratio
from .ordering import order_small
from .medians import coarse_value_stats, count_where, latest, value_stats

CARS_BY_MAKE_TOP = 20
MIN_LOCATION_ROWS = 5


def cars_by_make(fact: DataFrame, top: int = CARS_BY_MAKE_TOP) -> DataFrame:
    """Car listings by make (closed list): count of all rows, price statistics
    over priced rows (2 places), latest day, and rank by count (ties by make);
    only the top ranks are kept. `Other` competes for a place."""
    cars = fact.where(F.col("category") == "cars").select(
        car_make_closed("title").alias("make"), "price_kes", "scrape_date"
    )
    stats = coarse_value_stats(cars, ["make"], "price_kes", [latest("latest_scrape_date", "scrape_date")]).select(
        "make",
        F.col("n").alias("listing_count"),
        F.col("avg").alias("avg_price_kes"),
        F.col("median").alias("median_price_kes"),
        F.col("min").alias("min_price_kes"),
        F.col("max").alias("max_price_kes"),
        "latest_scrape_date",
    )
    # One row per make (a few dozen): a global window here is tiny.
    rank = F.row_number().over(Window.orderBy(F.col("listing_count").desc(), F.col("make").asc()))
    return (
        stats.withColumn("rank", rank.cast("long"))
        .where(F.col("rank") <= top)
        .select(
            "make",
            "listing_count",
            round_half_away("avg_price_kes", 2).alias("avg_price_kes"),
            round_half_away("median_price_kes", 2).alias("median_price_kes"),
            round_half_away("min_price_kes", 2).alias("min_price_kes"),
            round_half_away("max_price_kes", 2).alias("max_price_kes"),
            "latest_scrape_date",
            "rank",
        )
    )


def category_volume(fact: DataFrame) -> DataFrame:
    """Daily volume, prices and condition mix per category.

    New and used ignore case; unknown is exactly `N/A` or NULL, so the three
    need not add up to the total. pct_new is NULL when there is no new or used
    listing that day.
    """
    cond = F.col("condition")
    stats = value_stats(
        fact.select("category", "scrape_date", "price_kes", "condition"),
        ["category", "scrape_date"],
        "price_kes",
        [
            count_where("new_count", F.lower(cond) == "new"),
            count_where("used_count", F.lower(cond) == "used"),
            count_where("unknown_count", cond.isNull() | (cond == "N/A")),
        ],
    )
    return stats.select(
        "category",
        "scrape_date",
        F.col("n").alias("listing_count"),
        round_half_away("avg", 2).alias("avg_price_kes"),
        round_half_away("median", 2).alias("median_price_kes"),
        "new_count",
        "used_count",
        "unknown_count",
        rounded_ratio("new_count", F.col("new_count") + F.col("used_count"), 100, 2).alias("pct_new"),
    ).transform(lambda d: order_small(d, F.col("scrape_date").desc(), F.col("category").asc()))


def price_by_location(fact: DataFrame, min_rows: int = MIN_LOCATION_ROWS) -> DataFrame:
    """Price statistics per (category, location) over priced rows with a known
    location, for groups of at least `min_rows`. An empty location is a group."""
    priced = fact.where(
        F.col("price_kes").isNotNull() & F.col("location").isNotNull() & (F.col("location") != "Unknown")
    ).select("category", "location", "price_kes")
    stats = value_stats(priced, ["category", "location"], "price_kes").where(F.col("n") >= min_rows)
    return stats.select(
        "category",
        "location",
        F.col("n").alias("listing_count"),
        round_half_away("avg", 2).alias("avg_price_kes"),
        round_half_away("median", 2).alias("median_price_kes"),
        round_half_away("min", 2).alias("min_price_kes"),
        round_half_away("max", 2).alias("max_price_kes"),
    ).transform(lambda d: order_small(d, F.col("category").asc_nulls_last(), F.col("listing_count").desc(), F.col("location").asc()))
