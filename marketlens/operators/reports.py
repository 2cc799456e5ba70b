"""Dashboard result sets over the fact table and the marts.

Prices are rounded half away from zero to whole numbers unless noted; dates
shown as text are YYYY-MM-DD. Reports over a mart round the mart's already
rounded values again, as the dashboard does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import phone_brand_report, price_band, round_half_away, rounded_ratio
from .ordering import order_small
from .medians import coarse_value_stats, count_where, latest


def _priced(df: DataFrame) -> DataFrame:
    return df.where(F.col("price_kes").isNotNull())


def category_summary(fact: DataFrame) -> DataFrame:
    """Per category over all history: count, rounded average and median price
    and the latest day as text; by count descending."""
    stats = coarse_value_stats(fact, ["category"], "price_kes", [latest("_latest", "scrape_date")])
    return stats.select(
        "category",
        F.col("n").alias("listing_count"),
        round_half_away("avg").alias("avg_price_kes"),
        round_half_away("median").alias("median_price_kes"),
        F.col("_latest").cast("string").alias("latest_scrape"),
    ).transform(lambda d: order_small(d, F.col("listing_count").desc(), F.col("category").asc()))


def daily_volume(category_volume: DataFrame, rows: int = 30) -> DataFrame:
    """The most recent rows (not days) of daily counts per category."""
    return (
        category_volume.orderBy(F.col("scrape_date").desc(), F.col("category").asc())
        .limit(rows)
        .select(F.col("scrape_date").cast("string").alias("scrape_date"), "category", "listing_count")
    )


def total_stats(fact: DataFrame) -> DataFrame:
    """One row: listings, categories, cities (Unknown and '' count) and the
    first and last day as text."""
    return fact.agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.count_distinct("category").alias("categories"),
        F.count_distinct("location").alias("cities"),
        F.max("scrape_date").cast("string").alias("latest_scrape_date"),
        F.min("scrape_date").cast("string").alias("first_scrape_date"),
    )


def price_tiers(fact: DataFrame) -> DataFrame:
    """Counts per category and known tier; by category, then count descending."""
    return (
        fact.where(F.col("price_category") != "unknown")
        .groupBy("category", "price_category")
        .agg(F.count(F.lit(1)).alias("count"))
        .transform(lambda d: order_small(d, F.col("category").asc(), F.col("count").desc(), F.col("price_category").asc()))
    )


def cars_overview(fact: DataFrame) -> DataFrame:
    """One row over priced cars: count, rounded average and median, raw min and max."""
    cars = _priced(fact.where(F.col("category") == "cars")).select("price_kes")
    stats = coarse_value_stats(cars, [], "price_kes")
    return stats.select(
        F.col("n").alias("total_listings"),
        round_half_away("avg").alias("avg_price_kes"),
        round_half_away("median").alias("median_price_kes"),
        F.col("min").alias("min_price_kes"),
        F.col("max").alias("max_price_kes"),
    )


def price_band_rows(fact: DataFrame) -> DataFrame:
    """Each priced car row with its price band."""
    band = price_band("price_kes")
    return _priced(fact.where(F.col("category") == "cars")).select(
        "listing_url",
        "scrape_date",
        "price_kes",
        band["price_range"].alias("price_range"),
        band["sort_order"].alias("sort_order"),
    )


def cars_price_buckets(fact: DataFrame) -> DataFrame:
    """Histogram of priced cars over the bands that have rows, in band order."""
    return (
        price_band_rows(fact)
        .groupBy("sort_order", "price_range")
        .agg(F.count(F.lit(1)).alias("listing_count"))
        .select("price_range", "listing_count", "sort_order")
        .transform(lambda d: order_small(d, "sort_order"))
    )


def top_makes(cars_by_make: DataFrame, top: int = 20) -> DataFrame:
    """The top makes by rank with whole-number average and median."""
    return (
        cars_by_make.where(F.col("rank") <= top)
        .select(
            "make",
            "listing_count",
            round_half_away("avg_price_kes").alias("avg_price_kes"),
            round_half_away("median_price_kes").alias("median_price_kes"),
            "rank",
        )
        .transform(lambda d: order_small(d, "rank"))
    )


def _top_locations(price_by_location: DataFrame, category: str, top: int) -> DataFrame:
    return (
        price_by_location.where(F.col("category") == category)
        .orderBy(F.col("listing_count").desc(), F.col("location").asc())
        .limit(top)
    )


def cars_by_city(price_by_location: DataFrame, top: int = 10) -> DataFrame:
    """The car locations with the most priced listings (ties by location)."""
    return _top_locations(price_by_location, "cars", top).select(
        "location",
        "listing_count",
        round_half_away("median_price_kes").alias("median_price_kes"),
        round_half_away("avg_price_kes").alias("avg_price_kes"),
    )


def cars_price_tiers(fact: DataFrame) -> DataFrame:
    """Car counts per tier, unknown included; by count descending."""
    return (
        fact.where(F.col("category") == "cars")
        .groupBy("price_category")
        .agg(F.count(F.lit(1)).alias("listing_count"))
        .transform(lambda d: order_small(d, F.col("listing_count").desc(), F.col("price_category").asc()))
    )


def phones_overview(fact: DataFrame) -> DataFrame:
    """One row over all phones: count, rounded average and median price, new
    and used counts (case-insensitive). No phones gives 0, NULL, NULL, 0, 0."""
    phones = fact.where(F.col("category") == "phones").select("price_kes", "condition")
    upper = F.upper("condition")
    stats = coarse_value_stats(
        phones, [], "price_kes",
        [count_where("new_count", upper == "NEW"), count_where("used_count", upper == "USED")],
    )
    return stats.select(
        F.col("n").alias("total_listings"),
        round_half_away("avg").alias("avg_price_kes"),
        round_half_away("median").alias("median_price_kes"),
        "new_count",
        "used_count",
    )


def brand_prices(fact: DataFrame) -> DataFrame:
    """Priced phones per report brand: count and rounded min, median, max."""
    phones = _priced(fact.where(F.col("category") == "phones")).select(
        phone_brand_report("title").alias("brand"), "price_kes"
    )
    stats = coarse_value_stats(phones, ["brand"], "price_kes")
    return stats.select(
        "brand",
        F.col("n").alias("listing_count"),
        round_half_away("min").alias("min_price_kes"),
        round_half_away("median").alias("median_price_kes"),
        round_half_away("max").alias("max_price_kes"),
    ).transform(lambda d: order_small(d, F.col("listing_count").desc(), F.col("brand").asc()))


def condition_breakdown(fact: DataFrame) -> DataFrame:
    """Share of phones per known condition (case-sensitive groups), 1 place."""
    counts = (
        fact.where((F.col("category") == "phones") & F.col("condition").isNotNull() & (F.col("condition") != "N/A"))
        .groupBy("condition")
        .agg(F.count(F.lit(1)).alias("listing_count"))
    )
    # A handful of condition groups: the total is a window over all of them.
    total = F.sum("listing_count").over(Window.partitionBy(F.lit(0)))
    return counts.select(
        "condition",
        "listing_count",
        rounded_ratio("listing_count", total, 100, 1).alias("pct"),
    ).transform(lambda d: order_small(d, F.col("listing_count").desc(), F.col("condition").asc()))


def phones_by_city(price_by_location: DataFrame, top: int = 10) -> DataFrame:
    """The phone locations with the most priced listings (ties by location)."""
    return _top_locations(price_by_location, "phones", top).select(
        "location",
        "listing_count",
        round_half_away("median_price_kes").alias("median_price_kes"),
    )


def phones_tiers(fact: DataFrame) -> DataFrame:
    """Phone counts and rounded average price per tier, unknown included."""
    return (
        fact.where(F.col("category") == "phones")
        .groupBy("price_category")
        .agg(F.count(F.lit(1)).alias("listing_count"), F.avg("price_kes").alias("_avg"))
        .select("price_category", "listing_count", round_half_away("_avg").alias("avg_price_kes"))
        .transform(lambda d: order_small(d, F.col("listing_count").desc(), F.col("price_category").asc()))
    )
