"""Per-row tags of fact listings and comparisons between the taggers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import (
    car_make_closed,
    car_make_open,
    phone_brand_full,
    phone_brand_report,
    round_half_away,
)
from .medians import value_stats


def _cars(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("category") == "cars")


def _phones(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("category") == "phones")


def car_make_open_rows(fact: DataFrame) -> DataFrame:
    return _cars(fact).select("listing_url", "scrape_date", "title", car_make_open("title").alias("make"))


def car_make_closed_rows(fact: DataFrame) -> DataFrame:
    return _cars(fact).select("listing_url", "scrape_date", "title", car_make_closed("title").alias("make"))


def phone_brand_full_rows(fact: DataFrame) -> DataFrame:
    return _phones(fact).select("listing_url", "scrape_date", "title", phone_brand_full("title").alias("brand"))


def phone_brand_report_rows(fact: DataFrame) -> DataFrame:
    return _phones(fact).select("listing_url", "scrape_date", "title", phone_brand_report("title").alias("brand"))


def make_tagger_disagreement(fact: DataFrame) -> DataFrame:
    """Car rows per (open list make, closed list make) pair."""
    pairs = _cars(fact).select(
        car_make_open("title").alias("open_make"), car_make_closed("title").alias("closed_make")
    )
    return (
        pairs.groupBy("open_make", "closed_make")
        .agg(F.count(F.lit(1)).alias("listing_count"))
        .withColumn("agree", F.col("open_make") == F.col("closed_make"))
    )


def brand_tagger_disagreement(fact: DataFrame) -> DataFrame:
    """Phone rows per (full list brand, report list brand) pair."""
    pairs = _phones(fact).select(
        phone_brand_full("title").alias("full_brand"), phone_brand_report("title").alias("report_brand")
    )
    return (
        pairs.groupBy("full_brand", "report_brand")
        .agg(F.count(F.lit(1)).alias("listing_count"))
        .withColumn("agree", F.col("full_brand") == F.col("report_brand"))
    )


def make_daily_volume(fact: DataFrame) -> DataFrame:
    """Car rows per (day, closed-list make)."""
    return (
        _cars(fact)
        .select("scrape_date", car_make_closed("title").alias("make"))
        .groupBy("scrape_date", "make")
        .agg(F.count(F.lit(1)).alias("listing_count"))
    )


def car_make_city_prices(fact: DataFrame, min_rows: int = 5) -> DataFrame:
    """Exact median price (2 places) and count of priced cars per (make,
    location), known locations only, for groups of at least `min_rows`."""
    priced = _cars(fact).where(
        F.col("price_kes").isNotNull() & F.col("location").isNotNull() & (F.col("location") != "Unknown")
    ).select(car_make_closed("title").alias("make"), "location", "price_kes")
    stats = value_stats(priced, ["make", "location"], "price_kes").where(F.col("n") >= min_rows)
    return stats.select(
        "make", "location", F.col("n").alias("listing_count"), round_half_away("median", 2).alias("median_price_kes")
    )


def make_price_trend(fact: DataFrame) -> DataFrame:
    """Per (day, closed-list make): priced car rows and their exact median
    price (2 places), for charting how asking prices move over time."""
    priced = _cars(fact).where(F.col("price_kes").isNotNull()).select(
        "scrape_date", car_make_closed("title").alias("make"), "price_kes"
    )
    stats = value_stats(priced, ["scrape_date", "make"], "price_kes")
    return stats.select(
        "scrape_date", "make", F.col("n").alias("listing_count"),
        round_half_away("median", 2).alias("median_price_kes"),
    )
