"""Prices against the same listing's other prices: likely typing errors, and an
index that follows the same listings over time.

A listing has one row per day, so its rows fit into one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FACTOR = 10.0


def typical_price() -> Column:
    """The median of a listing's prices above 0 over all its days (the smaller
    middle one for an even count); NULL when it has none."""
    return F.expr("percentile_disc(0.5) within group (order by case when price_kes > 0 then price_kes end)"
                  " over (partition by listing_url)")


def _reason(factor: float) -> Column:
    price, typical = F.col("price_kes"), F.col("typical_price")
    return (
        F.when(price < 0, F.lit("negative"))
        .when(price >= typical * F.lit(factor), F.lit("too_high"))
        .when((price > 0) & (price * F.lit(factor) <= typical), F.lit("too_low"))
    )


def _judged(fact: DataFrame, factor: float) -> DataFrame:
    prices = fact.select("listing_url", "scrape_date", "category", "price_kes")
    return prices.withColumn("typical_price", typical_price()).withColumn("reason", _reason(factor))


def suspect_prices(fact: DataFrame, factor: float = FACTOR) -> DataFrame:
    """Fact rows whose price is negative, or at least `factor` times or at most a
    `factor`th of what the listing usually asks. A missing price and 0 (free)
    are never suspect; the test does not depend on the currency's scale."""
    return _judged(fact, factor).where(F.col("reason").isNotNull())


def price_index(fact: DataFrame, factor: float = FACTOR) -> DataFrame:
    """Daily asking-price index per category, 100 on its first day.

    Each priced row is compared with the same listing's row before it; the day's
    change is the geometric mean of these ratios, and changes multiply up. So the
    index does not move when cheap or dear listings come or go. Suspect prices
    are left out."""
    priced = _judged(fact, factor).where((F.col("price_kes") > 0) & F.col("reason").isNull())
    before = F.lag("price_kes").over(Window.partitionBy("listing_url", "category").orderBy("scrape_date"))
    daily = priced.withColumn("_growth", F.log(F.col("price_kes") / before)).groupBy("category", "scrape_date").agg(
        F.count("_growth").alias("matched_listings"), F.coalesce(F.avg("_growth"), F.lit(0.0)).alias("_change"))
    # One row per category and day from here on.
    so_far = Window.partitionBy("category").orderBy("scrape_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("category", "scrape_date", "matched_listings", (F.exp(F.sum("_change").over(so_far)) * 100).alias("index_value"))
