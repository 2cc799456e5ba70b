"""Prices of like goods: how dear each town is, and how fast cheap adverts go.

Goods are alike if equal in category, brand and condition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .market_cube import brand
from .medians import coarse_value_stats

FEWEST = 5  # listings a town needs
CHEAP, DEAR = 0.8, 1.25


def _goods() -> Column:
    return F.struct("category", brand().alias("brand"), "condition").alias("goods")


def town_price_levels(fact: DataFrame, fewest: int = FEWEST) -> DataFrame:
    """Price level of each town per category; 100 is the usual one.

    Median prices of like goods are compared with those over all towns, and their
    ratios averaged (geometric mean, weighted by listings), so what a town happens
    to offer does not matter. A listing counts once, with its latest price."""
    newest = Window.partitionBy("listing_url").orderBy(F.desc("scrape_date"))
    offers = fact.where((F.col("price_kes") > 0) & ~F.col("location").isin("", "Unknown")).withColumn(
        "place", F.row_number().over(newest)).where("place = 1")
    counts = materialize(offers.groupBy(_goods(), "location", "price_kes").agg(F.count("*").alias("rows")))
    towns = coarse_value_stats(counts, ["goods", "location"], "price_kes", weight="rows").select("goods", "location", "n", "median")
    usual = coarse_value_stats(counts, ["goods"], "price_kes", weight="rows").select("goods", F.col("median").alias("usual"))
    compared = towns.withColumn("towns", F.count("*").over(Window.partitionBy("goods"))).where("towns > 1").join(usual, "goods")
    level = F.exp(F.sum(F.col("n") * F.log(F.col("median") / F.col("usual"))) / F.sum("n")) * 100
    return compared.groupBy("goods.category", "location").agg(
        F.sum("n").alias("listing_count"), level.alias("price_level")).where(F.col("listing_count") >= fewest)


def sale_speed_by_price(fact: DataFrame, cheap: float = CHEAP, dear: float = DEAR) -> DataFrame:
    """Share of listings gone after 7 and 30 days, for those that ask less than
    like goods usually do (`low`), more (`high`) or about as much.

    Listings still online on the latest day count as present up to their age, as
    in `time_on_market`. A listing's own price is the median of its days."""
    latest = fact.agg(F.max("scrape_date").alias("latest"))  # one row
    price = F.expr("percentile_disc(0.5) within group (order by case when price_kes > 0 then price_kes end)")
    listings = fact.groupBy("listing_url").agg(
        *[F.min_by(c, "scrape_date").alias(c) for c in ("category", "title", "condition")],
        F.min("scrape_date").alias("first"), F.max("scrape_date").alias("last"), price.alias("price"),
    ).where("price is not null").crossJoin(F.broadcast(latest))
    counts = materialize(listings.groupBy(_goods(), "price", F.date_diff("last", "first").alias("age")).agg(
        F.count("*").alias("rows"), F.count_if(F.col("last") < F.col("latest")).alias("gone")))
    usual = coarse_value_stats(counts, ["goods"], "price", weight="rows").select("goods", "median")
    ratio = F.col("price") / F.col("median")
    kind = F.when(ratio <= cheap, "low").when(ratio >= dear, "high").otherwise("usual")
    ages = counts.join(usual, "goods").groupBy("goods.category", kind.alias("price_class"), "age").agg(
        F.sum("rows").alias("rows"), F.sum("gone").alias("gone"))
    # One row per category, class and age from here on.
    at_risk = F.sum("rows").over(Window.partitionBy("category", "price_class").orderBy(F.desc("age")))
    left = ages.withColumn("stays", 1 - F.col("gone") / at_risk)

    def gone_by(days: int) -> Column:
        return 1 - F.product(F.when(F.col("age") <= days, F.col("stays")).otherwise(1.0))

    return left.groupBy("category", "price_class").agg(
        F.sum("rows").alias("listing_count"), gone_by(7).alias("gone_7_days"), gone_by(30).alias("gone_30_days"))
