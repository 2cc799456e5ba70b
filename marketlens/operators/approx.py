"""Approximate statistics for very large histories.

Sketch-based aggregates merge on the map side and keep a small, fixed-size
state per group, so a group holding a large share of the rows costs no more
memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import car_make_closed

# Relative rank error 1/ACCURACY for percentile sketches.
ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_median_price_by_make(fact: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Priced cars per closed-list make: exact count, approximate median."""
    cars = fact.where((F.col("category") == "cars") & F.col("price_kes").isNotNull()).select(
        car_make_closed("title").alias("make"), "price_kes"
    )
    return cars.groupBy("make").agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.percentile_approx("price_kes", 0.5, accuracy).alias("approx_median_price_kes"),
    )


def approx_distinct_listings(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per (category, day): exact rows and approximate distinct listing ids."""
    return fact.groupBy("category", "scrape_date").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.approx_count_distinct("listing_id", rsd).alias("approx_ids"),
    )


def approx_price_quantiles(fact: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Per category over priced rows: deciles and quartiles from one sketch."""
    priced = fact.where(F.col("price_kes").isNotNull())
    qs = F.percentile_approx("price_kes", list(QUANTILES), accuracy)
    out = priced.groupBy("category").agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    names = ["p10", "p25", "p50", "p75", "p90"]
    return out.select("category", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
