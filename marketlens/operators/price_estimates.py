"""The usual asking price of every listing, learned from comparable ones.

Listings are dealt to folds. What a listing should cost is the median over
comparable listings of the other folds, so none of its own prices, on any day,
can influence it. Comparable means equal in the first of these sets of columns
in which the other folds hold enough priced listings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .market_cube import brand
from .medians import coarse_value_stats
from .price_checks import typical_price

COMPARED_BY = (
    ("category", "brand", "condition", "location"),
    ("category", "brand", "condition"),
    ("category", "brand"),
    ("category",),
    (),
)
FOLDS = 5
ENOUGH = 30  # priced listings; the two widest sets make do with any number


def _cells() -> Column:
    """For each set of columns, its number and a text of the listing's values."""
    def cell(number: int, columns: tuple[str, ...]) -> Column:
        values = F.to_json(F.struct(F.lit(number).alias("set"), *columns), {"ignoreNullFields": "false"})
        return F.struct(F.lit(number).alias("set"), values.alias("cell"))

    return F.explode(F.array(*[cell(number, columns) for number, columns in enumerate(COMPARED_BY)]))


def estimate_prices(fact: DataFrame, folds: int = FOLDS, enough: int = ENOUGH) -> DataFrame:
    """Per listing, as on its latest day: price, estimated price, and their ratio.

    A listing teaches its typical price, so a mistyped day does no harm; prices
    of 0 or less teach nothing. Where all other priced listings happen to share
    its fold, their geometric mean without its own price is the estimate. It is
    NULL only if no other listing has a price above 0."""
    latest = (
        fact.select("listing_url", "scrape_date", "category", "price_kes", "condition", "location", brand().alias("brand"),
                    typical_price().alias("typical"))
        .withColumn("_rn", F.row_number().over(Window.partitionBy("listing_url").orderBy(F.col("scrape_date").desc())))
        .where(F.col("_rn") == 1)
        .withColumn("fold", F.pmod(F.xxhash64("listing_url"), F.lit(folds)))
    )
    cells = latest.select("listing_url", "fold", "typical", _cells().alias("c")).select("listing_url", "fold", "typical", "c.*")
    # A listing's price is known to every fold but its own.
    others = F.explode(F.array_remove(F.array(*[F.lit(k).cast("long") for k in range(folds)]), F.col("fold")))
    lessons = cells.where(F.col("typical").isNotNull()).select("cell", others.alias("fold"), "typical")
    learned = coarse_value_stats(lessons, ["cell", "fold"], "typical").select("cell", "fold", "n", "median")
    usable = (F.col("n") >= enough) | (F.col("set") >= len(COMPARED_BY) - 2)
    found = cells.join(learned, ["cell", "fold"]).where(usable).groupBy("listing_url").agg(F.min_by("median", "set").alias("learned"))
    log = F.log("typical")
    everything = latest.agg(F.sum(log).alias("logs"), F.count("typical").alias("priced"))  # one row
    rest = F.exp((F.col("logs") - F.coalesce(log, F.lit(0.0)))
                 / F.nullif(F.col("priced") - F.col("typical").isNotNull().cast("long"), F.lit(0)))
    estimated = latest.join(found, "listing_url", "left").crossJoin(F.broadcast(everything)).withColumn(
        "estimated_price_kes", F.coalesce("learned", rest))
    return estimated.select("listing_url", "category", "price_kes", "estimated_price_kes",
                            (F.col("price_kes") / F.col("estimated_price_kes")).alias("price_ratio"))


def estimate_errors(estimates: DataFrame) -> DataFrame:
    """Per category: priced listings, and the median error of their estimates as
    |ln(price / estimate)|. No listing was learned from for its own estimate."""
    errors = estimates.where(F.col("price_ratio") > 0).select("category", F.abs(F.log("price_ratio")).alias("error"))
    return coarse_value_stats(errors, ["category"], "error").select("category", F.col("n").alias("listings"), F.col("median").alias("median_error"))
