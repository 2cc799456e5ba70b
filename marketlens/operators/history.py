"""Listing histories over the fact table: lifetimes, price changes, daily
arrivals and departures, snapshot comparison and repeated raw rows.

A listing is a listing_url; the fact table has one row per (URL, day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import round_half_away


def _lifetimes(fact: DataFrame) -> DataFrame:
    # All aggregates here combine on the map side, so one pass and one shuffle.
    return fact.groupBy("listing_url").agg(
        F.min("scrape_date").alias("first_seen"),
        F.max("scrape_date").alias("last_seen"),
        F.count(F.lit(1)).alias("days_seen"),
        F.min_by("category", "scrape_date").alias("first_category"),
        F.max_by("category", "scrape_date").alias("last_category"),
        F.min_by("price_kes", "scrape_date").alias("first_price"),
        F.max_by("price_kes", "scrape_date").alias("last_price"),
    )


def listing_lifetimes(fact: DataFrame) -> DataFrame:
    """Per listing: first and last day, days seen, and the prices on those days."""
    return _lifetimes(fact).select(
        "listing_url",
        F.col("first_category").alias("category"),
        "first_seen",
        "last_seen",
        "days_seen",
        "first_price",
        "last_price",
    )


def price_changes(fact: DataFrame) -> DataFrame:
    """Each change of price between two consecutive sightings of a listing, both priced."""
    seen = fact.select("listing_url", "scrape_date", "price_kes")
    w = Window.partitionBy("listing_url").orderBy("scrape_date")
    return (
        seen.withColumn("prev_scrape_date", F.lag("scrape_date").over(w))
        .withColumn("prev_price", F.lag("price_kes").over(w))
        .where(F.col("prev_price").isNotNull() & (F.col("prev_price") != F.col("price_kes")))
        .select(
            "listing_url",
            "scrape_date",
            "prev_scrape_date",
            "prev_price",
            "price_kes",
            (F.col("price_kes") - F.col("prev_price")).alias("change"),
        )
    )


def new_listings_daily(fact: DataFrame) -> DataFrame:
    """Per (category, day): rows, listings first seen and listings last seen."""
    life = _lifetimes(fact)
    daily = fact.groupBy("category", "scrape_date").agg(F.count(F.lit(1)).alias("listing_count"))
    new = life.groupBy(
        F.col("first_category").alias("n_category"), F.col("first_seen").alias("n_date")
    ).agg(F.count(F.lit(1)).alias("new_count"))
    last = life.groupBy(
        F.col("last_category").alias("l_category"), F.col("last_seen").alias("l_date")
    ).agg(F.count(F.lit(1)).alias("last_count"))
    # Three group-sized tables (categories x days) joined on their keys.
    out = daily.join(
        new, daily["category"].eqNullSafe(new["n_category"]) & (daily["scrape_date"] == new["n_date"]), "left"
    ).join(last, daily["category"].eqNullSafe(last["l_category"]) & (daily["scrape_date"] == last["l_date"]), "left")
    return out.select(
        "category",
        "scrape_date",
        "listing_count",
        F.coalesce("new_count", F.lit(0)).alias("new_count"),
        F.coalesce("last_count", F.lit(0)).alias("last_count"),
    )


def snapshot_diff(fact: DataFrame, day_a, day_b) -> DataFrame:
    """Listings added, removed and kept between two days, with both prices.

    Both days are read in one scan and pivoted by URL with one aggregation,
    so no join is needed.
    """
    a, b = F.lit(day_a).cast("date"), F.lit(day_b).cast("date")
    two = fact.where(F.col("scrape_date").isin(a, b)).select("listing_url", "scrape_date", "category", "price_kes")
    on_a, on_b = F.col("scrape_date") == a, F.col("scrape_date") == b
    per_url = two.groupBy("listing_url").agg(
        F.max(on_a.cast("int")).alias("_a"),
        F.max(on_b.cast("int")).alias("_b"),
        F.max(F.when(on_a, F.col("price_kes"))).alias("price_a"),
        F.max(F.when(on_b, F.col("price_kes"))).alias("price_b"),
        F.max(F.when(on_a, F.col("category"))).alias("_cat_a"),
        F.max(F.when(on_b, F.col("category"))).alias("_cat_b"),
    )
    status = (
        F.when((F.col("_a") == 1) & (F.col("_b") == 1), F.lit("kept"))
        .when(F.col("_b") == 1, F.lit("added"))
        .otherwise(F.lit("removed"))
    )
    category = F.when(F.col("_b") == 1, F.col("_cat_b")).otherwise(F.col("_cat_a"))
    return per_url.select("listing_url", category.alias("category"), status.alias("status"), "price_a", "price_b")


def stale_reload_duplicates(raw: DataFrame) -> DataFrame:
    """Per (day, category as stored): distinct rows that occur more than once
    and the copies beyond the first. NULL equals NULL when comparing rows."""
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1)
    return copies.groupBy("scrape_date", "category").agg(
        F.count(F.lit(1)).alias("repeated_rows"),
        F.sum(F.col("_copies") - 1).cast("long").alias("extra_copies"),
    )


PRICE_DROP_SHARE = 0.10


def price_drop_listings(fact: DataFrame, min_drop_share: float = PRICE_DROP_SHARE) -> DataFrame:
    """Price changes where the asking price fell by at least `min_drop_share`
    of the previous positive price, for deal alerts; drop_share is rounded to
    4 places."""
    changes = price_changes(fact).where(F.col("prev_price") > 0)
    share = (F.col("prev_price") - F.col("price_kes")) / F.col("prev_price")
    return changes.where(share >= F.lit(min_drop_share)).select(
        "listing_url", "scrape_date", "prev_scrape_date", "prev_price", "price_kes",
        round_half_away(share, 4).alias("drop_share"),
    )


def time_on_market(fact: DataFrame) -> DataFrame:
    """Estimated share of listings still online after each number of days, per
    category of their first row (Kaplan-Meier).

    A listing's age runs from its first to its last day. Those seen on the latest
    day of all are still live: they count as present up to their age, but not as
    gone. One row per age at which a listing left."""
    life = _lifetimes(fact).crossJoin(F.broadcast(fact.agg(F.max("scrape_date").alias("_end"))))  # one row
    ages = life.groupBy(
        F.col("first_category").alias("category"), F.date_diff("last_seen", "first_seen").alias("age_days")
    ).agg(F.count(F.lit(1)).alias("_all"), F.count_if(F.col("last_seen") < F.col("_end")).alias("left_count"))
    # One row per category and age from here on.
    older = Window.partitionBy("category").orderBy(F.col("age_days").desc())
    younger = Window.partitionBy("category").orderBy("age_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ages.withColumn("at_risk", F.sum("_all").over(older)).where(F.col("left_count") > 0)
        .withColumn("survival", F.product(1 - F.col("left_count") / F.col("at_risk")).over(younger))
        .select("category", "age_days", "at_risk", "left_count", "survival")
    )
