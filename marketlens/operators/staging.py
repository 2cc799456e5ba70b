"""Staged listings and the fact table.

`stage_listings` cleans raw daily snapshots and keeps one row per
(listing_url, scrape_date); `fct_listings` adds the price tier. A listing live
on five days gives five fact rows: reports count listing-days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import clean_category, price_tier, standard_condition, strip
from ..functions.text import is_blank
from ..schemas import LISTING_FIELDS

FACT_FIELDS = LISTING_FIELDS + ("price_category",)


def survivor_order() -> list[Column]:
    """Which of several cleaned rows for one (URL, day) counts: the first in this order."""
    return [F.col("scraped_at").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in (
        "listing_id", "title", "price_kes", "location", "category", "condition", "description_snippet")]]


def clean_rows(raw: DataFrame, *extra: str) -> DataFrame:
    """The usable raw rows with clean values, repeats included, and `extra` columns."""
    return raw.where(~is_blank("title")).where(
        F.col("listing_url").isNotNull() & (F.col("listing_url") != "")
    ).select(
        "listing_id",
        strip("title").alias("title"),
        "price_kes",
        "location",
        clean_category("category").alias("category"),
        standard_condition("condition").alias("condition"),
        "listing_url",
        "description_snippet",
        "scraped_at",
        "scrape_date",
        *extra,
    )


def stage_listings(raw: DataFrame) -> DataFrame:
    """Clean and deduplicate raw snapshots to one listing per URL and day.

    Titles are stripped and must not be blank; rows without a URL are dropped;
    category is stripped and lower-cased; condition becomes New, Used or N/A.
    Of several rows for one (URL, day) the latest `scraped_at` wins, then the
    smallest listing_id, then the smallest remaining columns, so the survivor
    never depends on the order rows arrive in.
    """
    # row_number() == 1 lets Spark keep only the best row per key on each map
    # task before the shuffle (WindowGroupLimit), so repeats cost little.
    w = Window.partitionBy("listing_url", "scrape_date").orderBy(*survivor_order())
    return (
        clean_rows(raw).withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(*LISTING_FIELDS)
    )


def fct_listings(staged: DataFrame) -> DataFrame:
    """Every staged row with its price tier; no filtering."""
    return staged.select(*LISTING_FIELDS, price_tier("price_kes", "category").alias("price_category"))


def price_tier_rows(staged: DataFrame) -> DataFrame:
    """The price tier of each staged row, with its key."""
    return staged.select(
        "listing_url", "scrape_date", "category", "price_kes",
        price_tier("price_kes", "category").alias("price_category"),
    )
