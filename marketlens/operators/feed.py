"""Decoded advert feed to listings.

A feed row is one advert object as the listing feed delivered it. Building a
listing is one projection of native expressions; keeping the first sighting
per (day, category, id) is one shuffle, with the best row per key chosen on
each map task first, so a hot id (such as the placeholder guid) is reduced
before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import (
    canonical_url,
    condition_from_attrs,
    description_snippet,
    id_from_url,
    listing_key,
    location_source,
    normalize_location,
    parse_price,
    resolve_price,
    strip,
    utc_iso_text,
)
from ..functions.rules import DEFAULT_ORIGIN
from ..functions.text import is_blank
from ..schemas import LISTING_FIELDS
from ..session import materialize
from .medians import coarse_value_stats


def surrogate_id(*parts: Column | str) -> Column:
    """A deterministic id unique to the given key parts, stable across task
    retries (unlike a random UUID)."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.sha2(F.concat_ws("|", *[c.cast("string") for c in cols]), 256)


def feed_listing_rows(feed: DataFrame, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Every feed row with a usable title as a listing, keeping the row id,
    page position and whether the id came from the advert (`has_key`)."""
    url = canonical_url("url", origin)
    key = listing_key("guid", "slug", url)
    return feed.where(~is_blank("title")).select(
        "advert_row_id",
        "page_num",
        "slot",
        "fetched_at",
        key.isNotNull().alias("has_key"),
        F.coalesce(key, surrogate_id(F.lit("feed"), "advert_row_id")).alias("listing_id"),
        strip("title").alias("title"),
        resolve_price("price_obj.value", "price_obj.view").alias("price_kes"),
        normalize_location(location_source("region_name", "region_parent_name")).alias("location"),
        "category",
        condition_from_attrs("attrs").alias("condition"),
        url.alias("listing_url"),
        description_snippet("short_description", "description").alias("description_snippet"),
        utc_iso_text("fetched_at").alias("scraped_at"),
        F.col("fetch_date").alias("scrape_date"),
    )


def adverts_to_listings(feed: DataFrame, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """The ten-field listing of each feed advert, keyed by advert_row_id."""
    return feed_listing_rows(feed, origin).select("advert_row_id", *LISTING_FIELDS)


def first_seen(rows: DataFrame, keys=("scrape_date", "category", "listing_id"),
               order=("page_num", "slot", "advert_row_id")) -> DataFrame:
    """The first row per key in the given order."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_first_seen(feed: DataFrame, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Per (day, category, listing id): the first sighting in page and slot order."""
    return first_seen(feed_listing_rows(feed, origin)).select(
        "scrape_date", "category", "listing_id", "advert_row_id", "page_num", "slot"
    )


def feed_to_listings(feed: DataFrame, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """First-seen daily listings per category, with the ten listing fields."""
    return first_seen(feed_listing_rows(feed, origin)).select(*LISTING_FIELDS)


def dealer_share_by_category(feed: DataFrame, sellers: DataFrame, min_adverts: int = 10) -> DataFrame:
    """Share of each day's first-seen listings whose seller is a dealer: one with
    at least `min_adverts` different listings over all days and categories.

    A listing without a seller, or with an empty seller guid, is nobody's, but
    counts among the day's listings. Rows are added up per seller before dealers
    are looked up, so a seller with a third of all adverts is a few rows by then."""
    known = sellers.where(F.col("seller_guid") != "").select("advert_row_id", "seller_guid")
    listings = materialize(dedup_first_seen(feed).join(known, "advert_row_id", "left").select(
        "scrape_date", "category", "listing_id", "seller_guid"))
    dealers = (
        listings.where(F.col("seller_guid").isNotNull()).select("seller_guid", "category", "listing_id").distinct()
        .groupBy("seller_guid").agg(F.count("*").alias("adverts")).where(F.col("adverts") >= min_adverts)
    )
    per_seller = listings.groupBy("scrape_date", "category", "seller_guid").agg(F.count("*").alias("n"))
    return per_seller.join(dealers, "seller_guid", "left").groupBy("scrape_date", "category").agg(
        F.sum("n").alias("listing_count"),
        F.coalesce(F.sum(F.when(F.col("adverts").isNotNull(), F.col("n"))), F.lit(0)).alias("dealer_count"),
    ).withColumn("dealer_share", F.col("dealer_count") / F.col("listing_count"))


RENT_MIN_LISTINGS = 5


def rent_premium_by_area(feed: DataFrame, min_listings: int = RENT_MIN_LISTINGS) -> DataFrame:
    """Median property price of each area against its town's, as a premium in
    percent. An area is the part of the advert's region before the first comma,
    whatever its case and padding; listings that only name their town count for
    the town alone. Areas with fewer than `min_listings` priced listings are left out."""
    region = F.lower(strip(F.substring_index("region_name", ",", 1)))
    homes = feed.where(F.col("category") == "property")
    listings = first_seen(feed_listing_rows(homes)).where(F.col("price_kes").isNotNull()).select(
        "advert_row_id", "price_kes", F.col("location").alias("town"))
    placed = listings.join(homes.select("advert_row_id", region.alias("area")), "advert_row_id").withColumn(
        "area", F.when((F.col("area") != "") & (F.col("area") != F.lower("town")), F.col("area")))
    # The town as a whole is one more area, under the name ''.
    spread = placed.select("town", "price_kes", F.explode(F.array_compact(F.array(F.lit(""), "area"))).alias("area"))
    stats = coarse_value_stats(spread, ["town", "area"], "price_kes").select("town", "area", "n", "median")
    town = F.max(F.when(F.col("area") == "", F.col("median"))).over(Window.partitionBy("town"))
    return stats.withColumn("town_median_price_kes", town).where((F.col("area") != "") & (F.col("n") >= min_listings)).select(
        "town", "area", F.col("n").alias("listing_count"), F.col("median").alias("median_price_kes"), "town_median_price_kes",
        (100 * (F.col("median") / F.nullif("town_median_price_kes", F.lit(0.0)) - 1)).alias("premium_pct"))


# Per-field views of the cleaning rules over the feed.

def canonical_url_rows(feed: DataFrame, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    return feed.select("advert_row_id", canonical_url("url", origin).alias("listing_url"))


def id_from_url_rows(feed: DataFrame, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    url = canonical_url("url", origin)
    return feed.select("advert_row_id", url.alias("listing_url"), id_from_url(url).alias("url_id"))


def listing_key_rows(feed: DataFrame, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    url = canonical_url("url", origin)
    return feed.select("advert_row_id", listing_key("guid", "slug", url).alias("listing_id"))


def condition_rows(feed: DataFrame) -> DataFrame:
    return feed.select("advert_row_id", condition_from_attrs("attrs").alias("condition"))


def description_snippet_rows(feed: DataFrame) -> DataFrame:
    return feed.select(
        "advert_row_id", description_snippet("short_description", "description").alias("description_snippet")
    )


def location_rows(feed: DataFrame) -> DataFrame:
    return feed.select(
        "advert_row_id", normalize_location(location_source("region_name", "region_parent_name")).alias("location")
    )


def parse_price_rows(feed: DataFrame) -> DataFrame:
    return feed.where(F.col("price_obj.view").isNotNull()).select(
        "advert_row_id", F.col("price_obj.view").alias("price_view"), parse_price("price_obj.view").alias("price")
    )


def resolve_price_rows(feed: DataFrame) -> DataFrame:
    return feed.select("advert_row_id", resolve_price("price_obj.value", "price_obj.view").alias("price_kes"))
