"""Explicit schemas of the stored tables; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

AD_PAGES = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("page_num", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("capture_mode", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
])

PRICE_OBJ = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("view", T.StringType()),
])

ATTR = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
])

ADVERT_FEED = T.StructType([
    T.StructField("advert_row_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("fetch_date", T.DateType()),
    T.StructField("page_num", T.IntegerType()),
    T.StructField("slot", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("guid", T.StringType()),
    T.StructField("slug", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("price_obj", PRICE_OBJ),
    T.StructField("region_name", T.StringType()),
    T.StructField("region_parent_name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("attrs", T.ArrayType(ATTR)),
    T.StructField("short_description", T.StringType()),
    T.StructField("description", T.StringType()),
])

FEED_SELLERS = T.StructType([
    T.StructField("advert_row_id", T.LongType()),
    T.StructField("seller_guid", T.StringType()),
    T.StructField("seller_name", T.StringType()),
])

DROP_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("category", T.StringType()),
    T.StructField("shard", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("state", T.StringType()),
])

LISTING_FIELDS = (
    "listing_id", "title", "price_kes", "location", "category", "condition",
    "listing_url", "description_snippet", "scraped_at", "scrape_date",
)

# A staging line: every field as text.
STAGING_TEXT = T.StructType([T.StructField(name, T.StringType()) for name in LISTING_FIELDS])

DROP_ROWS = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("line_no", T.IntegerType())]
    + list(STAGING_TEXT.fields)
)

LISTING = T.StructType([
    T.StructField("listing_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("price_kes", T.DoubleType()),
    T.StructField("location", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("condition", T.StringType()),
    T.StructField("listing_url", T.StringType()),
    T.StructField("description_snippet", T.StringType()),
    T.StructField("scraped_at", T.StringType()),
    T.StructField("scrape_date", T.DateType()),
])

RAW_LISTINGS = T.StructType(list(LISTING.fields) + [T.StructField("loaded_at", T.TimestampType())])

TABLES = {
    "ad_pages": AD_PAGES,
    "advert_feed": ADVERT_FEED,
    "feed_sellers": FEED_SELLERS,
    "drop_files": DROP_FILES,
    "drop_rows": DROP_ROWS,
    "raw_listings": RAW_LISTINGS,
}
