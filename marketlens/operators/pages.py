"""Captured listing pages to adverts and listings.

Pages are HTML strings tagged with category, page number and capture mode.
Locating the payload script, choosing a capture per page, building listings
and deduplicating them are native Spark expressions; only reference
resolution runs in Python (see `payload`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import (
    canonical_url,
    condition_from_attrs,
    description_snippet,
    listing_key,
    location_source,
    normalize_location,
    resolve_price,
    strip,
    utc_iso_text,
)
from ..functions import rules
from ..functions.rules import CATEGORIES, DEFAULT_ORIGIN
from ..schemas import LISTING_FIELDS
from . import payload
from .feed import first_seen, surrogate_id

MARKER = "adverts_list"
# A whole HTML comment, or a script element whose text is group 1. Matching
# comments as an alternative keeps scripts inside comments out.
SCRIPT_RE = r"(?is)<!--.*?-->|<script\b[^>]*>(.*?)</script>"
DEFAULT_MIN_PAGES = 3


def coverage(captures: DataFrame, n: int = DEFAULT_MIN_PAGES, categories=CATEGORIES) -> DataFrame:
    """Expected pages 1..max(n, 3) per run date and known category, with their
    status, plus one row per captured page of an unknown category.

    `captures` is every capture attempt with its run_date (html may be NULL).
    """
    html = F.col("html")
    stats = captures.groupBy("run_date", "category", "page_num").agg(
        F.count(F.lit(1)).alias("captures"),
        F.max(html.contains(MARKER).cast("int")).alias("_payload"),
        F.max((html.isNotNull() & (html != "")).cast("int")).alias("_html"),
    )
    pages = F.sequence(F.lit(1), F.lit(max(n, DEFAULT_MIN_PAGES)))
    expected = (
        captures.select("run_date").distinct()
        .withColumn("category", F.explode(F.array(*[F.lit(c) for c in categories])))
        .withColumn("page_num", F.explode(pages))
    )
    known = expected.join(stats, ["run_date", "category", "page_num"], "left").select(
        "run_date",
        "category",
        "page_num",
        F.when(F.col("captures").isNull(), F.lit("missing"))
        .when(F.col("_payload") == 1, F.lit("ok"))
        .when(F.col("_html") == 1, F.lit("no_payload"))
        .otherwise(F.lit("no_html"))
        .alias("status"),
        F.coalesce("captures", F.lit(0)).cast("long").alias("captures"),
    )
    unknown = stats.where(~F.col("category").isin(list(categories)) | F.col("category").isNull()).select(
        "run_date", "category", "page_num", F.lit("unknown_category").alias("status"), "captures"
    )
    return known.unionByName(unknown)


def capture_preference(mode="capture_mode", html="html"):
    """1 plain with payload, 2 rendered with payload, 3 plain with HTML,
    4 rendered with HTML; NULL when the capture has no HTML."""
    m, h = F.col(mode), F.col(html)
    has_marker, has_html = h.contains(MARKER), h.isNotNull() & (h != "")
    return (
        F.when((m == "plain") & has_marker, F.lit(1))
        .when((m == "rendered") & has_marker, F.lit(2))
        .when((m == "plain") & has_html, F.lit(3))
        .when((m == "rendered") & has_html, F.lit(4))
    )


def pick_capture(pages: DataFrame) -> DataFrame:
    """One capture per (run_date, category, page_num): best preference, then
    earliest captured_at, then smallest capture_id."""
    ranked = pages.withColumn("preference", capture_preference()).where(F.col("preference").isNotNull())
    w = Window.partitionBy("run_date", "category", "page_num").orderBy(
        "preference", F.col("captured_at").asc_nulls_last(), "capture_id"
    )
    return ranked.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def script_candidates(html="html") -> F.Column:
    """Script texts that could be the payload: start with `[` and mention the
    marker. The whole-JSON check happens when decoding."""
    texts = F.regexp_extract_all(F.col(html), F.lit(SCRIPT_RE), 1)
    return F.filter(texts, lambda t: t.startswith("[") & t.contains(MARKER))


def decode(pages: DataFrame, keep=("capture_id",), with_adverts: bool = True) -> DataFrame:
    """Per capture: the `keep` columns, slot_count (NULL without payload) and
    the resolved adverts."""
    cands = pages.where(F.col("html").isNotNull()).select(*keep, script_candidates().alias("candidates"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cands.schema.fields if f.name != "candidates")
    decoder = payload.make_decoder(rules.SENTINELS, rules.WRAPPER_MARKERS, with_adverts)
    return cands.mapInArrow(decoder, f"{kept}, {payload.DECODED_FIELDS}")


def extract_state(pages: DataFrame) -> DataFrame:
    return decode(pages, with_adverts=False).select(
        "capture_id", F.col("slot_count").isNotNull().alias("has_payload"), "slot_count"
    )


def explode_adverts(pages: DataFrame, keep=("capture_id",)) -> DataFrame:
    """One row per advert object of each capture's payload, in slot order."""
    return decode(pages, keep).select(*keep, F.explode("adverts").alias("a")).select(
        *keep, F.col("a.slot").alias("slot"), F.col("a.advert").alias("advert")
    )


def resolve_refs(pages: DataFrame) -> DataFrame:
    """Each resolved advert field as (capture_id, slot, field, value JSON)."""
    adverts = explode_adverts(pages)
    fields = F.from_json("advert", "map<string,string>")
    return adverts.select("capture_id", "slot", F.explode(fields).alias("field", "value"))


def _text(v, path: str):
    """A field's value when it is a JSON string, else NULL."""
    item = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(item) == "STRING", F.try_variant_get(v, path, "string"))


def adverts_to_listings(adverts: DataFrame, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Listings from resolved adverts joined to their chosen capture.

    `adverts` has capture_id, slot, advert (JSON), run_date, category,
    page_num and captured_at. Non-string or blank titles give no listing.
    """
    v = F.try_parse_json("advert")
    url = canonical_url(_text(v, "$.url"), origin)
    key = listing_key(_text(v, "$.guid"), _text(v, "$.slug"), url)
    title = _text(v, "$.title")
    attrs = F.try_variant_get(v, "$.attrs", "array<struct<value:string>>")
    price_value = F.try_variant_get(v, "$.price_obj.value", "string")
    price_view = _text(v, "$.price_obj.view")
    rows = adverts.select(
        "run_date", "category", "page_num", "slot",
        key.isNotNull().alias("has_key"),
        F.coalesce(key, surrogate_id("run_date", "category", "page_num", "slot")).alias("listing_id"),
        strip(title).alias("title"),
        resolve_price(price_value, price_view).alias("price_kes"),
        normalize_location(location_source(_text(v, "$.region_name"), _text(v, "$.region_parent_name"))).alias(
            "location"
        ),
        condition_from_attrs(attrs).alias("condition"),
        url.alias("listing_url"),
        description_snippet(_text(v, "$.short_description"), _text(v, "$.description")).alias(
            "description_snippet"
        ),
        utc_iso_text("captured_at").alias("scraped_at"),
        F.col("run_date").alias("scrape_date"),
    )
    return rows.where(F.col("title").isNotNull() & (F.col("title") != ""))


def extract_runs(pages: DataFrame, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """First-seen listings of every run in `pages`: choose a capture per page,
    decode it, build listings and keep the first per (run, category, listing_id)
    in (page_num, slot) order. `has_key` is false where the id is made up."""
    chosen = pick_capture(pages)
    adverts = explode_adverts(chosen, keep=("capture_id", "run_date", "category", "page_num", "captured_at"))
    listings = adverts_to_listings(adverts, origin)
    return first_seen(listings, keys=("scrape_date", "category", "listing_id"), order=("page_num", "slot")).select(
        *LISTING_FIELDS, "has_key"
    )


def extract_listings(pages: DataFrame, run_date, origin: str = DEFAULT_ORIGIN, categories=CATEGORIES) -> DataFrame:
    """First-seen listings of one run (see `extract_runs`)."""
    day = pages.where((F.col("run_date") == F.lit(run_date).cast("date")) & F.col("category").isin(list(categories)))
    return extract_runs(day, origin).select(*LISTING_FIELDS)


def seller_activity(pages: DataFrame) -> DataFrame:
    """Distinct adverts per seller guid, run date and category, from the
    seller objects in each page's chosen capture, to spot dealers.

    Counting goes through (seller, advert) pairs with map-side combining, so
    a seller with a large share of all adverts is reduced before the shuffle.
    """
    chosen = pick_capture(pages)
    adverts = explode_adverts(chosen, keep=("capture_id", "run_date", "category"))
    v = F.try_parse_json("advert")
    pairs = adverts.select(
        "run_date", "category",
        _text(v, "$.seller.guid").alias("seller_guid"),
        _text(v, "$.guid").alias("advert_guid"),
    ).where(F.col("seller_guid").isNotNull() & F.col("advert_guid").isNotNull())
    distinct_pairs = pairs.dropDuplicates(["run_date", "category", "seller_guid", "advert_guid"])
    return distinct_pairs.groupBy("run_date", "category", "seller_guid").agg(
        F.count(F.lit(1)).alias("advert_count")
    )
