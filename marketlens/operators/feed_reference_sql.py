"""Reference SQL (DuckDB dialect) for the advert-feed cleaning rules and the
feed-to-listing jobs, written independently of the DataFrame code."""

from __future__ import annotations

from ..functions import rules
from .reference_sql import _WS, _strip, _title_case

ORIGIN = rules.DEFAULT_ORIGIN


def _contains_any(subject: str, words) -> str:
    return " OR ".join(f"strpos({subject}, '{w}') > 0" for w in words)


def parse_price_sql(v: str) -> str:
    s = _strip(v)
    cleaned = s
    for marker in rules.CURRENCY_MARKERS:
        letters = "".join(f"[{c.upper()}{c.lower()}]" for c in marker)
        cleaned = f"regexp_replace({cleaned}, '{letters}\\.?{_WS}*', '', 'g')"
    cleaned = f"regexp_replace({cleaned}, '(?s)[/\\-].*$', '')"
    cleaned = _strip(f"replace({cleaned}, ',', '')")
    number = f"TRY_CAST(nullif(regexp_extract({cleaned}, '[0-9]+(\\.[0-9]+)?', 0), '') AS DOUBLE)"
    return (
        f"(CASE WHEN {v} IS NULL OR {s} = '' THEN NULL "
        f"WHEN {_contains_any('lower(' + s + ')', rules.NO_PRICE_WORDS)} THEN NULL "
        f"WHEN lower({s}) = 'free' THEN 0.0 ELSE {number} END)"
    )


def plain_number_sql(v: str) -> str:
    s = _strip(v)
    return (
        f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({s} AS DOUBLE) END)"
    )


def resolve_price_sql(value: str, view: str) -> str:
    return f"(CASE WHEN {value} IS NULL THEN NULL ELSE coalesce({plain_number_sql(value)}, {parse_price_sql(view)}) END)"


def normalize_location_sql(raw: str) -> str:
    s = _strip(raw)
    exact = " ".join(f"WHEN '{k}' THEN '{t}'" for k, t in rules.LOCATION_RULES)
    contained = " ".join(f"WHEN strpos(lower({s}), '{k}') > 0 THEN '{t}'" for k, t in rules.LOCATION_RULES)
    fallback = _title_case(_strip(f"split_part({s}, ',', 1)"))
    return (
        f"(CASE WHEN {raw} IS NULL OR {s} = '' THEN 'Unknown' "
        f"ELSE coalesce(CASE lower({s}) {exact} END, CASE {contained} END, {fallback}) END)"
    )


def canonical_url_sql(url: str, origin: str = ORIGIN) -> str:
    return (
        f"(CASE WHEN starts_with({url}, '/') THEN '{origin}' || split_part({url}, '?', 1) "
        f"WHEN starts_with({url}, 'http') THEN split_part({url}, '?', 1) ELSE '' END)"
    )


def id_from_url_sql(u: str) -> str:
    seg = f"regexp_extract(rtrim({u}, '/'), '[^/]*$', 0)"
    return (
        f"coalesce(nullif(regexp_extract(lower({u}), '[0-9a-f]{{8,}}(-[0-9a-f]{{4,}})*', 0), ''), "
        f"CASE WHEN length({seg}) > 3 THEN {seg} END)"
    )


LOCATION_SOURCE = "(CASE WHEN region_name IS NOT NULL AND region_name <> '' THEN region_name ELSE region_parent_name END)"
URL = canonical_url_sql("url")
KEY = f"coalesce(nullif(guid, ''), nullif(slug, ''), {id_from_url_sql(URL)})"
CONDITION = (
    "coalesce(CASE lower(list_filter(attrs, lambda a: lower(a.value) IN ('new', 'used'))[1].value) "
    "WHEN 'new' THEN 'New' WHEN 'used' THEN 'Used' END, 'N/A')"
)
SNIPPET = "substring(coalesce(nullif(short_description, ''), nullif(description, ''), ''), 1, 200)"
SCRAPED_AT = "strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') || '+00:00'"

CANONICAL_URL_SQL = f"SELECT advert_row_id, {URL} AS listing_url FROM advert_feed"
ID_FROM_URL_SQL = f"SELECT advert_row_id, {URL} AS listing_url, {id_from_url_sql(URL)} AS url_id FROM advert_feed"
LISTING_KEY_SQL = f"SELECT advert_row_id, {KEY} AS listing_id FROM advert_feed"
CONDITION_FROM_ATTRS_SQL = f"SELECT advert_row_id, {CONDITION} AS condition FROM advert_feed"
DESCRIPTION_SNIPPET_SQL = f"SELECT advert_row_id, {SNIPPET} AS description_snippet FROM advert_feed"
NORMALIZE_LOCATION_SQL = f"SELECT advert_row_id, {normalize_location_sql(LOCATION_SOURCE)} AS location FROM advert_feed"
PARSE_PRICE_SQL = (
    f"SELECT advert_row_id, price_obj.view AS price_view, {parse_price_sql('price_obj.view')} AS price "
    "FROM advert_feed WHERE price_obj.view IS NOT NULL"
)
RESOLVE_PRICE_SQL = (
    f"SELECT advert_row_id, {resolve_price_sql('price_obj.value', 'price_obj.view')} AS price_kes FROM advert_feed"
)

_LISTINGS = f"""
listings AS (
    SELECT advert_row_id, page_num, slot,
           coalesce({KEY}, sha256('feed|' || advert_row_id)) AS listing_id,
           {_strip('title')} AS title,
           {resolve_price_sql('price_obj.value', 'price_obj.view')} AS price_kes,
           {normalize_location_sql(LOCATION_SOURCE)} AS location,
           category,
           {CONDITION} AS condition,
           {URL} AS listing_url,
           {SNIPPET} AS description_snippet,
           {SCRAPED_AT} AS scraped_at,
           fetch_date AS scrape_date
    FROM advert_feed
    WHERE title IS NOT NULL AND {_strip('title')} <> ''
),
firsts AS (
    SELECT * FROM listings
    QUALIFY row_number() OVER (PARTITION BY scrape_date, category, listing_id
                               ORDER BY page_num, slot, advert_row_id) = 1
)"""

_FIELDS = (
    "listing_id, title, price_kes, location, category, condition, listing_url, "
    "description_snippet, scraped_at, scrape_date"
)

ADVERTS_TO_LISTINGS_SQL = f"WITH {_LISTINGS}\nSELECT advert_row_id, {_FIELDS} FROM listings"
DEDUP_FIRST_SEEN_SQL = (
    f"WITH {_LISTINGS}\nSELECT scrape_date, category, listing_id, advert_row_id, page_num, slot FROM firsts"
)
FEED_TO_LISTINGS_SQL = f"WITH {_LISTINGS}\nSELECT {_FIELDS} FROM firsts"
