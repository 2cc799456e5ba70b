"""Reference SQL (DuckDB dialect) for the staged view, fact table, marts,
reports, tags, checks and histories.

Each constant states what its query returns over the stored tables, written
independently of the DataFrame code, and the test suite compares the two.
Table names are those of the stored tables (`raw_listings`, ...).
"""

from __future__ import annotations

from ..functions import rules

# Python's str.strip white space, as an RE2 character class.
_WS = r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _case_contains(subject: str, pairs, default: str) -> str:
    whens = " ".join(f"WHEN strpos({subject}, '{p}') > 0 THEN '{label}'" for p, label in pairs)
    return f"CASE {whens} ELSE {default} END"


CLOSED_MAKE = _case_contains("upper(title)", rules.CLOSED_CAR_MAKES, "'Other'")
REPORT_BRAND = _case_contains("upper(title)", rules.REPORT_PHONE_BRANDS, "'Other'")
FULL_BRAND = _case_contains("lower(title)", [(k.lower(), b) for k, b in rules.FULL_PHONE_BRANDS], "'Other'")


def _title_case(expr: str) -> str:
    # Letter after a non-letter (or at the start) upper, other letters lower.
    return (
        f"array_to_string(list_transform(range(1, length({expr}) + 1), "
        f"lambda i: CASE WHEN regexp_matches(substring({expr}, i, 1), '^\\p{{L}}$') AND "
        f"(i = 1 OR NOT regexp_matches(substring({expr}, i - 1, 1), '^\\p{{L}}$')) "
        f"THEN upper(substring({expr}, i, 1)) ELSE lower(substring({expr}, i, 1)) END), '')"
    )


_FIRST_WORD = f"regexp_extract(title, '[^{_WS[1:-1]}]+')"

OPEN_MAKE = (
    "CASE WHEN title IS NULL OR title = '' THEN 'Unknown' "
    + " ".join(f"WHEN strpos(upper(title), '{m.upper()}') > 0 THEN '{m}'" for m in rules.OPEN_CAR_MAKES)
    + f" ELSE coalesce(nullif({_title_case(_FIRST_WORD)}, ''), 'Unknown') END"
)

STAGED = f"""
cleaned AS (
    SELECT listing_id,
           {_strip('title')} AS title,
           price_kes,
           location,
           lower({_strip('category')}) AS category,
           CASE lower({_strip('condition')}) WHEN 'new' THEN 'New' WHEN 'used' THEN 'Used' ELSE 'N/A' END AS condition,
           listing_url,
           description_snippet,
           scraped_at,
           scrape_date
    FROM raw_listings
    WHERE title IS NOT NULL AND {_strip('title')} <> ''
      AND listing_url IS NOT NULL AND listing_url <> ''
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY listing_url, scrape_date
        ORDER BY scraped_at DESC NULLS LAST, listing_id ASC NULLS LAST, title ASC NULLS LAST,
                 price_kes ASC NULLS LAST, location ASC NULLS LAST, category ASC NULLS LAST,
                 condition ASC NULLS LAST, description_snippet ASC NULLS LAST) AS rn
    FROM cleaned
),
staged AS (
    SELECT listing_id, title, price_kes, location, category, condition, listing_url,
           description_snippet, scraped_at, scrape_date
    FROM ranked WHERE rn = 1
),
fct AS (
    SELECT *,
           CASE
             WHEN price_kes IS NULL THEN 'unknown'
             WHEN category = 'cars' AND price_kes <= 500000 THEN 'budget'
             WHEN category = 'cars' AND price_kes <= 2000000 THEN 'mid'
             WHEN category = 'cars' THEN 'premium'
             WHEN category = 'phones' AND price_kes <= 10000 THEN 'budget'
             WHEN category = 'phones' AND price_kes <= 50000 THEN 'mid'
             WHEN category = 'phones' THEN 'premium'
             WHEN category = 'property' AND price_kes <= 15000 THEN 'budget'
             WHEN category = 'property' AND price_kes <= 50000 THEN 'mid'
             WHEN category = 'property' THEN 'premium'
             WHEN price_kes <= 10000 THEN 'budget'
             WHEN price_kes <= 100000 THEN 'mid'
             ELSE 'premium'
           END AS price_category
    FROM staged
)"""

CARS_BY_MAKE_CTE = f"""
car_rows AS (SELECT {CLOSED_MAKE} AS make, price_kes, scrape_date FROM fct WHERE category = 'cars'),
make_stats AS (
    SELECT make, count(*) AS listing_count, avg(price_kes) AS a, median(price_kes) AS m,
           min(price_kes) AS lo, max(price_kes) AS hi, max(scrape_date) AS latest_scrape_date
    FROM car_rows GROUP BY make
),
cars_by_make AS (
    SELECT make, listing_count, round(a, 2) AS avg_price_kes, round(m, 2) AS median_price_kes,
           round(lo, 2) AS min_price_kes, round(hi, 2) AS max_price_kes, latest_scrape_date,
           CAST(row_number() OVER (ORDER BY listing_count DESC, make ASC) AS BIGINT) AS rank
    FROM make_stats
    QUALIFY rank <= 20
)"""

CATEGORY_VOLUME_CTE = """
category_volume AS (
    SELECT category, scrape_date, count(*) AS listing_count,
           round(avg(price_kes), 2) AS avg_price_kes,
           round(median(price_kes), 2) AS median_price_kes,
           count(*) FILTER (WHERE lower(condition) = 'new') AS new_count,
           count(*) FILTER (WHERE lower(condition) = 'used') AS used_count,
           count(*) FILTER (WHERE condition = 'N/A' OR condition IS NULL) AS unknown_count,
           round(100.0 * count(*) FILTER (WHERE lower(condition) = 'new')
                 / nullif(count(*) FILTER (WHERE lower(condition) IN ('new', 'used')), 0), 2)::DOUBLE AS pct_new
    FROM fct GROUP BY category, scrape_date
)"""

PRICE_BY_LOCATION_CTE = """
price_by_location AS (
    SELECT category, location, count(*) AS listing_count,
           round(avg(price_kes), 2) AS avg_price_kes,
           round(median(price_kes), 2) AS median_price_kes,
           round(min(price_kes), 2) AS min_price_kes,
           round(max(price_kes), 2) AS max_price_kes
    FROM fct
    WHERE price_kes IS NOT NULL AND location IS NOT NULL AND location <> 'Unknown'
    GROUP BY category, location
    HAVING count(*) >= 5
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


STAGE_LISTINGS_SQL = _with(STAGED) + "\nSELECT * FROM staged"
FCT_LISTINGS_SQL = _with(STAGED) + "\nSELECT * FROM fct"
PRICE_TIER_SQL = _with(STAGED) + "\nSELECT listing_url, scrape_date, category, price_kes, price_category FROM fct"
CARS_BY_MAKE_SQL = _with(STAGED, CARS_BY_MAKE_CTE) + "\nSELECT * FROM cars_by_make ORDER BY rank"
CATEGORY_VOLUME_SQL = (
    _with(STAGED, CATEGORY_VOLUME_CTE) + "\nSELECT * FROM category_volume ORDER BY scrape_date DESC, category"
)
PRICE_BY_LOCATION_SQL = (
    _with(STAGED, PRICE_BY_LOCATION_CTE)
    + "\nSELECT * FROM price_by_location ORDER BY category, listing_count DESC, location"
)

CAR_MAKE_CLOSED_SQL = (
    _with(STAGED) + f"\nSELECT listing_url, scrape_date, title, {CLOSED_MAKE} AS make FROM fct WHERE category = 'cars'"
)
CAR_MAKE_OPEN_SQL = (
    _with(STAGED) + f"\nSELECT listing_url, scrape_date, title, {OPEN_MAKE} AS make FROM fct WHERE category = 'cars'"
)
PHONE_BRAND_FULL_SQL = (
    _with(STAGED) + f"\nSELECT listing_url, scrape_date, title, {FULL_BRAND} AS brand FROM fct WHERE category = 'phones'"
)
PHONE_BRAND_REPORT_SQL = (
    _with(STAGED)
    + f"\nSELECT listing_url, scrape_date, title, {REPORT_BRAND} AS brand FROM fct WHERE category = 'phones'"
)

PRICE_BAND_SQL = _with(STAGED) + """
SELECT listing_url, scrape_date, price_kes,
       CASE WHEN price_kes < 200000 THEN 'Under 200K'
            WHEN price_kes < 500000 THEN '200K – 500K'
            WHEN price_kes < 1000000 THEN '500K – 1M'
            WHEN price_kes < 2000000 THEN '1M – 2M'
            WHEN price_kes < 5000000 THEN '2M – 5M'
            ELSE 'Over 5M' END AS price_range,
       CAST(CASE WHEN price_kes < 200000 THEN 1
            WHEN price_kes < 500000 THEN 2
            WHEN price_kes < 1000000 THEN 3
            WHEN price_kes < 2000000 THEN 4
            WHEN price_kes < 5000000 THEN 5
            ELSE 6 END AS INTEGER) AS sort_order
FROM fct WHERE category = 'cars' AND price_kes IS NOT NULL"""

MAKE_TAGGER_DISAGREEMENT_SQL = _with(STAGED) + f"""
SELECT open_make, closed_make, count(*) AS listing_count, open_make = closed_make AS agree
FROM (SELECT {OPEN_MAKE} AS open_make, {CLOSED_MAKE} AS closed_make FROM fct WHERE category = 'cars')
GROUP BY open_make, closed_make"""

BRAND_TAGGER_DISAGREEMENT_SQL = _with(STAGED) + f"""
SELECT full_brand, report_brand, count(*) AS listing_count, full_brand = report_brand AS agree
FROM (SELECT {FULL_BRAND} AS full_brand, {REPORT_BRAND} AS report_brand FROM fct WHERE category = 'phones')
GROUP BY full_brand, report_brand"""

MAKE_DAILY_VOLUME_SQL = _with(STAGED) + f"""
SELECT scrape_date, {CLOSED_MAKE} AS make, count(*) AS listing_count
FROM fct WHERE category = 'cars' GROUP BY ALL"""

CAR_MAKE_CITY_PRICES_SQL = _with(STAGED) + f"""
SELECT {CLOSED_MAKE} AS make, location, count(*) AS listing_count, round(median(price_kes), 2) AS median_price_kes
FROM fct
WHERE category = 'cars' AND price_kes IS NOT NULL AND location IS NOT NULL AND location <> 'Unknown'
GROUP BY ALL HAVING count(*) >= 5"""

CATEGORY_SUMMARY_SQL = _with(STAGED) + """
SELECT category, count(*) AS listing_count, round(avg(price_kes), 0) AS avg_price_kes,
       round(median(price_kes), 0) AS median_price_kes, CAST(max(scrape_date) AS VARCHAR) AS latest_scrape
FROM fct GROUP BY category ORDER BY listing_count DESC, category"""

DAILY_VOLUME_SQL = _with(STAGED, CATEGORY_VOLUME_CTE) + """
SELECT CAST(scrape_date AS VARCHAR) AS scrape_date, category, listing_count
FROM category_volume ORDER BY category_volume.scrape_date DESC, category LIMIT 30"""

TOTAL_STATS_SQL = _with(STAGED) + """
SELECT count(*) AS total_listings, count(DISTINCT category) AS categories, count(DISTINCT location) AS cities,
       CAST(max(scrape_date) AS VARCHAR) AS latest_scrape_date, CAST(min(scrape_date) AS VARCHAR) AS first_scrape_date
FROM fct"""

PRICE_TIERS_SQL = _with(STAGED) + """
SELECT category, price_category, count(*) AS count FROM fct WHERE price_category <> 'unknown'
GROUP BY ALL ORDER BY category, count DESC, price_category"""

CARS_OVERVIEW_SQL = _with(STAGED) + """
SELECT count(*) AS total_listings, round(avg(price_kes), 0) AS avg_price_kes,
       round(median(price_kes), 0) AS median_price_kes, min(price_kes) AS min_price_kes, max(price_kes) AS max_price_kes
FROM fct WHERE category = 'cars' AND price_kes IS NOT NULL"""

CARS_PRICE_BUCKETS_SQL = (
    "WITH bands AS (" + PRICE_BAND_SQL + ")\n"
    "SELECT price_range, count(*) AS listing_count, sort_order FROM bands GROUP BY ALL ORDER BY sort_order"
)

TOP_MAKES_SQL = _with(STAGED, CARS_BY_MAKE_CTE) + """
SELECT make, listing_count, round(avg_price_kes, 0) AS avg_price_kes, round(median_price_kes, 0) AS median_price_kes, rank
FROM cars_by_make WHERE rank <= 20 ORDER BY rank"""

CARS_BY_CITY_SQL = _with(STAGED, PRICE_BY_LOCATION_CTE) + """
SELECT location, listing_count, round(median_price_kes, 0) AS median_price_kes, round(avg_price_kes, 0) AS avg_price_kes
FROM price_by_location WHERE category = 'cars' ORDER BY listing_count DESC, location LIMIT 10"""

CARS_PRICE_TIERS_SQL = _with(STAGED) + """
SELECT price_category, count(*) AS listing_count FROM fct WHERE category = 'cars'
GROUP BY ALL ORDER BY listing_count DESC, price_category"""

PHONES_OVERVIEW_SQL = _with(STAGED) + """
SELECT count(*) AS total_listings, round(avg(price_kes), 0) AS avg_price_kes, round(median(price_kes), 0) AS median_price_kes,
       count(*) FILTER (WHERE upper(condition) = 'NEW') AS new_count,
       count(*) FILTER (WHERE upper(condition) = 'USED') AS used_count
FROM fct WHERE category = 'phones'"""

BRAND_PRICES_SQL = _with(STAGED) + f"""
SELECT brand, count(*) AS listing_count, round(min(price_kes), 0) AS min_price_kes,
       round(median(price_kes), 0) AS median_price_kes, round(max(price_kes), 0) AS max_price_kes
FROM (SELECT {REPORT_BRAND} AS brand, price_kes FROM fct WHERE category = 'phones' AND price_kes IS NOT NULL)
GROUP BY brand ORDER BY listing_count DESC, brand"""

CONDITION_BREAKDOWN_SQL = _with(STAGED) + """
SELECT condition, count(*) AS listing_count,
       round(100.0 * count(*) / sum(count(*)) OVER (), 1)::DOUBLE AS pct
FROM fct WHERE category = 'phones' AND condition IS NOT NULL AND condition <> 'N/A'
GROUP BY condition ORDER BY listing_count DESC, condition"""

PHONES_BY_CITY_SQL = _with(STAGED, PRICE_BY_LOCATION_CTE) + """
SELECT location, listing_count, round(median_price_kes, 0) AS median_price_kes
FROM price_by_location WHERE category = 'phones' ORDER BY listing_count DESC, location LIMIT 10"""

PHONES_TIERS_SQL = _with(STAGED) + """
SELECT price_category, count(*) AS listing_count, round(avg(price_kes), 0) AS avg_price_kes
FROM fct WHERE category = 'phones' GROUP BY ALL ORDER BY listing_count DESC, price_category"""

_MODELS = _with(STAGED, CARS_BY_MAKE_CTE, CATEGORY_VOLUME_CTE, PRICE_BY_LOCATION_CTE)

CHECK_NOT_NULL_SQL = _MODELS + """
SELECT 'stage_listings' AS model, 'listing_id' AS column_name, count(*) FILTER (WHERE listing_id IS NULL) AS violations FROM staged
UNION ALL SELECT 'stage_listings', 'title', count(*) FILTER (WHERE title IS NULL) FROM staged
UNION ALL SELECT 'stage_listings', 'category', count(*) FILTER (WHERE category IS NULL) FROM staged
UNION ALL SELECT 'stage_listings', 'scrape_date', count(*) FILTER (WHERE scrape_date IS NULL) FROM staged
UNION ALL SELECT 'stage_listings', 'listing_url', count(*) FILTER (WHERE listing_url IS NULL) FROM staged
UNION ALL SELECT 'fct_listings', 'listing_id', count(*) FILTER (WHERE listing_id IS NULL) FROM fct
UNION ALL SELECT 'fct_listings', 'title', count(*) FILTER (WHERE title IS NULL) FROM fct
UNION ALL SELECT 'fct_listings', 'category', count(*) FILTER (WHERE category IS NULL) FROM fct
UNION ALL SELECT 'fct_listings', 'scrape_date', count(*) FILTER (WHERE scrape_date IS NULL) FROM fct
UNION ALL SELECT 'fct_listings', 'price_category', count(*) FILTER (WHERE price_category IS NULL) FROM fct
UNION ALL SELECT 'price_by_location', 'category', count(*) FILTER (WHERE category IS NULL) FROM price_by_location
UNION ALL SELECT 'price_by_location', 'location', count(*) FILTER (WHERE location IS NULL) FROM price_by_location
UNION ALL SELECT 'price_by_location', 'listing_count', count(*) FILTER (WHERE listing_count IS NULL) FROM price_by_location
UNION ALL SELECT 'category_volume', 'category', count(*) FILTER (WHERE category IS NULL) FROM category_volume
UNION ALL SELECT 'category_volume', 'scrape_date', count(*) FILTER (WHERE scrape_date IS NULL) FROM category_volume
UNION ALL SELECT 'category_volume', 'listing_count', count(*) FILTER (WHERE listing_count IS NULL) FROM category_volume
UNION ALL SELECT 'cars_by_make', 'make', count(*) FILTER (WHERE make IS NULL) FROM cars_by_make
UNION ALL SELECT 'cars_by_make', 'listing_count', count(*) FILTER (WHERE listing_count IS NULL) FROM cars_by_make
UNION ALL SELECT 'cars_by_make', 'rank', count(*) FILTER (WHERE rank IS NULL) FROM cars_by_make"""

CHECK_ACCEPTED_VALUES_SQL = _with(STAGED) + """
SELECT 'stage_listings' AS model, 'category' AS column_name,
       count(*) FILTER (WHERE category NOT IN ('cars', 'phones', 'property')) AS violations FROM staged
UNION ALL SELECT 'fct_listings', 'category', count(*) FILTER (WHERE category NOT IN ('cars', 'phones', 'property')) FROM fct
UNION ALL SELECT 'fct_listings', 'price_category',
       count(*) FILTER (WHERE price_category NOT IN ('budget', 'mid', 'premium', 'unknown')) FROM fct"""

CHECK_UNIQUE_SQL = _with(STAGED, CARS_BY_MAKE_CTE) + """
SELECT rank, count(*) AS occurrences FROM cars_by_make WHERE rank IS NOT NULL GROUP BY rank HAVING count(*) > 1"""

QUALITY_REPORT_SQL = (
    "WITH nn AS (" + CHECK_NOT_NULL_SQL + "), av AS (" + CHECK_ACCEPTED_VALUES_SQL + "), un AS ("
    + CHECK_UNIQUE_SQL + ")\n"
    "SELECT model, column_name, 'not_null' AS \"check\", violations, violations = 0 AS passed FROM nn\n"
    "UNION ALL SELECT model, column_name, 'accepted_values', violations, violations = 0 FROM av\n"
    "UNION ALL SELECT 'cars_by_make', 'rank', 'unique', count(*), count(*) = 0 FROM un"
)

LISTING_LIFETIMES_SQL = _with(STAGED) + """
SELECT listing_url, arg_min(category, scrape_date) AS category, min(scrape_date) AS first_seen,
       max(scrape_date) AS last_seen, count(*) AS days_seen,
       arg_min_null(price_kes, scrape_date) AS first_price, arg_max_null(price_kes, scrape_date) AS last_price
FROM fct GROUP BY listing_url"""

PRICE_CHANGES_SQL = _with(STAGED) + """
SELECT * FROM (
    SELECT listing_url, scrape_date,
           lag(scrape_date) OVER w AS prev_scrape_date,
           lag(price_kes) OVER w AS prev_price,
           price_kes,
           price_kes - lag(price_kes) OVER w AS change
    FROM fct WINDOW w AS (PARTITION BY listing_url ORDER BY scrape_date)
) WHERE prev_price IS NOT NULL AND prev_price <> price_kes"""

NEW_LISTINGS_DAILY_SQL = _with(STAGED) + """,
life AS (
    SELECT listing_url, min(scrape_date) AS first_seen, max(scrape_date) AS last_seen,
           arg_min(category, scrape_date) AS first_category, arg_max(category, scrape_date) AS last_category
    FROM fct GROUP BY listing_url
)
SELECT d.category, d.scrape_date, d.listing_count,
       coalesce(n.new_count, 0) AS new_count, coalesce(l.last_count, 0) AS last_count
FROM (SELECT category, scrape_date, count(*) AS listing_count FROM fct GROUP BY ALL) d
LEFT JOIN (SELECT first_category, first_seen, count(*) AS new_count FROM life GROUP BY ALL) n
       ON d.category IS NOT DISTINCT FROM n.first_category AND d.scrape_date = n.first_seen
LEFT JOIN (SELECT last_category, last_seen, count(*) AS last_count FROM life GROUP BY ALL) l
       ON d.category IS NOT DISTINCT FROM l.last_category AND d.scrape_date = l.last_seen"""

SNAPSHOT_DIFF_LATEST_SQL = _with(STAGED) + """,
days AS (SELECT max(scrape_date) AS day_b, max(scrape_date) - INTERVAL 1 DAY AS day_a FROM fct),
a AS (SELECT f.* FROM fct f, days WHERE f.scrape_date = days.day_a),
b AS (SELECT f.* FROM fct f, days WHERE f.scrape_date = days.day_b)
SELECT coalesce(b.listing_url, a.listing_url) AS listing_url,
       coalesce(b.category, a.category) AS category,
       CASE WHEN a.listing_url IS NULL THEN 'added' WHEN b.listing_url IS NULL THEN 'removed' ELSE 'kept' END AS status,
       a.price_kes AS price_a, b.price_kes AS price_b
FROM a FULL OUTER JOIN b ON a.listing_url = b.listing_url"""

STALE_RELOAD_DUPLICATES_SQL = """
SELECT scrape_date, category, count(*) AS repeated_rows, sum(copies - 1)::BIGINT AS extra_copies
FROM (SELECT *, count(*) AS copies FROM raw_listings GROUP BY ALL HAVING count(*) > 1)
GROUP BY scrape_date, category"""

APPROX_DISTINCT_EXACT_SQL = _with(STAGED) + """
SELECT category, scrape_date, count(*) AS exact_rows, count(DISTINCT listing_id) AS approx_ids
FROM fct GROUP BY ALL"""

APPROX_MEDIAN_EXACT_COUNTS_SQL = _with(STAGED) + f"""
SELECT {CLOSED_MAKE} AS make, count(*) AS listing_count
FROM fct WHERE category = 'cars' AND price_kes IS NOT NULL GROUP BY ALL"""

MAKE_PRICE_TREND_SQL = _with(STAGED) + f"""
SELECT scrape_date, {CLOSED_MAKE} AS make, count(*) AS listing_count, round(median(price_kes), 2) AS median_price_kes
FROM fct WHERE category = 'cars' AND price_kes IS NOT NULL GROUP BY ALL"""

PRICE_DROP_LISTINGS_SQL = (
    "WITH changes AS (" + PRICE_CHANGES_SQL + ")\n"
    "SELECT listing_url, scrape_date, prev_scrape_date, prev_price, price_kes,\n"
    "       round((prev_price - price_kes) / prev_price, 4) AS drop_share\n"
    "FROM changes WHERE prev_price > 0 AND (prev_price - price_kes) / prev_price >= 0.10"
)
