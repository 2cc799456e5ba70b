"""Reference SQL (DuckDB dialect) for price checks, the price index, the market
cube, time on market, dealers, rents by area, price levels and advert versions."""

from __future__ import annotations

from .feed_reference_sql import _LISTINGS, _strip
from .market_cube import DIMENSIONS
from .reference_sql import CLOSED_MAKE, REPORT_BRAND, STAGED

_JUDGED = f"""
{STAGED},
typical AS (
    SELECT listing_url, quantile_disc(price_kes, 0.5) AS typical_price FROM fct WHERE price_kes > 0 GROUP BY listing_url
),
judged AS (
    SELECT listing_url, scrape_date, category, price_kes, typical_price,
           CASE WHEN price_kes < 0 THEN 'negative'
                WHEN price_kes >= 10 * typical_price THEN 'too_high'
                WHEN price_kes > 0 AND price_kes * 10 <= typical_price THEN 'too_low' END AS reason
    FROM fct LEFT JOIN typical USING (listing_url)
)"""

SUSPECT_PRICES_SQL = f"WITH {_JUDGED}\nSELECT * FROM judged WHERE reason IS NOT NULL"

PRICE_INDEX_SQL = f"""WITH {_JUDGED},
matched AS (
    SELECT category, scrape_date,
           price_kes / lag(price_kes) OVER (PARTITION BY listing_url, category ORDER BY scrape_date) AS ratio
    FROM judged WHERE price_kes > 0 AND reason IS NULL
),
daily AS (
    SELECT category, scrape_date, count(ratio) AS matched_listings, coalesce(avg(ln(ratio)), 0) AS change
    FROM matched GROUP BY ALL
)
SELECT category, scrape_date, matched_listings,
       100 * exp(sum(change) OVER (PARTITION BY category ORDER BY scrape_date)) AS index_value
FROM daily"""

_LEVEL = "concat_ws(',', " + ", ".join(f"CASE WHEN grouping({d}) = 0 THEN '{d}' END" for d in DIMENSIONS) + ")"

MARKET_CUBE_SQL = f"""WITH {STAGED},
rows AS (
    SELECT category, listing_url, price_kes, CAST(date_trunc('month', scrape_date) AS DATE) AS month,
           CASE category WHEN 'cars' THEN {CLOSED_MAKE} WHEN 'phones' THEN {REPORT_BRAND} ELSE 'Other' END AS brand,
           coalesce(nullif(location, ''), 'Unknown') AS location, condition
    FROM fct
)
SELECT category, {_LEVEL} AS grouped_by, month, brand, location, condition, count(*) AS row_count,
       count(DISTINCT listing_url) AS listing_count, round(median(price_kes), 2) AS median_price_kes
FROM rows GROUP BY category, CUBE (month, brand, location, condition)"""

TIME_ON_MARKET_SQL = f"""WITH {STAGED},
lives AS (
    SELECT arg_min(category, scrape_date) AS category, max(scrape_date) - min(scrape_date) AS age_days,
           max(scrape_date) < (SELECT max(scrape_date) FROM fct) AS gone
    FROM fct GROUP BY listing_url
),
ages AS (SELECT category, age_days, count(*) AS n, count(*) FILTER (WHERE gone) AS left_count FROM lives GROUP BY ALL),
risks AS (
    SELECT category, age_days, left_count,
           CAST(sum(n) OVER (PARTITION BY category ORDER BY age_days DESC) AS BIGINT) AS at_risk
    FROM ages QUALIFY left_count > 0
)
SELECT category, CAST(age_days AS INTEGER) AS age_days, at_risk, left_count,
       product(1 - left_count / at_risk) OVER (PARTITION BY category ORDER BY age_days) AS survival
FROM risks"""

DEALER_SHARE_BY_CATEGORY_SQL = f"""WITH {_LISTINGS},
posted AS (
    SELECT f.scrape_date, f.category, f.listing_id, nullif(s.seller_guid, '') AS seller
    FROM firsts f LEFT JOIN feed_sellers s USING (advert_row_id)
),
dealers AS (
    SELECT seller FROM posted WHERE seller IS NOT NULL GROUP BY seller HAVING count(DISTINCT (category, listing_id)) >= 10
)
SELECT scrape_date, category, count(*) AS listing_count, count(dealers.seller) AS dealer_count,
       count(dealers.seller) / count(*) AS dealer_share
FROM posted LEFT JOIN dealers USING (seller) GROUP BY ALL"""

RENT_PREMIUM_BY_AREA_SQL = f"""WITH {_LISTINGS},
homes AS (
    SELECT f.location AS town, f.price_kes, lower({_strip("split_part(a.region_name, ',', 1)")}) AS area
    FROM firsts f JOIN advert_feed a USING (advert_row_id) WHERE f.category = 'property' AND f.price_kes IS NOT NULL
),
towns AS (SELECT town, median(price_kes) AS town_median_price_kes FROM homes GROUP BY town)
SELECT town, area, count(*) AS listing_count, median(price_kes) AS median_price_kes, town_median_price_kes,
       CASE WHEN town_median_price_kes <> 0 THEN 100 * (median(price_kes) / town_median_price_kes - 1) END AS premium_pct
FROM homes JOIN towns USING (town) WHERE area <> '' AND area <> lower(town)
GROUP BY town, area, town_median_price_kes HAVING count(*) >= 5"""

_BRAND = f"CASE category WHEN 'cars' THEN {CLOSED_MAKE} WHEN 'phones' THEN {REPORT_BRAND} ELSE 'Other' END AS brand"

TOWN_PRICE_LEVELS_SQL = f"""WITH {STAGED},
offers AS (
    SELECT *, {_BRAND} FROM fct WHERE price_kes > 0 AND location NOT IN ('', 'Unknown')
    QUALIFY row_number() OVER (PARTITION BY listing_url ORDER BY scrape_date DESC) = 1
),
goods AS (
    SELECT category, brand, condition, median(price_kes) AS usual FROM offers GROUP BY ALL HAVING count(DISTINCT location) > 1
),
places AS (SELECT category, brand, condition, location, count(*) AS n, median(price_kes) AS here FROM offers GROUP BY ALL)
SELECT category, location, CAST(sum(n) AS BIGINT) AS listing_count, 100 * exp(sum(n * ln(here / usual)) / sum(n)) AS price_level
FROM places JOIN goods USING (category, brand, condition) GROUP BY ALL HAVING sum(n) >= 5"""

SALE_SPEED_BY_PRICE_SQL = f"""WITH {STAGED},
lives AS (
    SELECT arg_min(category, scrape_date) AS category, arg_min(title, scrape_date) AS title, arg_min(condition, scrape_date) AS condition,
           max(scrape_date) - min(scrape_date) AS age, max(scrape_date) < (SELECT max(scrape_date) FROM fct) AS gone,
           quantile_disc(price_kes, 0.5) FILTER (WHERE price_kes > 0) AS price
    FROM fct GROUP BY listing_url HAVING price IS NOT NULL
),
rated AS (
    SELECT category, age, gone, price / median(price) OVER (PARTITION BY category, brand, condition) AS ratio
    FROM (SELECT *, {_BRAND} FROM lives)
),
classed AS (
    SELECT category, age, gone, CASE WHEN ratio <= 0.8 THEN 'low' WHEN ratio >= 1.25 THEN 'high' ELSE 'usual' END AS price_class FROM rated
),
ages AS (SELECT category, price_class, age, count(*) AS n, count(*) FILTER (WHERE gone) AS gone FROM classed GROUP BY ALL),
risks AS (SELECT *, sum(n) OVER (PARTITION BY category, price_class ORDER BY age DESC) AS at_risk FROM ages)
SELECT category, price_class, CAST(sum(n) AS BIGINT) AS listing_count,
       1 - coalesce(product(1 - gone / at_risk) FILTER (WHERE age <= 7), 1) AS gone_7_days,
       1 - coalesce(product(1 - gone / at_risk) FILTER (WHERE age <= 30), 1) AS gone_30_days
FROM risks GROUP BY ALL"""

LISTING_VERSIONS_SQL = f"""WITH {STAGED},
told AS (
    SELECT *, row(listing_id, title, price_kes, location, category, condition, description_snippet) AS said,
           row_number() OVER (PARTITION BY listing_url ORDER BY scrape_date) AS place FROM fct
),
numbered AS (
    SELECT a.*, sum(CASE WHEN b.place IS NOT NULL AND a.said IS NOT DISTINCT FROM b.said THEN 0 ELSE 1 END)
                OVER (PARTITION BY a.listing_url ORDER BY a.place) AS version
    FROM told a LEFT JOIN told b ON a.listing_url = b.listing_url AND a.place = b.place + 1
),
runs AS (
    SELECT listing_url, CAST(version AS BIGINT) AS version, min(scrape_date) AS valid_from, max(scrape_date) AS last_seen,
           count(*) AS days_seen, listing_id, title, price_kes, location, category, condition, description_snippet
    FROM numbered GROUP BY ALL
)
SELECT listing_url, version, valid_from, lead(valid_from) OVER (PARTITION BY listing_url ORDER BY version) AS valid_to, last_seen,
       days_seen, listing_id, title, price_kes, location, category, condition, description_snippet
FROM runs"""

ONLINE_ADVERTS_DAILY_SQL = f"""WITH {STAGED},
lives AS (
    SELECT listing_url, arg_min(category, scrape_date) AS category, min(scrape_date) AS first, max(scrape_date) AS last FROM fct GROUP BY ALL
),
days AS (
    SELECT CAST(unnest(generate_series(min(scrape_date), max(scrape_date), INTERVAL 1 DAY)) AS DATE) AS day FROM fct
)
SELECT c.category, day, count(l.listing_url) AS online_count, count(f.listing_url) AS seen_count,
       count(f.listing_url) / nullif(count(l.listing_url), 0) AS coverage
FROM days CROSS JOIN (SELECT DISTINCT category FROM lives) c
LEFT JOIN lives l ON l.category = c.category AND day BETWEEN first AND last
LEFT JOIN fct f ON f.listing_url = l.listing_url AND f.scrape_date = day
GROUP BY ALL"""

CURRENT_LISTINGS_SQL = f"""WITH {STAGED}
SELECT listing_url, min(scrape_date) OVER (PARTITION BY listing_url) AS first_seen, scrape_date, listing_id, title, price_kes,
       location, category, condition, description_snippet, scraped_at, price_category
FROM fct QUALIFY row_number() OVER (PARTITION BY listing_url ORDER BY scrape_date DESC) = 1"""
