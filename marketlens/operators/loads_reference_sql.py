"""Reference SQL (DuckDB dialect) for typing, rejecting and loading staging
lines, written independently of the DataFrame code. Jobs with a run date use
the latest run date in `drop_files`; `load_counts` uses the latest scrape
date in `raw_listings`."""

from __future__ import annotations

from .reference_sql import _strip

_NUMBER = "'[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'"


def plain_number_sql(v: str) -> str:
    s = _strip(v)
    return f"(CASE WHEN regexp_full_match({s}, {_NUMBER}) THEN TRY_CAST({s} AS DOUBLE) END)"


def iso_date_sql(v: str) -> str:
    return f"(CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({v} AS DATE) END)"


_TITLE_OK = "(r.title IS NOT NULL AND r.title <> '')"
_REASON = (
    f"CASE WHEN NOT {_TITLE_OK} THEN 'empty_title' "
    f"WHEN {iso_date_sql('r.scrape_date')} IS NULL THEN 'bad_date' "
    f"WHEN {iso_date_sql('r.scrape_date')} <> f.run_date THEN 'other_date' END"
)

TYPE_RAW_SQL = f"""
SELECT file_id, line_no, listing_id, title, {plain_number_sql('price_kes')} AS price_kes, location, category,
       condition, listing_url, description_snippet, scraped_at, {iso_date_sql('scrape_date')} AS scrape_date,
       ({iso_date_sql('scrape_date')} IS NOT NULL AND category IS NOT NULL) AS valid
FROM drop_rows WHERE title IS NOT NULL AND title <> ''"""

LOAD_REJECTS_SQL = f"""
SELECT * FROM (
    SELECT r.file_id, r.line_no, f.run_date, {_REASON} AS reason
    FROM drop_rows r JOIN drop_files f ON r.file_id = f.file_id
    WHERE f.state = 'written'
) WHERE reason IS NOT NULL"""

_LATEST_RUN = "(SELECT max(run_date) FROM drop_files)"

READ_STAGING_CSV_SQL = f"""
WITH chosen AS (
    SELECT * FROM drop_files WHERE run_date = {_LATEST_RUN}
    QUALIFY row_number() OVER (PARTITION BY category, shard ORDER BY attempt DESC, file_id DESC) = 1
)
SELECT r.file_id, r.line_no, c.category AS file_category, c.shard, r.listing_id, r.title, r.price_kes,
       r.location, r.category, r.condition, r.listing_url, r.description_snippet, r.scraped_at, r.scrape_date
FROM drop_rows r JOIN chosen c ON r.file_id = c.file_id
WHERE c.state = 'written'"""

# Per (run_date, category, shard): the highest attempt whose file exists.
_DECIDING = """
deciding AS (
    SELECT * FROM drop_files WHERE state <> 'missing'
    QUALIFY row_number() OVER (PARTITION BY run_date, category, shard ORDER BY attempt DESC, file_id DESC) = 1
)"""

# The daily load leaves a slice alone when its latest file is missing.
_LATEST = _DECIDING.replace(" WHERE state <> 'missing'", "")

_STORED = f"""
stored AS (
    SELECT r.file_id, r.line_no, f.shard, r.listing_id, r.title, {plain_number_sql('r.price_kes')} AS price_kes,
           r.location, f.category, r.condition, r.listing_url, r.description_snippet, r.scraped_at,
           {iso_date_sql('r.scrape_date')} AS scrape_date, f.run_date
    FROM drop_rows r JOIN deciding f ON r.file_id = f.file_id
    WHERE f.state = 'written' AND ({_REASON}) IS NULL
)"""

REPLAY_STAGING_LOADS_SQL = f"""
WITH {_DECIDING}, {_STORED}
SELECT file_id, line_no, listing_id, title, price_kes, location, category, condition, listing_url,
       description_snippet, scraped_at, scrape_date
FROM stored"""

REPLACE_PARTITION_SQL = f"""
WITH {_DECIDING}, {_STORED}
SELECT file_id, line_no, shard, listing_id, title, price_kes, location, category, condition, listing_url,
       description_snippet, scraped_at, scrape_date
FROM stored WHERE run_date = {_LATEST_RUN}"""

DAILY_LOAD_RAW_SQL = f"""
WITH {_LATEST}, {_STORED},
counts AS (SELECT category, count(*) AS n FROM stored WHERE run_date = {_LATEST_RUN} GROUP BY category)
SELECT k.category, coalesce(counts.n, 0)::BIGINT AS rows_loaded
FROM (VALUES ('cars'), ('phones'), ('property')) k(category) LEFT JOIN counts ON k.category = counts.category"""

LOAD_COUNTS_SQL = """
WITH c AS (
    SELECT category, count(*) AS n FROM raw_listings
    WHERE scrape_date = (SELECT max(scrape_date) FROM raw_listings) GROUP BY category
)
SELECT coalesce(c.category, k.category) AS category, coalesce(c.n, 0)::BIGINT AS rows
FROM c FULL OUTER JOIN (VALUES ('cars'), ('phones'), ('property')) k(category) ON c.category = k.category
UNION ALL
SELECT 'total', coalesce(sum(n), 0)::BIGINT FROM c"""
