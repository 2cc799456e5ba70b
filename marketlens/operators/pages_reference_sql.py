"""Reference SQL (DuckDB dialect) for reading captures, page coverage, the
choice of capture and payload location, written independently of the
DataFrame code. Run dates are calendar dates at UTC+3."""

from __future__ import annotations

_RUN_DATE = "CAST((captured_at AT TIME ZONE 'UTC') + INTERVAL 3 HOUR AS DATE)"

READ_PAGES_SQL = f"""
SELECT capture_id, category, page_num, capture_mode, {_RUN_DATE} AS run_date, html
FROM ad_pages WHERE html IS NOT NULL"""

PICK_CAPTURE_SQL = f"""
SELECT run_date, category, page_num, capture_id, capture_mode, preference FROM (
    SELECT *, {_RUN_DATE} AS run_date,
           CASE WHEN capture_mode = 'plain' AND strpos(html, 'adverts_list') > 0 THEN 1
                WHEN capture_mode = 'rendered' AND strpos(html, 'adverts_list') > 0 THEN 2
                WHEN capture_mode = 'plain' AND html <> '' THEN 3
                WHEN capture_mode = 'rendered' AND html <> '' THEN 4 END AS preference
    FROM ad_pages WHERE html IS NOT NULL
) WHERE preference IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_date, category, page_num
                           ORDER BY preference, captured_at, capture_id) = 1"""

PAGE_COVERAGE_SQL = f"""
WITH caps AS (SELECT *, {_RUN_DATE} AS run_date FROM ad_pages),
stats AS (
    SELECT run_date, category, page_num, count(*) AS captures,
           bool_or(coalesce(strpos(html, 'adverts_list') > 0, false)) AS has_payload,
           bool_or(coalesce(html <> '', false)) AS has_html
    FROM caps GROUP BY ALL
),
expected AS (
    SELECT d.run_date, c.category, p.page_num
    FROM (SELECT DISTINCT run_date FROM caps) d,
         (VALUES ('cars'), ('phones'), ('property')) c(category),
         (SELECT unnest(range(1, 4)) AS page_num) p
)
SELECT e.run_date, e.category, e.page_num,
       CASE WHEN s.captures IS NULL THEN 'missing' WHEN s.has_payload THEN 'ok'
            WHEN s.has_html THEN 'no_payload' ELSE 'no_html' END AS status,
       coalesce(s.captures, 0)::BIGINT AS captures
FROM expected e LEFT JOIN stats s
  ON e.run_date = s.run_date AND e.category = s.category AND e.page_num = s.page_num
UNION ALL
SELECT run_date, category, page_num, 'unknown_category', captures
FROM stats WHERE category IS NULL OR category NOT IN ('cars', 'phones', 'property')"""

EXTRACT_STATE_SQL = """
WITH scripts AS (
    SELECT capture_id,
           list_filter(regexp_extract_all(html, '(?is)<!--.*?-->|<script\\b[^>]*>(.*?)</script>', 1),
                       lambda t: starts_with(t, '[') AND strpos(t, 'adverts_list') > 0 AND json_valid(t)) AS c
    FROM ad_pages WHERE html IS NOT NULL
)
SELECT capture_id, len(c) > 0 AS has_payload,
       CASE WHEN len(c) > 0 THEN json_array_length(c[1])::INTEGER END AS slot_count
FROM scripts"""
