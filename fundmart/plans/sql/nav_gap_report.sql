-- Span, valid days, carried days and longest gap of each scheme's valid prices.
WITH valid AS (
    SELECT DISTINCT amfi_code, CAST(strptime(nav_date, '%Y-%m-%d') AS DATE) AS date, nav
    FROM nav_history WHERE nav IS NOT NULL AND NOT isnan(nav) AND nav > 0
), g AS (
    SELECT amfi_code, date, date - lag(date) OVER (PARTITION BY amfi_code ORDER BY date) - 1 AS gap FROM valid
)
SELECT amfi_code, min(date) AS first_date, max(date) AS last_date, count(*) AS valid_days,
    CAST(max(date) - min(date) + 1 - count(*) AS BIGINT) AS filled_days,
    CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap_days
FROM g GROUP BY amfi_code
