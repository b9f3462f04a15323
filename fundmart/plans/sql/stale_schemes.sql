-- Fund-master schemes whose last valid price is over five days before the latest one, or missing.
WITH valid AS (
    SELECT DISTINCT amfi_code, CAST(strptime(nav_date, '%Y-%m-%d') AS DATE) AS date, nav
    FROM nav_history WHERE nav IS NOT NULL AND NOT isnan(nav) AND nav > 0
), last AS (SELECT amfi_code, max(date) AS last_nav_date FROM valid GROUP BY amfi_code),
latest AS (SELECT max(date) AS d FROM valid)
SELECT f.amfi_code, f.scheme_name, l.last_nav_date, CAST(latest.d - l.last_nav_date AS INTEGER) AS days_stale
FROM fund_master f LEFT JOIN last l ON f.amfi_code = l.amfi_code, latest
WHERE l.last_nav_date IS NULL OR l.last_nav_date < latest.d - 5
