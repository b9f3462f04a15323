-- Consecutive valid prices more than ten percent apart.
WITH valid AS (
    SELECT DISTINCT amfi_code, CAST(strptime(nav_date, '%Y-%m-%d') AS DATE) AS date, nav
    FROM nav_history WHERE nav IS NOT NULL AND NOT isnan(nav) AND nav > 0
), p AS (
    SELECT amfi_code, date, lag(date) OVER w AS prev_date, lag(nav) OVER w AS prev_nav, nav
    FROM valid WINDOW w AS (PARTITION BY amfi_code ORDER BY date)
)
SELECT amfi_code, date, prev_date, prev_nav, nav, (nav / prev_nav - 1) * 100 AS change_pct
FROM p WHERE prev_date IS NOT NULL AND abs((nav / prev_nav - 1) * 100) > 10
