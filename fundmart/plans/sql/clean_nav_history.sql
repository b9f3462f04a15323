-- Calendar-day price series per scheme: every day between a scheme's first and last valid price takes the
-- latest valid price on or before it (as-of join against the distinct valid prices).
WITH valid AS (
    SELECT DISTINCT amfi_code, CAST(strptime(nav_date, '%Y-%m-%d') AS DATE) AS d, nav
    FROM nav_history
    WHERE nav IS NOT NULL AND NOT isnan(nav) AND nav > 0
), span AS (
    SELECT amfi_code, min(d) AS lo, max(d) AS hi FROM valid GROUP BY amfi_code
), days AS (
    SELECT amfi_code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span
)
SELECT days.amfi_code, days.date, valid.nav
FROM days ASOF JOIN valid ON days.amfi_code = valid.amfi_code AND days.date >= valid.d
