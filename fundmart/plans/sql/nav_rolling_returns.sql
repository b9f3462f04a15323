-- Rolling one-year return per scheme and day of the filled series, where the start day lies in the series.
WITH valid AS (
    SELECT DISTINCT amfi_code, CAST(strptime(nav_date, '%Y-%m-%d') AS DATE) AS d, nav
    FROM nav_history
    WHERE nav IS NOT NULL AND NOT isnan(nav) AND nav > 0
), span AS (
    SELECT amfi_code, min(d) AS lo, max(d) AS hi FROM valid GROUP BY amfi_code
), days AS (
    SELECT amfi_code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span
)
, filled AS (SELECT days.amfi_code, days.date, valid.nav
FROM days ASOF JOIN valid ON days.amfi_code = valid.amfi_code AND days.date >= valid.d
)
SELECT e.amfi_code, e.date, s.date AS start_date, (e.nav / s.nav - 1.0) * 100.0 AS return_pct
FROM filled e JOIN filled s ON e.amfi_code = s.amfi_code AND s.date = CAST(e.date - INTERVAL 1 YEAR AS DATE)
