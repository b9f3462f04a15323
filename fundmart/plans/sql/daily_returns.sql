-- Daily return over each filled series, from its second day.
WITH valid AS (
    SELECT DISTINCT amfi_code, CAST(strptime(nav_date, '%Y-%m-%d') AS DATE) AS d, nav
    FROM nav_history WHERE nav IS NOT NULL AND NOT isnan(nav) AND nav > 0
), span AS (
    SELECT amfi_code, min(d) AS lo, max(d) AS hi FROM valid GROUP BY amfi_code
), days AS (
    SELECT amfi_code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span
), filled AS (
    SELECT days.amfi_code, days.date, valid.nav
    FROM days ASOF JOIN valid ON days.amfi_code = valid.amfi_code AND days.date >= valid.d
), r AS (
    SELECT amfi_code, date, nav / lag(nav) OVER (PARTITION BY amfi_code ORDER BY date) - 1 AS daily_return,
        row_number() OVER (PARTITION BY amfi_code ORDER BY date) AS rn
    FROM filled
)
SELECT amfi_code, date, daily_return FROM r WHERE rn > 1
