-- Mean filled daily price per scheme and month, rounded half away from zero to 4 places on exact decimals.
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
), monthly AS (
    SELECT amfi_code, strftime(date, '%Y-%m') AS nav_month,
        CAST(sum(CAST(nav AS DECIMAL(38, 6))) * 1000000 AS HUGEINT) AS units, count(*) AS n
    FROM filled GROUP BY 1, 2
)
SELECT m.amfi_code, f.scheme_name, m.nav_month,
    CAST(sign(m.units) * ((abs(m.units) * 20000 + m.n * 1000000) // (2 * m.n * 1000000)) AS DOUBLE) / 10000 AS avg_nav
FROM monthly m JOIN fund_master f ON m.amfi_code = f.amfi_code
ORDER BY f.scheme_name, m.nav_month, m.amfi_code
