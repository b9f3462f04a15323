-- Filled daily prices of fund-master schemes with a market-period label.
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
)
SELECT f.amfi_code, m.scheme_name, f.date, f.nav,
    CASE WHEN f.date BETWEEN DATE '2023-04-01' AND DATE '2023-12-31' THEN '2023 Bull Run'
         WHEN f.date BETWEEN DATE '2024-05-15' AND DATE '2024-06-15' THEN '2024 Correction' END AS period
FROM filled f JOIN fund_master m ON f.amfi_code = m.amfi_code
