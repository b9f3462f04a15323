-- Trailing returns and expense ratio of every scheme ranked within its sub-category.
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
), ends AS (
    SELECT amfi_code, max(date) AS as_of, arg_max(nav, date) AS nav_end FROM filled GROUP BY amfi_code
)
, trail AS (SELECT e.amfi_code, e.as_of,
    (e.nav_end / p1.nav - 1) * 100 AS return_1yr_pct,
    (pow(e.nav_end / p3.nav, 1.0 / 3) - 1) * 100 AS return_3yr_pct,
    (pow(e.nav_end / p5.nav, 1.0 / 5) - 1) * 100 AS return_5yr_pct
FROM ends e
LEFT JOIN filled p1 ON p1.amfi_code = e.amfi_code AND p1.date = CAST(e.as_of - INTERVAL 1 YEAR AS DATE)
LEFT JOIN filled p3 ON p3.amfi_code = e.amfi_code AND p3.date = CAST(e.as_of - INTERVAL 3 YEAR AS DATE)
LEFT JOIN filled p5 ON p5.amfi_code = e.amfi_code AND p5.date = CAST(e.as_of - INTERVAL 5 YEAR AS DATE)
), peers AS (
    SELECT f.amfi_code, f.scheme_name, f.sub_category, t.return_1yr_pct, t.return_3yr_pct, f.expense_ratio_pct
    FROM fund_master f LEFT JOIN trail t ON f.amfi_code = t.amfi_code
    WHERE f.sub_category IS NOT NULL
)
SELECT amfi_code, scheme_name, sub_category, return_1yr_pct, return_3yr_pct,
    count(*) OVER (PARTITION BY sub_category) AS peers,
    CAST(rank() OVER (PARTITION BY sub_category ORDER BY return_1yr_pct DESC NULLS LAST) AS INTEGER) AS rank_1yr,
    CASE WHEN return_1yr_pct IS NOT NULL THEN CAST(ceil(rank() OVER (PARTITION BY sub_category ORDER BY return_1yr_pct DESC NULLS LAST) * 4.0
        / count(return_1yr_pct) OVER (PARTITION BY sub_category)) AS INTEGER) END AS quartile_1yr,
    expense_ratio_pct,
    CAST(rank() OVER (PARTITION BY sub_category ORDER BY expense_ratio_pct ASC NULLS LAST) AS INTEGER) AS expense_rank
FROM peers
