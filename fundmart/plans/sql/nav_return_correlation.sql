-- Correlation of daily returns for the ten lowest scheme codes, names cut to 30 characters.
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
), picked AS (
    SELECT DISTINCT amfi_code FROM filled ORDER BY amfi_code LIMIT 10
), r AS (
    SELECT f.amfi_code, f.date, f.nav / lag(f.nav) OVER (PARTITION BY f.amfi_code ORDER BY f.date) - 1 AS ret
    FROM filled f JOIN picked p ON f.amfi_code = p.amfi_code
), pairs AS (
    SELECT a.amfi_code AS code_a, b.amfi_code AS code_b, count(*) AS n, corr(a.ret, b.ret) AS c
    FROM r a JOIN r b ON a.date = b.date
    WHERE a.ret IS NOT NULL AND b.ret IS NOT NULL
    GROUP BY 1, 2
)
SELECT a.amfi_code AS code_a, b.amfi_code AS code_b, CASE WHEN n < 2 OR isnan(c) THEN NULL ELSE c END AS correlation,
    left(fa.scheme_name, 30) AS name_a, left(fb.scheme_name, 30) AS name_b
FROM picked a CROSS JOIN picked b LEFT JOIN pairs ON code_a = a.amfi_code AND code_b = b.amfi_code
LEFT JOIN fund_master fa ON fa.amfi_code = a.amfi_code LEFT JOIN fund_master fb ON fb.amfi_code = b.amfi_code
