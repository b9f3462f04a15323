-- Beta, correlation and tracking error of scheme returns against their benchmark index returns.
WITH valid AS (
    SELECT DISTINCT amfi_code, CAST(strptime(nav_date, '%Y-%m-%d') AS DATE) AS date, nav
    FROM nav_history WHERE nav IS NOT NULL AND NOT isnan(nav) AND nav > 0
), sr AS (
    SELECT amfi_code, lag(date) OVER w AS s, date AS e, nav / lag(nav) OVER w - 1 AS r
    FROM valid WINDOW w AS (PARTITION BY amfi_code ORDER BY date)
), ic AS (
    SELECT index_name, CAST(strptime(date, '%Y-%m-%d') AS DATE) AS date, close_value FROM benchmark_indices
    WHERE close_value IS NOT NULL AND NOT isnan(close_value)
), ir AS (
    SELECT index_name, lag(date) OVER w AS s, date AS e, close_value / lag(close_value) OVER w - 1 AS r
    FROM ic WINDOW w AS (PARTITION BY index_name ORDER BY date)
), pairs AS (
    SELECT f.amfi_code, f.benchmark, sr.r AS sret, ir.r AS iret
    FROM sr JOIN fund_master f ON sr.amfi_code = f.amfi_code
    JOIN ir ON ir.index_name = f.benchmark AND ir.s = sr.s AND ir.e = sr.e
    WHERE sr.s IS NOT NULL
), g AS (
    SELECT amfi_code, benchmark, count(*) AS n_pairs, covar_samp(sret, iret) AS c, var_samp(iret) AS vi,
        var_samp(sret) AS vs, stddev_samp(sret - iret) AS te
    FROM pairs GROUP BY amfi_code, benchmark HAVING count(*) >= 2
)
SELECT amfi_code, benchmark, n_pairs, CASE WHEN vi = 0 THEN NULL ELSE c / vi END AS beta,
    CASE WHEN vi = 0 OR vs = 0 THEN NULL ELSE c / sqrt(vs * vi) END AS correlation,
    te * sqrt(252) * 100 AS tracking_error_pct
FROM g
