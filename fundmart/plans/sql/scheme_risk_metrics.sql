-- Annualised volatility and maximum drawdown from valid prices.
WITH valid AS (
    SELECT DISTINCT amfi_code, CAST(strptime(nav_date, '%Y-%m-%d') AS DATE) AS date, nav
    FROM nav_history WHERE nav IS NOT NULL AND NOT isnan(nav) AND nav > 0
), p AS (
    SELECT amfi_code, nav / lag(nav) OVER w - 1 AS ret,
        nav / max(nav) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS dd
    FROM valid WINDOW w AS (PARTITION BY amfi_code ORDER BY date)
)
SELECT amfi_code, count(ret) AS n_returns, stddev_samp(ret) * sqrt(252) * 100 AS ann_volatility_pct,
    min(dd) * 100 AS max_drawdown_pct
FROM p GROUP BY amfi_code
