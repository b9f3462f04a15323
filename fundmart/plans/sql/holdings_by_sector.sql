-- Holdings per sector: distinct stocks, rows, exact mean weight and exact total market value.
WITH g AS (
    SELECT sector, count(DISTINCT stock_symbol) AS unique_stocks_count, count(*) AS total_holdings_entries,
        sum(CAST(weight_pct AS DECIMAL(38, 6))) AS ws, count(weight_pct) AS wn,
        sum(CAST(market_value_cr AS DECIMAL(38, 6))) AS mv
    FROM portfolio_holdings GROUP BY sector
)
SELECT sector, unique_stocks_count, total_holdings_entries,
    CASE WHEN wn = 0 THEN NULL ELSE
        CAST(sign(ws) * ((abs(CAST(ws * 1000000 AS HUGEINT)) * 200 + wn * 1000000) // (2 * wn * 1000000)) AS DOUBLE) / 100 END AS avg_weight_pct,
    CAST(round(mv, 2) AS DOUBLE) AS total_market_value_cr
FROM g ORDER BY total_market_value_cr DESC NULLS LAST
