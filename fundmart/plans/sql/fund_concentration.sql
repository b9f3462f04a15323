-- Stocks held, weight of the ten largest holdings and Herfindahl index per scheme and disclosure date.
WITH h AS (
    SELECT DISTINCT amfi_code, stock_symbol, stock_name, sector, weight_pct, market_value_cr, current_price_inr,
        CAST(strptime(portfolio_date, '%Y-%m-%d') AS DATE) AS portfolio_date
    FROM portfolio_holdings
), s AS (
    SELECT amfi_code, portfolio_date, stock_symbol, sum(weight_pct) AS w
    FROM h WHERE weight_pct IS NOT NULL GROUP BY ALL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY amfi_code, portfolio_date ORDER BY w DESC, stock_symbol) AS rn FROM s
)
SELECT amfi_code, portfolio_date, count(*) AS n_stocks, sum(w) FILTER (WHERE rn <= 10) AS top10_weight_pct,
    sum((w / 100.0) * (w / 100.0)) AS hhi
FROM r GROUP BY ALL
