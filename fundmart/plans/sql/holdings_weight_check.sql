-- Total disclosed weight, rows without weight and a flag for totals above 100, per scheme and date.
WITH h AS (
    SELECT DISTINCT amfi_code, stock_symbol, stock_name, sector, weight_pct, market_value_cr, current_price_inr,
        CAST(strptime(portfolio_date, '%Y-%m-%d') AS DATE) AS portfolio_date
    FROM portfolio_holdings
), a AS (
    SELECT amfi_code, portfolio_date,
        coalesce(CAST(sum(CAST(weight_pct AS DECIMAL(38, 6))) AS DOUBLE), 0.0) AS total_weight_pct,
        count(*) FILTER (WHERE weight_pct IS NULL) AS null_weights
    FROM h GROUP BY ALL
)
SELECT *, total_weight_pct > 100 AS over_100 FROM a
