-- Schemes holding each stock and their combined market value per disclosure date.
WITH h AS (
    SELECT DISTINCT amfi_code, stock_symbol, stock_name, sector, weight_pct, market_value_cr, current_price_inr,
        CAST(strptime(portfolio_date, '%Y-%m-%d') AS DATE) AS portfolio_date
    FROM portfolio_holdings
)
SELECT stock_symbol, portfolio_date, count(DISTINCT amfi_code) AS n_schemes,
    CAST(sum(CAST(market_value_cr AS DECIMAL(38, 6))) AS DOUBLE) AS total_market_value_cr
FROM h GROUP BY ALL
