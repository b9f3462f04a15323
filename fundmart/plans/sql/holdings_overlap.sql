-- Overlap of every scheme pair sharing stocks on a disclosure date: shared stocks and summed smaller weights.
WITH h AS (
    SELECT DISTINCT amfi_code, stock_symbol, stock_name, sector, weight_pct, market_value_cr, current_price_inr,
        CAST(strptime(portfolio_date, '%Y-%m-%d') AS DATE) AS portfolio_date
    FROM portfolio_holdings
), w AS (
    SELECT portfolio_date, amfi_code, stock_symbol, sum(coalesce(weight_pct, 0.0)) AS w FROM h GROUP BY ALL
)
SELECT a.portfolio_date, a.amfi_code AS code_a, b.amfi_code AS code_b, count(*) AS common_stocks,
    sum(least(a.w, b.w)) AS overlap_pct
FROM w a JOIN w b ON a.portfolio_date = b.portfolio_date AND a.stock_symbol = b.stock_symbol AND a.amfi_code < b.amfi_code
GROUP BY ALL
