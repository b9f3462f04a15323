-- Stocks that entered, left or stayed in a scheme between one disclosure date and the next.
WITH h AS (
    SELECT DISTINCT amfi_code, CAST(portfolio_date AS DATE) AS d, stock_symbol, weight_pct AS w,
        CASE WHEN current_price_inr > 0 THEN market_value_cr * 10000000 / current_price_inr END AS s
    FROM portfolio_holdings
), dates AS (
    SELECT amfi_code, d, lag(d) OVER (PARTITION BY amfi_code ORDER BY d) AS prev FROM (SELECT DISTINCT amfi_code, d FROM h)
), stocks AS (
    SELECT DISTINCT dates.*, h.stock_symbol FROM dates JOIN h ON h.amfi_code = dates.amfi_code AND h.d IN (dates.d, dates.prev)
    WHERE prev IS NOT NULL
), compared AS (
    SELECT k.amfi_code, k.d AS portfolio_date, k.stock_symbol, k.prev AS previous_date,
        CASE WHEN b.d IS NULL THEN 'entered' WHEN a.d IS NULL THEN 'left' ELSE 'held' END AS change,
        CASE WHEN b.d IS NULL THEN 0.0 ELSE b.w END AS weight_before, CASE WHEN a.d IS NULL THEN 0.0 ELSE a.w END AS weight_after,
        CASE WHEN b.d IS NULL THEN 0.0 ELSE b.s END AS shares_before, CASE WHEN a.d IS NULL THEN 0.0 ELSE a.s END AS shares_after
    FROM stocks k
    LEFT JOIN h b ON b.amfi_code = k.amfi_code AND b.stock_symbol = k.stock_symbol AND b.d = k.prev
    LEFT JOIN h a ON a.amfi_code = k.amfi_code AND a.stock_symbol = k.stock_symbol AND a.d = k.d
)
SELECT *, shares_after - shares_before AS shares_change FROM compared
