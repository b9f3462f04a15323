-- Market value per fund house, sector and disclosure date, with the number of contributing schemes.
WITH h AS (
    SELECT DISTINCT amfi_code, stock_symbol, stock_name, sector, weight_pct, market_value_cr, current_price_inr,
        CAST(strptime(portfolio_date, '%Y-%m-%d') AS DATE) AS portfolio_date
    FROM portfolio_holdings
)
SELECT f.fund_house, h.sector, h.portfolio_date,
    CAST(sum(CAST(h.market_value_cr AS DECIMAL(38, 6))) AS DOUBLE) AS market_value_cr,
    count(DISTINCT h.amfi_code) AS n_schemes
FROM h JOIN fund_master f ON h.amfi_code = f.amfi_code
WHERE h.sector IS NOT NULL
GROUP BY ALL
