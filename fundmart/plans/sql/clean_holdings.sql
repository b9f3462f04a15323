-- Holdings with disclosure dates parsed; repeated rows stay.
SELECT amfi_code, stock_symbol, stock_name, sector, weight_pct, market_value_cr, current_price_inr,
    CAST(strptime(portfolio_date, '%Y-%m-%d') AS DATE) AS portfolio_date
FROM portfolio_holdings
