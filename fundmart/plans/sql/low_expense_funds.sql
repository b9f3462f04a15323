-- Schemes with an expense ratio below 1.0, cheapest first.
SELECT amfi_code, scheme_name, fund_house, expense_ratio_pct FROM fund_master
WHERE expense_ratio_pct < 1.0 ORDER BY expense_ratio_pct, amfi_code
