-- Row count, column count and column names of every raw dataset.
SELECT 'fund_master' AS dataset, count(*) AS row_count, 15 AS column_count, ['amfi_code', 'fund_house', 'scheme_name', 'category', 'sub_category', 'plan', 'launch_date', 'benchmark', 'expense_ratio_pct', 'exit_load_pct', 'min_sip_amount', 'min_lumpsum_amount', 'fund_manager', 'risk_category', 'sebi_category_code'] AS columns FROM fund_master
UNION ALL
SELECT 'nav_history' AS dataset, count(*) AS row_count, 3 AS column_count, ['amfi_code', 'nav_date', 'nav'] AS columns FROM nav_history
UNION ALL
SELECT 'investor_transactions' AS dataset, count(*) AS row_count, 13 AS column_count, ['investor_id', 'transaction_date', 'amfi_code', 'transaction_type', 'amount_inr', 'state', 'city', 'city_tier', 'age_group', 'gender', 'annual_income_lakh', 'payment_mode', 'kyc_status'] AS columns FROM investor_transactions
UNION ALL
SELECT 'scheme_performance' AS dataset, count(*) AS row_count, 19 AS column_count, ['amfi_code', 'scheme_name', 'fund_house', 'category', 'plan', 'return_1yr_pct', 'return_3yr_pct', 'return_5yr_pct', 'benchmark_3yr_pct', 'alpha', 'beta', 'sharpe_ratio', 'sortino_ratio', 'std_dev_ann_pct', 'max_drawdown_pct', 'aum_crore', 'expense_ratio_pct', 'morningstar_rating', 'risk_grade'] AS columns FROM scheme_performance
UNION ALL
SELECT 'portfolio_holdings' AS dataset, count(*) AS row_count, 8 AS column_count, ['amfi_code', 'stock_symbol', 'stock_name', 'sector', 'weight_pct', 'market_value_cr', 'current_price_inr', 'portfolio_date'] AS columns FROM portfolio_holdings
UNION ALL
SELECT 'nav_fetches' AS dataset, count(*) AS row_count, 6 AS column_count, ['fetch_id', 'scheme_code', 'fetched_at', 'fetch_status', 'attempts', 'payload'] AS columns FROM nav_fetches
UNION ALL
SELECT 'aum_by_fund_house' AS dataset, count(*) AS row_count, 5 AS column_count, ['date', 'fund_house', 'aum_lakh_crore', 'aum_crore', 'num_schemes'] AS columns FROM aum_by_fund_house
UNION ALL
SELECT 'monthly_sip_inflows' AS dataset, count(*) AS row_count, 6 AS column_count, ['month', 'sip_inflow_crore', 'active_sip_accounts_crore', 'new_sip_accounts_lakh', 'sip_aum_lakh_crore', 'yoy_growth_pct'] AS columns FROM monthly_sip_inflows
UNION ALL
SELECT 'category_inflows' AS dataset, count(*) AS row_count, 3 AS column_count, ['month', 'category', 'net_inflow_crore'] AS columns FROM category_inflows
UNION ALL
SELECT 'industry_folio_count' AS dataset, count(*) AS row_count, 6 AS column_count, ['month', 'total_folios_crore', 'equity_folios_crore', 'debt_folios_crore', 'hybrid_folios_crore', 'others_folios_crore'] AS columns FROM industry_folio_count
UNION ALL
SELECT 'benchmark_indices' AS dataset, count(*) AS row_count, 3 AS column_count, ['date', 'index_name', 'close_value'] AS columns FROM benchmark_indices
