-- Missing values (null, or NaN in a floating column) per column of every raw dataset.
SELECT * FROM (
SELECT 'fund_master' AS dataset, 'amfi_code' AS column_name, count(*) FILTER (WHERE amfi_code IS NULL) AS null_count FROM fund_master
UNION ALL
SELECT 'fund_master' AS dataset, 'fund_house' AS column_name, count(*) FILTER (WHERE fund_house IS NULL) AS null_count FROM fund_master
UNION ALL
SELECT 'fund_master' AS dataset, 'scheme_name' AS column_name, count(*) FILTER (WHERE scheme_name IS NULL) AS null_count FROM fund_master
UNION ALL
SELECT 'fund_master' AS dataset, 'category' AS column_name, count(*) FILTER (WHERE category IS NULL) AS null_count FROM fund_master
UNION ALL
SELECT 'fund_master' AS dataset, 'sub_category' AS column_name, count(*) FILTER (WHERE sub_category IS NULL) AS null_count FROM fund_master
UNION ALL
SELECT 'fund_master' AS dataset, 'plan' AS column_name, count(*) FILTER (WHERE plan IS NULL) AS null_count FROM fund_master
UNION ALL
SELECT 'fund_master' AS dataset, 'launch_date' AS column_name, count(*) FILTER (WHERE launch_date IS NULL) AS null_count FROM fund_master
UNION ALL
SELECT 'fund_master' AS dataset, 'benchmark' AS column_name, count(*) FILTER (WHERE benchmark IS NULL) AS null_count FROM fund_master
UNION ALL
SELECT 'fund_master' AS dataset, 'expense_ratio_pct' AS column_name, count(*) FILTER (WHERE expense_ratio_pct IS NULL OR isnan(expense_ratio_pct)) AS null_count FROM fund_master
UNION ALL
SELECT 'fund_master' AS dataset, 'exit_load_pct' AS column_name, count(*) FILTER (WHERE exit_load_pct IS NULL OR isnan(exit_load_pct)) AS null_count FROM fund_master
UNION ALL
SELECT 'fund_master' AS dataset, 'min_sip_amount' AS column_name, count(*) FILTER (WHERE min_sip_amount IS NULL) AS null_count FROM fund_master
UNION ALL
SELECT 'fund_master' AS dataset, 'min_lumpsum_amount' AS column_name, count(*) FILTER (WHERE min_lumpsum_amount IS NULL) AS null_count FROM fund_master
UNION ALL
SELECT 'fund_master' AS dataset, 'fund_manager' AS column_name, count(*) FILTER (WHERE fund_manager IS NULL) AS null_count FROM fund_master
UNION ALL
SELECT 'fund_master' AS dataset, 'risk_category' AS column_name, count(*) FILTER (WHERE risk_category IS NULL) AS null_count FROM fund_master
UNION ALL
SELECT 'fund_master' AS dataset, 'sebi_category_code' AS column_name, count(*) FILTER (WHERE sebi_category_code IS NULL) AS null_count FROM fund_master
UNION ALL
SELECT 'nav_history' AS dataset, 'amfi_code' AS column_name, count(*) FILTER (WHERE amfi_code IS NULL) AS null_count FROM nav_history
UNION ALL
SELECT 'nav_history' AS dataset, 'nav_date' AS column_name, count(*) FILTER (WHERE nav_date IS NULL) AS null_count FROM nav_history
UNION ALL
SELECT 'nav_history' AS dataset, 'nav' AS column_name, count(*) FILTER (WHERE nav IS NULL OR isnan(nav)) AS null_count FROM nav_history
UNION ALL
SELECT 'investor_transactions' AS dataset, 'investor_id' AS column_name, count(*) FILTER (WHERE investor_id IS NULL) AS null_count FROM investor_transactions
UNION ALL
SELECT 'investor_transactions' AS dataset, 'transaction_date' AS column_name, count(*) FILTER (WHERE transaction_date IS NULL) AS null_count FROM investor_transactions
UNION ALL
SELECT 'investor_transactions' AS dataset, 'amfi_code' AS column_name, count(*) FILTER (WHERE amfi_code IS NULL) AS null_count FROM investor_transactions
UNION ALL
SELECT 'investor_transactions' AS dataset, 'transaction_type' AS column_name, count(*) FILTER (WHERE transaction_type IS NULL) AS null_count FROM investor_transactions
UNION ALL
SELECT 'investor_transactions' AS dataset, 'amount_inr' AS column_name, count(*) FILTER (WHERE amount_inr IS NULL OR isnan(amount_inr)) AS null_count FROM investor_transactions
UNION ALL
SELECT 'investor_transactions' AS dataset, 'state' AS column_name, count(*) FILTER (WHERE state IS NULL) AS null_count FROM investor_transactions
UNION ALL
SELECT 'investor_transactions' AS dataset, 'city' AS column_name, count(*) FILTER (WHERE city IS NULL) AS null_count FROM investor_transactions
UNION ALL
SELECT 'investor_transactions' AS dataset, 'city_tier' AS column_name, count(*) FILTER (WHERE city_tier IS NULL) AS null_count FROM investor_transactions
UNION ALL
SELECT 'investor_transactions' AS dataset, 'age_group' AS column_name, count(*) FILTER (WHERE age_group IS NULL) AS null_count FROM investor_transactions
UNION ALL
SELECT 'investor_transactions' AS dataset, 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL) AS null_count FROM investor_transactions
UNION ALL
SELECT 'investor_transactions' AS dataset, 'annual_income_lakh' AS column_name, count(*) FILTER (WHERE annual_income_lakh IS NULL OR isnan(annual_income_lakh)) AS null_count FROM investor_transactions
UNION ALL
SELECT 'investor_transactions' AS dataset, 'payment_mode' AS column_name, count(*) FILTER (WHERE payment_mode IS NULL) AS null_count FROM investor_transactions
UNION ALL
SELECT 'investor_transactions' AS dataset, 'kyc_status' AS column_name, count(*) FILTER (WHERE kyc_status IS NULL) AS null_count FROM investor_transactions
UNION ALL
SELECT 'scheme_performance' AS dataset, 'amfi_code' AS column_name, count(*) FILTER (WHERE amfi_code IS NULL) AS null_count FROM scheme_performance
UNION ALL
SELECT 'scheme_performance' AS dataset, 'scheme_name' AS column_name, count(*) FILTER (WHERE scheme_name IS NULL) AS null_count FROM scheme_performance
UNION ALL
SELECT 'scheme_performance' AS dataset, 'fund_house' AS column_name, count(*) FILTER (WHERE fund_house IS NULL) AS null_count FROM scheme_performance
UNION ALL
SELECT 'scheme_performance' AS dataset, 'category' AS column_name, count(*) FILTER (WHERE category IS NULL) AS null_count FROM scheme_performance
UNION ALL
SELECT 'scheme_performance' AS dataset, 'plan' AS column_name, count(*) FILTER (WHERE plan IS NULL) AS null_count FROM scheme_performance
UNION ALL
SELECT 'scheme_performance' AS dataset, 'return_1yr_pct' AS column_name, count(*) FILTER (WHERE return_1yr_pct IS NULL) AS null_count FROM scheme_performance
UNION ALL
SELECT 'scheme_performance' AS dataset, 'return_3yr_pct' AS column_name, count(*) FILTER (WHERE return_3yr_pct IS NULL) AS null_count FROM scheme_performance
UNION ALL
SELECT 'scheme_performance' AS dataset, 'return_5yr_pct' AS column_name, count(*) FILTER (WHERE return_5yr_pct IS NULL) AS null_count FROM scheme_performance
UNION ALL
SELECT 'scheme_performance' AS dataset, 'benchmark_3yr_pct' AS column_name, count(*) FILTER (WHERE benchmark_3yr_pct IS NULL) AS null_count FROM scheme_performance
UNION ALL
SELECT 'scheme_performance' AS dataset, 'alpha' AS column_name, count(*) FILTER (WHERE alpha IS NULL OR isnan(alpha)) AS null_count FROM scheme_performance
UNION ALL
SELECT 'scheme_performance' AS dataset, 'beta' AS column_name, count(*) FILTER (WHERE beta IS NULL OR isnan(beta)) AS null_count FROM scheme_performance
UNION ALL
SELECT 'scheme_performance' AS dataset, 'sharpe_ratio' AS column_name, count(*) FILTER (WHERE sharpe_ratio IS NULL OR isnan(sharpe_ratio)) AS null_count FROM scheme_performance
UNION ALL
SELECT 'scheme_performance' AS dataset, 'sortino_ratio' AS column_name, count(*) FILTER (WHERE sortino_ratio IS NULL OR isnan(sortino_ratio)) AS null_count FROM scheme_performance
UNION ALL
SELECT 'scheme_performance' AS dataset, 'std_dev_ann_pct' AS column_name, count(*) FILTER (WHERE std_dev_ann_pct IS NULL OR isnan(std_dev_ann_pct)) AS null_count FROM scheme_performance
UNION ALL
SELECT 'scheme_performance' AS dataset, 'max_drawdown_pct' AS column_name, count(*) FILTER (WHERE max_drawdown_pct IS NULL OR isnan(max_drawdown_pct)) AS null_count FROM scheme_performance
UNION ALL
SELECT 'scheme_performance' AS dataset, 'aum_crore' AS column_name, count(*) FILTER (WHERE aum_crore IS NULL OR isnan(aum_crore)) AS null_count FROM scheme_performance
UNION ALL
SELECT 'scheme_performance' AS dataset, 'expense_ratio_pct' AS column_name, count(*) FILTER (WHERE expense_ratio_pct IS NULL OR isnan(expense_ratio_pct)) AS null_count FROM scheme_performance
UNION ALL
SELECT 'scheme_performance' AS dataset, 'morningstar_rating' AS column_name, count(*) FILTER (WHERE morningstar_rating IS NULL) AS null_count FROM scheme_performance
UNION ALL
SELECT 'scheme_performance' AS dataset, 'risk_grade' AS column_name, count(*) FILTER (WHERE risk_grade IS NULL) AS null_count FROM scheme_performance
UNION ALL
SELECT 'portfolio_holdings' AS dataset, 'amfi_code' AS column_name, count(*) FILTER (WHERE amfi_code IS NULL) AS null_count FROM portfolio_holdings
UNION ALL
SELECT 'portfolio_holdings' AS dataset, 'stock_symbol' AS column_name, count(*) FILTER (WHERE stock_symbol IS NULL) AS null_count FROM portfolio_holdings
UNION ALL
SELECT 'portfolio_holdings' AS dataset, 'stock_name' AS column_name, count(*) FILTER (WHERE stock_name IS NULL) AS null_count FROM portfolio_holdings
UNION ALL
SELECT 'portfolio_holdings' AS dataset, 'sector' AS column_name, count(*) FILTER (WHERE sector IS NULL) AS null_count FROM portfolio_holdings
UNION ALL
SELECT 'portfolio_holdings' AS dataset, 'weight_pct' AS column_name, count(*) FILTER (WHERE weight_pct IS NULL OR isnan(weight_pct)) AS null_count FROM portfolio_holdings
UNION ALL
SELECT 'portfolio_holdings' AS dataset, 'market_value_cr' AS column_name, count(*) FILTER (WHERE market_value_cr IS NULL OR isnan(market_value_cr)) AS null_count FROM portfolio_holdings
UNION ALL
SELECT 'portfolio_holdings' AS dataset, 'current_price_inr' AS column_name, count(*) FILTER (WHERE current_price_inr IS NULL OR isnan(current_price_inr)) AS null_count FROM portfolio_holdings
UNION ALL
SELECT 'portfolio_holdings' AS dataset, 'portfolio_date' AS column_name, count(*) FILTER (WHERE portfolio_date IS NULL) AS null_count FROM portfolio_holdings
UNION ALL
SELECT 'nav_fetches' AS dataset, 'fetch_id' AS column_name, count(*) FILTER (WHERE fetch_id IS NULL) AS null_count FROM nav_fetches
UNION ALL
SELECT 'nav_fetches' AS dataset, 'scheme_code' AS column_name, count(*) FILTER (WHERE scheme_code IS NULL) AS null_count FROM nav_fetches
UNION ALL
SELECT 'nav_fetches' AS dataset, 'fetched_at' AS column_name, count(*) FILTER (WHERE fetched_at IS NULL) AS null_count FROM nav_fetches
UNION ALL
SELECT 'nav_fetches' AS dataset, 'fetch_status' AS column_name, count(*) FILTER (WHERE fetch_status IS NULL) AS null_count FROM nav_fetches
UNION ALL
SELECT 'nav_fetches' AS dataset, 'attempts' AS column_name, count(*) FILTER (WHERE attempts IS NULL) AS null_count FROM nav_fetches
UNION ALL
SELECT 'nav_fetches' AS dataset, 'payload' AS column_name, count(*) FILTER (WHERE payload IS NULL) AS null_count FROM nav_fetches
UNION ALL
SELECT 'aum_by_fund_house' AS dataset, 'date' AS column_name, count(*) FILTER (WHERE date IS NULL) AS null_count FROM aum_by_fund_house
UNION ALL
SELECT 'aum_by_fund_house' AS dataset, 'fund_house' AS column_name, count(*) FILTER (WHERE fund_house IS NULL) AS null_count FROM aum_by_fund_house
UNION ALL
SELECT 'aum_by_fund_house' AS dataset, 'aum_lakh_crore' AS column_name, count(*) FILTER (WHERE aum_lakh_crore IS NULL OR isnan(aum_lakh_crore)) AS null_count FROM aum_by_fund_house
UNION ALL
SELECT 'aum_by_fund_house' AS dataset, 'aum_crore' AS column_name, count(*) FILTER (WHERE aum_crore IS NULL OR isnan(aum_crore)) AS null_count FROM aum_by_fund_house
UNION ALL
SELECT 'aum_by_fund_house' AS dataset, 'num_schemes' AS column_name, count(*) FILTER (WHERE num_schemes IS NULL) AS null_count FROM aum_by_fund_house
UNION ALL
SELECT 'monthly_sip_inflows' AS dataset, 'month' AS column_name, count(*) FILTER (WHERE month IS NULL) AS null_count FROM monthly_sip_inflows
UNION ALL
SELECT 'monthly_sip_inflows' AS dataset, 'sip_inflow_crore' AS column_name, count(*) FILTER (WHERE sip_inflow_crore IS NULL OR isnan(sip_inflow_crore)) AS null_count FROM monthly_sip_inflows
UNION ALL
SELECT 'monthly_sip_inflows' AS dataset, 'active_sip_accounts_crore' AS column_name, count(*) FILTER (WHERE active_sip_accounts_crore IS NULL OR isnan(active_sip_accounts_crore)) AS null_count FROM monthly_sip_inflows
UNION ALL
SELECT 'monthly_sip_inflows' AS dataset, 'new_sip_accounts_lakh' AS column_name, count(*) FILTER (WHERE new_sip_accounts_lakh IS NULL OR isnan(new_sip_accounts_lakh)) AS null_count FROM monthly_sip_inflows
UNION ALL
SELECT 'monthly_sip_inflows' AS dataset, 'sip_aum_lakh_crore' AS column_name, count(*) FILTER (WHERE sip_aum_lakh_crore IS NULL OR isnan(sip_aum_lakh_crore)) AS null_count FROM monthly_sip_inflows
UNION ALL
SELECT 'monthly_sip_inflows' AS dataset, 'yoy_growth_pct' AS column_name, count(*) FILTER (WHERE yoy_growth_pct IS NULL OR isnan(yoy_growth_pct)) AS null_count FROM monthly_sip_inflows
UNION ALL
SELECT 'category_inflows' AS dataset, 'month' AS column_name, count(*) FILTER (WHERE month IS NULL) AS null_count FROM category_inflows
UNION ALL
SELECT 'category_inflows' AS dataset, 'category' AS column_name, count(*) FILTER (WHERE category IS NULL) AS null_count FROM category_inflows
UNION ALL
SELECT 'category_inflows' AS dataset, 'net_inflow_crore' AS column_name, count(*) FILTER (WHERE net_inflow_crore IS NULL OR isnan(net_inflow_crore)) AS null_count FROM category_inflows
UNION ALL
SELECT 'industry_folio_count' AS dataset, 'month' AS column_name, count(*) FILTER (WHERE month IS NULL) AS null_count FROM industry_folio_count
UNION ALL
SELECT 'industry_folio_count' AS dataset, 'total_folios_crore' AS column_name, count(*) FILTER (WHERE total_folios_crore IS NULL OR isnan(total_folios_crore)) AS null_count FROM industry_folio_count
UNION ALL
SELECT 'industry_folio_count' AS dataset, 'equity_folios_crore' AS column_name, count(*) FILTER (WHERE equity_folios_crore IS NULL OR isnan(equity_folios_crore)) AS null_count FROM industry_folio_count
UNION ALL
SELECT 'industry_folio_count' AS dataset, 'debt_folios_crore' AS column_name, count(*) FILTER (WHERE debt_folios_crore IS NULL OR isnan(debt_folios_crore)) AS null_count FROM industry_folio_count
UNION ALL
SELECT 'industry_folio_count' AS dataset, 'hybrid_folios_crore' AS column_name, count(*) FILTER (WHERE hybrid_folios_crore IS NULL OR isnan(hybrid_folios_crore)) AS null_count FROM industry_folio_count
UNION ALL
SELECT 'industry_folio_count' AS dataset, 'others_folios_crore' AS column_name, count(*) FILTER (WHERE others_folios_crore IS NULL OR isnan(others_folios_crore)) AS null_count FROM industry_folio_count
UNION ALL
SELECT 'benchmark_indices' AS dataset, 'date' AS column_name, count(*) FILTER (WHERE date IS NULL) AS null_count FROM benchmark_indices
UNION ALL
SELECT 'benchmark_indices' AS dataset, 'index_name' AS column_name, count(*) FILTER (WHERE index_name IS NULL) AS null_count FROM benchmark_indices
UNION ALL
SELECT 'benchmark_indices' AS dataset, 'close_value' AS column_name, count(*) FILTER (WHERE close_value IS NULL OR isnan(close_value)) AS null_count FROM benchmark_indices
) WHERE null_count > 0
