-- Rows beyond the first copy of each distinct row, per raw dataset.
SELECT 'fund_master' AS dataset, (SELECT count(*) FROM fund_master) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fund_master)) AS duplicate_rows
UNION ALL
SELECT 'nav_history' AS dataset, (SELECT count(*) FROM nav_history) - (SELECT count(*) FROM (SELECT DISTINCT * FROM nav_history)) AS duplicate_rows
UNION ALL
SELECT 'investor_transactions' AS dataset, (SELECT count(*) FROM investor_transactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM investor_transactions)) AS duplicate_rows
UNION ALL
SELECT 'scheme_performance' AS dataset, (SELECT count(*) FROM scheme_performance) - (SELECT count(*) FROM (SELECT DISTINCT * FROM scheme_performance)) AS duplicate_rows
UNION ALL
SELECT 'portfolio_holdings' AS dataset, (SELECT count(*) FROM portfolio_holdings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM portfolio_holdings)) AS duplicate_rows
UNION ALL
SELECT 'nav_fetches' AS dataset, (SELECT count(*) FROM nav_fetches) - (SELECT count(*) FROM (SELECT DISTINCT * FROM nav_fetches)) AS duplicate_rows
UNION ALL
SELECT 'aum_by_fund_house' AS dataset, (SELECT count(*) FROM aum_by_fund_house) - (SELECT count(*) FROM (SELECT DISTINCT * FROM aum_by_fund_house)) AS duplicate_rows
UNION ALL
SELECT 'monthly_sip_inflows' AS dataset, (SELECT count(*) FROM monthly_sip_inflows) - (SELECT count(*) FROM (SELECT DISTINCT * FROM monthly_sip_inflows)) AS duplicate_rows
UNION ALL
SELECT 'category_inflows' AS dataset, (SELECT count(*) FROM category_inflows) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category_inflows)) AS duplicate_rows
UNION ALL
SELECT 'industry_folio_count' AS dataset, (SELECT count(*) FROM industry_folio_count) - (SELECT count(*) FROM (SELECT DISTINCT * FROM industry_folio_count)) AS duplicate_rows
UNION ALL
SELECT 'benchmark_indices' AS dataset, (SELECT count(*) FROM benchmark_indices) - (SELECT count(*) FROM (SELECT DISTINCT * FROM benchmark_indices)) AS duplicate_rows
