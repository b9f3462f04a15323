-- Rows loaded into each of the eleven warehouse tables (the calendar spans 2022-01-01 to 2026-12-31).
WITH valid AS (
    SELECT DISTINCT amfi_code, CAST(strptime(nav_date, '%Y-%m-%d') AS DATE) AS d
    FROM nav_history WHERE nav IS NOT NULL AND NOT isnan(nav) AND nav > 0
), nav_days AS (
    SELECT coalesce(sum(CAST(hi - lo + 1 AS BIGINT)), 0) AS n
    FROM (SELECT amfi_code, min(d) AS lo, max(d) AS hi FROM valid GROUP BY amfi_code)
), tx AS (
    SELECT lower(regexp_replace(transaction_type, '^\s+|\s+$', '', 'g')) IN ('sip', 'lumpsum', 'redemption') AS known
    FROM investor_transactions WHERE amount_inr > 0 AND NOT isnan(amount_inr)
), counts AS (
    SELECT 'fund_master' AS dataset, 'dim_fund' AS table_name, (SELECT count(*) FROM fund_master) AS processed_rows,
        (SELECT count(*) FROM fund_master) AS loaded_rows
    UNION ALL SELECT 'nav_history', 'fact_nav', (SELECT n FROM nav_days), (SELECT n FROM nav_days)
    UNION ALL SELECT 'investor_transactions', 'fact_transactions', (SELECT count(*) FROM tx),
        (SELECT count(*) FROM tx WHERE coalesce(known, false))
    UNION ALL SELECT 'scheme_performance', 'fact_performance', (SELECT count(*) FROM scheme_performance), (SELECT count(*) FROM scheme_performance)
    UNION ALL SELECT 'aum_by_fund_house', 'fact_aum', (SELECT count(*) FROM aum_by_fund_house), (SELECT count(*) FROM aum_by_fund_house)
    UNION ALL SELECT 'monthly_sip_inflows', 'monthly_sip_inflows', (SELECT count(*) FROM monthly_sip_inflows), (SELECT count(*) FROM monthly_sip_inflows)
    UNION ALL SELECT 'category_inflows', 'category_inflows', (SELECT count(*) FROM category_inflows), (SELECT count(*) FROM category_inflows)
    UNION ALL SELECT 'industry_folio_count', 'industry_folio_count', (SELECT count(*) FROM industry_folio_count), (SELECT count(*) FROM industry_folio_count)
    UNION ALL SELECT 'portfolio_holdings', 'portfolio_holdings', (SELECT count(*) FROM portfolio_holdings), (SELECT count(*) FROM portfolio_holdings)
    UNION ALL SELECT 'benchmark_indices', 'benchmark_indices', (SELECT count(*) FROM benchmark_indices), (SELECT count(*) FROM benchmark_indices)
)
SELECT table_name, loaded_rows AS row_count FROM counts
UNION ALL SELECT 'dim_date', CAST(DATE '2026-12-31' - DATE '2022-01-01' + 1 AS BIGINT)
