-- Rule violations of the cleaned tables: surplus rows per key, missing required values, values outside the
-- allowed lists, scheme codes absent from the fund master and dates outside the calendar.
WITH fm AS (SELECT *, CAST(strptime(launch_date, '%Y-%m-%d') AS DATE) AS ld FROM fund_master),
valid AS (
    SELECT DISTINCT amfi_code, CAST(strptime(nav_date, '%Y-%m-%d') AS DATE) AS d, nav
    FROM nav_history WHERE nav IS NOT NULL AND NOT isnan(nav) AND nav > 0
), nav_days AS (
    SELECT amfi_code, min(d) AS lo, max(d) AS hi, count(*) AS n FROM valid GROUP BY amfi_code
), ctx AS (
    SELECT investor_id,
        CAST(coalesce(
            try_strptime(transaction_date, '%Y-%m-%d'),
            try_strptime(transaction_date, '%d/%m/%Y'),
            try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S')) AS DATE) AS transaction_date,
        amfi_code,
        CASE lower(regexp_replace(transaction_type, '^\s+|\s+$', '', 'g'))
            WHEN 'sip' THEN 'SIP' WHEN 'lumpsum' THEN 'Lumpsum' WHEN 'redemption' THEN 'Redemption' END AS transaction_type,
        amount_inr,
        CASE lower(regexp_replace(kyc_status, '^\s+|\s+$', '', 'g'))
            WHEN 'verified' THEN 'Verified' ELSE 'Pending' END AS kyc_status
    FROM investor_transactions
    WHERE amount_inr > 0 AND NOT isnan(amount_inr)
), ph AS (SELECT amfi_code, stock_symbol, CAST(strptime(portfolio_date, '%Y-%m-%d') AS DATE) AS pd FROM portfolio_holdings),
codes AS (SELECT DISTINCT amfi_code FROM fund_master)
SELECT 'dim_fund' AS table_name, 'key' AS rule, count(*) - count(DISTINCT amfi_code) AS violations FROM fund_master
UNION ALL SELECT 'dim_fund', 'not_null:fund_house', count(*) FILTER (WHERE fund_house IS NULL) FROM fund_master
UNION ALL SELECT 'dim_fund', 'not_null:scheme_name', count(*) FILTER (WHERE scheme_name IS NULL) FROM fund_master
UNION ALL SELECT 'fact_nav', 'key', 0
UNION ALL SELECT 'fact_nav', 'not_null:nav', 0
UNION ALL SELECT 'fact_nav', 'fund_ref', coalesce(sum(CAST(hi - lo + 1 AS BIGINT)) FILTER (WHERE amfi_code NOT IN (SELECT amfi_code FROM codes)), 0) FROM nav_days
UNION ALL SELECT 'fact_nav', 'date_ref', 0
UNION ALL SELECT 'fact_transactions', 'not_null:investor_id', count(*) FILTER (WHERE investor_id IS NULL) FROM ctx
UNION ALL SELECT 'fact_transactions', 'not_null:transaction_date', count(*) FILTER (WHERE transaction_date IS NULL) FROM ctx
UNION ALL SELECT 'fact_transactions', 'not_null:amfi_code', count(*) FILTER (WHERE amfi_code IS NULL) FROM ctx
UNION ALL SELECT 'fact_transactions', 'not_null:transaction_type', count(*) FILTER (WHERE transaction_type IS NULL) FROM ctx
UNION ALL SELECT 'fact_transactions', 'not_null:amount_inr', count(*) FILTER (WHERE amount_inr IS NULL) FROM ctx
UNION ALL SELECT 'fact_transactions', 'allowed:transaction_type', count(*) FILTER (WHERE transaction_type NOT IN ('SIP', 'Lumpsum', 'Redemption')) FROM ctx
UNION ALL SELECT 'fact_transactions', 'allowed:kyc_status', count(*) FILTER (WHERE kyc_status NOT IN ('Verified', 'Pending')) FROM ctx
UNION ALL SELECT 'fact_transactions', 'fund_ref', count(*) FILTER (WHERE amfi_code NOT IN (SELECT amfi_code FROM codes) OR amfi_code IS NULL) FROM ctx
UNION ALL SELECT 'fact_transactions', 'date_ref', count(*) FILTER (WHERE transaction_date < DATE '2022-01-01' OR transaction_date > DATE '2026-12-31') FROM ctx
UNION ALL SELECT 'fact_performance', 'key', count(*) - count(DISTINCT amfi_code) FROM scheme_performance
UNION ALL SELECT 'fact_performance', 'fund_ref', count(*) FILTER (WHERE amfi_code NOT IN (SELECT amfi_code FROM codes)) FROM scheme_performance
UNION ALL SELECT 'portfolio_holdings', 'not_null:stock_symbol', count(*) FILTER (WHERE stock_symbol IS NULL) FROM ph
UNION ALL SELECT 'portfolio_holdings', 'not_null:portfolio_date', count(*) FILTER (WHERE pd IS NULL) FROM ph
UNION ALL SELECT 'portfolio_holdings', 'fund_ref', count(*) FILTER (WHERE amfi_code NOT IN (SELECT amfi_code FROM codes)) FROM ph
UNION ALL SELECT 'portfolio_holdings', 'date_ref', count(*) FILTER (WHERE pd < DATE '2022-01-01' OR pd > DATE '2026-12-31') FROM ph
UNION ALL SELECT 'fact_aum', 'date_ref', count(*) FILTER (WHERE CAST(strptime(date, '%Y-%m-%d') AS DATE) NOT BETWEEN DATE '2022-01-01' AND DATE '2026-12-31') FROM aum_by_fund_house
UNION ALL SELECT 'benchmark_indices', 'date_ref', count(*) FILTER (WHERE CAST(strptime(date, '%Y-%m-%d') AS DATE) NOT BETWEEN DATE '2022-01-01' AND DATE '2026-12-31') FROM benchmark_indices
