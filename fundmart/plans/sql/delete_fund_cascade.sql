-- Rows removed with the schemes of the default sub-category, and rows remaining, per scheme-keyed table.
WITH gone AS (SELECT DISTINCT amfi_code FROM fund_master WHERE sub_category = 'Sectoral - Technology'),
valid AS (
    SELECT DISTINCT amfi_code, CAST(strptime(nav_date, '%Y-%m-%d') AS DATE) AS d
    FROM nav_history WHERE nav IS NOT NULL AND NOT isnan(nav) AND nav > 0
), nav_days AS (
    SELECT amfi_code, CAST(max(d) - min(d) + 1 AS BIGINT) AS n FROM valid GROUP BY amfi_code
), tx AS (
    SELECT amfi_code FROM investor_transactions
    WHERE amount_inr > 0 AND NOT isnan(amount_inr)
      AND lower(regexp_replace(transaction_type, '^\s+|\s+$', '', 'g')) IN ('sip', 'lumpsum', 'redemption')
)
SELECT 'dim_fund' AS table_name, count(*) FILTER (WHERE amfi_code IN (SELECT amfi_code FROM gone)) AS rows_removed,
    count(*) FILTER (WHERE amfi_code NOT IN (SELECT amfi_code FROM gone)) AS rows_remaining FROM fund_master
UNION ALL SELECT 'fact_nav', coalesce(sum(n) FILTER (WHERE amfi_code IN (SELECT amfi_code FROM gone)), 0),
    coalesce(sum(n) FILTER (WHERE amfi_code NOT IN (SELECT amfi_code FROM gone)), 0) FROM nav_days
UNION ALL SELECT 'fact_transactions', count(*) FILTER (WHERE amfi_code IN (SELECT amfi_code FROM gone)),
    count(*) FILTER (WHERE amfi_code NOT IN (SELECT amfi_code FROM gone)) FROM tx
UNION ALL SELECT 'fact_performance', count(*) FILTER (WHERE amfi_code IN (SELECT amfi_code FROM gone)),
    count(*) FILTER (WHERE amfi_code NOT IN (SELECT amfi_code FROM gone)) FROM scheme_performance
UNION ALL SELECT 'portfolio_holdings', count(*) FILTER (WHERE amfi_code IN (SELECT amfi_code FROM gone)),
    count(*) FILTER (WHERE amfi_code NOT IN (SELECT amfi_code FROM gone)) FROM portfolio_holdings
