-- Purchases, redemptions, net flow, transactions and distinct investors per scheme and month.
WITH ctx AS (
    SELECT investor_id,
        CAST(coalesce(
            try_strptime(transaction_date, '%Y-%m-%d'),
            try_strptime(transaction_date, '%d/%m/%Y'),
            try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S')) AS DATE) AS transaction_date,
        amfi_code,
        CASE lower(regexp_replace(transaction_type, '^\s+|\s+$', '', 'g'))
            WHEN 'sip' THEN 'SIP' WHEN 'lumpsum' THEN 'Lumpsum' WHEN 'redemption' THEN 'Redemption' END AS transaction_type,
        amount_inr, state, city, city_tier, age_group, gender, annual_income_lakh, payment_mode,
        CASE lower(regexp_replace(kyc_status, '^\s+|\s+$', '', 'g'))
            WHEN 'verified' THEN 'Verified' ELSE 'Pending' END AS kyc_status
    FROM investor_transactions
    WHERE amount_inr > 0 AND NOT isnan(amount_inr)
), vtx AS (
    SELECT * FROM ctx WHERE transaction_type IS NOT NULL
)
SELECT amfi_code, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
    coalesce(CAST(sum(CAST(amount_inr AS DECIMAL(38, 6))) FILTER (WHERE transaction_type IN ('SIP', 'Lumpsum')) AS DOUBLE), 0.0) AS purchases_inr,
    coalesce(CAST(sum(CAST(amount_inr AS DECIMAL(38, 6))) FILTER (WHERE transaction_type = 'Redemption') AS DOUBLE), 0.0) AS redemptions_inr,
    CAST(sum(CASE WHEN transaction_type = 'Redemption' THEN -CAST(amount_inr AS DECIMAL(38, 6))
                  ELSE CAST(amount_inr AS DECIMAL(38, 6)) END) AS DOUBLE) AS net_flow_inr,
    count(*) AS txn_count,
    count(DISTINCT investor_id) AS investors
FROM vtx GROUP BY 1, 2
