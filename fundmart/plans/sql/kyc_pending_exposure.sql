-- Money moved by investors with pending KYC per state, beside the state's total.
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
, agg AS (
    SELECT state,
        coalesce(CAST(sum(CAST(amount_inr AS DECIMAL(38, 6))) FILTER (WHERE kyc_status = 'Pending') AS DOUBLE), 0.0) AS pending_amount_inr,
        CAST(sum(CAST(amount_inr AS DECIMAL(38, 6))) AS DOUBLE) AS total_amount_inr,
        count(DISTINCT investor_id) FILTER (WHERE kyc_status = 'Pending') AS pending_investors
    FROM vtx GROUP BY state
)
SELECT state, pending_amount_inr, total_amount_inr, pending_amount_inr * 100.0 / total_amount_inr AS pending_share_pct,
    pending_investors
FROM agg
