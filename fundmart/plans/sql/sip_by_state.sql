-- Total SIP amount and count per state, largest first.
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
)
SELECT state, CAST(sum(CAST(amount_inr AS DECIMAL(38, 6))) AS DOUBLE) AS sip_amount_inr, count(*) AS sip_count
FROM ctx WHERE transaction_type = 'SIP' AND state IS NOT NULL GROUP BY state
ORDER BY sip_amount_inr DESC, state
