-- Valid transactions numbered 1..N by date, investor, scheme, type, amount, then the other columns.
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
SELECT row_number() OVER (ORDER BY transaction_date NULLS FIRST, investor_id NULLS FIRST, amfi_code NULLS FIRST,
        transaction_type NULLS FIRST, amount_inr NULLS FIRST, state NULLS FIRST, city NULLS FIRST,
        city_tier NULLS FIRST, age_group NULLS FIRST, gender NULLS FIRST, annual_income_lakh NULLS FIRST,
        payment_mode NULLS FIRST, kyc_status NULLS FIRST) AS transaction_id, *
FROM vtx
