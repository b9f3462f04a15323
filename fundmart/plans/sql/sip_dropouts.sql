-- Investor-scheme SIPs with no instalment in the last three months of the data.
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
, m AS (
    SELECT DISTINCT investor_id, amfi_code, year(transaction_date) * 12 + month(transaction_date) - 1 AS mi
    FROM ctx WHERE transaction_type = 'SIP'
), per AS (
    SELECT investor_id, amfi_code, max(mi) AS last_m, count(*) AS n FROM m GROUP BY investor_id, amfi_code
)
SELECT investor_id, amfi_code,
    make_date(CAST(last_m // 12 AS INTEGER), CAST(last_m % 12 + 1 AS INTEGER), 1) AS last_sip_month,
    CAST(n AS INTEGER) AS sip_months
FROM per WHERE last_m <= (SELECT max(mi) FROM m) - 3
