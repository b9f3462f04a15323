-- Monthly cohorts of investors by first valid transaction and their activity in later months.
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
, act AS (
    SELECT DISTINCT investor_id, year(transaction_date) * 12 + month(transaction_date) - 1 AS mi FROM vtx
), coh AS (
    SELECT investor_id, mi, min(mi) OVER (PARTITION BY investor_id) AS c FROM act
), counts AS (
    SELECT c, mi - c AS k, count(*) AS active_investors FROM coh GROUP BY c, mi - c
)
SELECT make_date(CAST(a.c // 12 AS INTEGER), CAST(a.c % 12 + 1 AS INTEGER), 1) AS cohort_month,
    CAST(a.k AS INTEGER) AS month_offset, s.active_investors AS cohort_size, a.active_investors,
    a.active_investors * 100.0 / s.active_investors AS retention_pct
FROM counts a JOIN counts s ON a.c = s.c AND s.k = 0
