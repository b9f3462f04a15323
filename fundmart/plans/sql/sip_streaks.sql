-- Longest run of consecutive SIP months per investor and scheme (earliest run on ties).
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
), isl AS (
    SELECT *, mi - row_number() OVER (PARTITION BY investor_id, amfi_code ORDER BY mi) AS island FROM m
), runs AS (
    SELECT investor_id, amfi_code, count(*) AS len, min(mi) AS s, max(mi) AS e
    FROM isl GROUP BY investor_id, amfi_code, island
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY investor_id, amfi_code ORDER BY len DESC, s) AS rn,
        sum(len) OVER (PARTITION BY investor_id, amfi_code) AS active
    FROM runs
)
SELECT investor_id, amfi_code, CAST(len AS INTEGER) AS longest_streak_months,
    make_date(CAST(s // 12 AS INTEGER), CAST(s % 12 + 1 AS INTEGER), 1) AS streak_start,
    make_date(CAST(e // 12 AS INTEGER), CAST(e % 12 + 1 AS INTEGER), 1) AS streak_end,
    CAST(active AS INTEGER) AS active_months
FROM ranked WHERE rn = 1
