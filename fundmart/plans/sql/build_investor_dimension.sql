-- Latest known value of every descriptive column per investor, and the columns with more than one value.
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
, described AS (
    SELECT investor_id, transaction_date AS d, nfc_normalize(state) AS state, nfc_normalize(city) AS city,
        nfc_normalize(city_tier) AS city_tier, nfc_normalize(age_group) AS age_group, nfc_normalize(gender) AS gender,
        CASE WHEN NOT isnan(annual_income_lakh) THEN annual_income_lakh END AS income
    FROM vtx
)
SELECT investor_id,
    first(state ORDER BY d DESC, state) FILTER (WHERE state IS NOT NULL) AS state,
    first(city ORDER BY d DESC, city) FILTER (WHERE city IS NOT NULL) AS city,
    first(city_tier ORDER BY d DESC, city_tier) FILTER (WHERE city_tier IS NOT NULL) AS city_tier,
    first(age_group ORDER BY d DESC, age_group) FILTER (WHERE age_group IS NOT NULL) AS age_group,
    first(gender ORDER BY d DESC, gender) FILTER (WHERE gender IS NOT NULL) AS gender,
    first(income ORDER BY d DESC, income) FILTER (WHERE income IS NOT NULL) AS annual_income_lakh,
    min(d) AS first_date, max(d) AS last_date,
    list_filter([
        CASE WHEN count(DISTINCT state) > 1 THEN 'state' END,
        CASE WHEN count(DISTINCT city) > 1 THEN 'city' END,
        CASE WHEN count(DISTINCT city_tier) > 1 THEN 'city_tier' END,
        CASE WHEN count(DISTINCT age_group) > 1 THEN 'age_group' END,
        CASE WHEN count(DISTINCT gender) > 1 THEN 'gender' END,
        CASE WHEN count(DISTINCT income) > 1 THEN 'annual_income_lakh' END
    ], lambda c: c IS NOT NULL) AS conflicting_columns
FROM described GROUP BY investor_id
