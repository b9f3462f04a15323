-- Units of every valid transaction at the filled price of its scheme and day.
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
, valid AS (
    SELECT DISTINCT amfi_code, CAST(strptime(nav_date, '%Y-%m-%d') AS DATE) AS d, nav
    FROM nav_history WHERE nav IS NOT NULL AND NOT isnan(nav) AND nav > 0
), span AS (
    SELECT amfi_code, max(d) AS hi FROM valid GROUP BY amfi_code
), priced AS (
    SELECT vtx.*, CASE WHEN vtx.transaction_date <= span.hi THEN valid.nav END AS nav
    FROM vtx ASOF LEFT JOIN valid ON vtx.amfi_code = valid.amfi_code AND vtx.transaction_date >= valid.d
    LEFT JOIN span ON vtx.amfi_code = span.amfi_code
)
SELECT investor_id, amfi_code, transaction_date, transaction_type, amount_inr, nav,
    CASE WHEN transaction_type = 'Redemption' THEN -(amount_inr / nav) ELSE amount_inr / nav END AS units
FROM priced
