-- Per investor and scheme: money in, money out, net units and their value at the last price.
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
    SELECT amfi_code, max(d) AS hi, arg_max(nav, d) AS last_nav FROM valid GROUP BY amfi_code
), ledger AS (
    SELECT vtx.investor_id, vtx.amfi_code, vtx.transaction_type, vtx.amount_inr,
        CASE WHEN vtx.transaction_date <= span.hi THEN
            CASE WHEN vtx.transaction_type = 'Redemption' THEN -(vtx.amount_inr / valid.nav)
                 ELSE vtx.amount_inr / valid.nav END END AS units
    FROM vtx ASOF LEFT JOIN valid ON vtx.amfi_code = valid.amfi_code AND vtx.transaction_date >= valid.d
    LEFT JOIN span ON vtx.amfi_code = span.amfi_code
), agg AS (
    SELECT investor_id, amfi_code,
        coalesce(CAST(sum(CAST(amount_inr AS DECIMAL(38, 6))) FILTER (WHERE transaction_type IN ('SIP', 'Lumpsum')) AS DOUBLE), 0.0) AS invested_inr,
        coalesce(CAST(sum(CAST(amount_inr AS DECIMAL(38, 6))) FILTER (WHERE transaction_type = 'Redemption') AS DOUBLE), 0.0) AS redeemed_inr,
        coalesce(sum(units), 0.0) AS net_units
    FROM ledger GROUP BY investor_id, amfi_code
)
SELECT agg.investor_id, agg.amfi_code, invested_inr, redeemed_inr, net_units, span.last_nav,
    net_units * span.last_nav AS value_inr
FROM agg LEFT JOIN span ON agg.amfi_code = span.amfi_code
