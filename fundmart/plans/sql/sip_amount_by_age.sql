-- Box-plot statistics of SIP amounts per age group.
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
), v AS (
    SELECT age_group AS g, amount_inr AS x FROM ctx WHERE transaction_type = 'SIP' AND age_group IS NOT NULL
), q AS (
    SELECT g, count(x) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
    FROM v GROUP BY g
)
SELECT q.g AS age_group, q.n, q.q1, q.median, q.q3,
    min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
    max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
    count(*) FILTER (WHERE v.x < q.q1 - 1.5 * (q.q3 - q.q1) OR v.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN v ON q.g = v.g GROUP BY ALL
