-- The five investors with the largest total amount (all types added), profile from an earliest-date row.
WITH tx AS (
    SELECT *, CAST(coalesce(
            try_strptime(transaction_date, '%Y-%m-%d'),
            try_strptime(transaction_date, '%d/%m/%Y'),
            try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S')) AS DATE) AS d
    FROM investor_transactions
    WHERE amount_inr > 0 AND NOT isnan(amount_inr)
      AND lower(regexp_replace(transaction_type, '^\s+|\s+$', '', 'g')) IN ('sip', 'lumpsum', 'redemption')
), g AS (
    SELECT investor_id, count(*) AS transaction_count, sum(CAST(amount_inr AS DECIMAL(38, 6))) AS s, min(d) AS first_day
    FROM tx GROUP BY investor_id
), top AS (
    SELECT * FROM g ORDER BY s DESC, investor_id LIMIT 5
), prof AS (
    SELECT tx.investor_id, state, city, age_group, gender,
        row_number() OVER (PARTITION BY tx.investor_id ORDER BY tx.d, state NULLS LAST, city NULLS LAST,
            age_group NULLS LAST, gender NULLS LAST) AS rn
    FROM tx JOIN top ON tx.investor_id = top.investor_id
)
SELECT top.investor_id, transaction_count, CAST(round(s, 2) AS DOUBLE) AS total_invested_inr,
    prof.state, prof.city, prof.age_group, prof.gender
FROM top JOIN prof ON top.investor_id = prof.investor_id AND prof.rn = 1
ORDER BY s DESC, top.investor_id
