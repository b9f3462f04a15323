-- Running per-state totals once every transaction has arrived: the batch per-state summary.
WITH tx AS (
    SELECT * FROM investor_transactions
    WHERE amount_inr > 0 AND NOT isnan(amount_inr)
      AND lower(regexp_replace(transaction_type, '^\s+|\s+$', '', 'g')) IN ('sip', 'lumpsum', 'redemption')
), typed AS (
    SELECT *, CASE lower(regexp_replace(transaction_type, '^\s+|\s+$', '', 'g'))
        WHEN 'sip' THEN 'SIP' WHEN 'lumpsum' THEN 'Lumpsum' ELSE 'Redemption' END AS ttype
    FROM tx
), g AS (
    SELECT state, count(*) AS n, sum(CAST(amount_inr AS DECIMAL(38, 6))) AS s FROM (SELECT * EXCLUDE (transaction_type), ttype AS transaction_type FROM typed) GROUP BY state
)
SELECT state, n AS total_transactions, CAST(round(s, 2) AS DOUBLE) AS total_amount_inr,
    CAST(sign(s) * ((abs(CAST(s * 1000000 AS HUGEINT)) * 200 + n * 1000000) // (2 * n * 1000000)) AS DOUBLE) / 100 AS avg_amount_inr
FROM g
