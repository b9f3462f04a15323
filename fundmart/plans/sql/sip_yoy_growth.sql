-- Year-on-year SIP growth from the inflow twelve rows earlier, rounded half away from zero on exact decimals.
WITH s AS (
    SELECT CAST(strptime(month, '%Y-%m') AS DATE) AS month, sip_inflow_crore,
        lag(sip_inflow_crore, 12) OVER (ORDER BY month) AS prev, yoy_growth_pct
    FROM monthly_sip_inflows
), u AS (
    SELECT *, CAST(CAST(sip_inflow_crore AS DECIMAL(38, 6)) * 1000000 AS HUGEINT)
            - CAST(CAST(prev AS DECIMAL(38, 6)) * 1000000 AS HUGEINT) AS num,
        CAST(CAST(prev AS DECIMAL(38, 6)) * 1000000 AS HUGEINT) AS den
    FROM s
)
SELECT month, sip_inflow_crore, prev AS prev_year_inflow_crore,
    CASE WHEN den IS NULL OR den = 0 OR num IS NULL THEN NULL
         ELSE CAST(sign(num) * sign(den) * ((abs(num) * 20000 + abs(den)) // (2 * abs(den))) AS DOUBLE) / 100 END
        AS calculated_yoy_growth_pct,
    yoy_growth_pct AS source_yoy_growth_pct
FROM u ORDER BY month
