-- Box-plot statistics of the Sharpe ratio for risk grades Low, Moderate and High.
WITH v AS (
    SELECT risk_grade AS g, sharpe_ratio AS x FROM scheme_performance
    WHERE risk_grade IN ('Low', 'Moderate', 'High') AND sharpe_ratio IS NOT NULL AND NOT isnan(sharpe_ratio)
), q AS (
    SELECT g, count(x) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
    FROM v GROUP BY g
)
SELECT q.g AS risk_grade, q.n, q.q1, q.median, q.q3,
    min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
    max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
    count(*) FILTER (WHERE v.x < q.q1 - 1.5 * (q.q3 - q.q1) OR v.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN v ON q.g = v.g GROUP BY ALL
