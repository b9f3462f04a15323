-- Rank of every category by net inflow within each month, with net outflows flagged.
WITH c AS (
    SELECT CAST(strptime(month, '%Y-%m') AS DATE) AS month, category, net_inflow_crore
    FROM category_inflows WHERE net_inflow_crore IS NOT NULL
)
SELECT month, category, net_inflow_crore,
    CAST(rank() OVER (PARTITION BY month ORDER BY net_inflow_crore DESC) AS INTEGER) AS rank,
    net_inflow_crore < 0 AS is_outflow
FROM c
