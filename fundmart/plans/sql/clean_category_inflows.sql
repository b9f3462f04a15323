-- Category inflows keyed by month start.
SELECT CAST(strptime(month, '%Y-%m') AS DATE) AS month, category, net_inflow_crore FROM category_inflows
