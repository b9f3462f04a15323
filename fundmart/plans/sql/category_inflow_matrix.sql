-- Net inflow on the full grid of categories and months.
WITH c AS (SELECT CAST(strptime(month, '%Y-%m') AS DATE) AS month, category, net_inflow_crore FROM category_inflows)
SELECT cats.category, months.month, c.net_inflow_crore
FROM (SELECT DISTINCT category FROM c) cats CROSS JOIN (SELECT DISTINCT month FROM c) months
LEFT JOIN c ON c.category = cats.category AND c.month = months.month
