-- Sector shares of summed weight across Equity schemes: top eight and the rest as Others.
WITH h AS (
    SELECT h.sector, h.weight_pct FROM portfolio_holdings h
    WHERE h.sector IS NOT NULL AND h.amfi_code IN (SELECT amfi_code FROM fund_master WHERE category = 'Equity')
), s AS (
    SELECT sector, coalesce(sum(weight_pct), 0.0) AS w FROM h GROUP BY sector
), pct AS (
    SELECT sector, w * 100.0 / sum(w) OVER () AS share_pct FROM s
), sh AS (
    SELECT sector, share_pct, row_number() OVER (ORDER BY share_pct DESC, sector) AS rn FROM pct
)
SELECT sector, share_pct FROM sh WHERE rn <= 8
UNION ALL
SELECT 'Others', sum(share_pct) FROM sh WHERE rn > 8 HAVING count(*) > 0
