-- Share of the summed AUM and rank of every fund house at each snapshot date.
WITH a AS (
    SELECT CAST(strptime(date, '%Y-%m-%d') AS DATE) AS date, fund_house, aum_crore
    FROM aum_by_fund_house WHERE aum_crore IS NOT NULL
)
SELECT date, fund_house, aum_crore, aum_crore * 100.0 / sum(aum_crore) OVER (PARTITION BY date) AS share_pct,
    CAST(rank() OVER (PARTITION BY date ORDER BY aum_crore DESC) AS INTEGER) AS rank
FROM a
