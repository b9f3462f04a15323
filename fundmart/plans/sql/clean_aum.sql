-- AUM snapshots with dates parsed.
SELECT CAST(strptime(date, '%Y-%m-%d') AS DATE) AS date, fund_house, aum_lakh_crore, aum_crore, num_schemes
FROM aum_by_fund_house
