-- Latest non-null value of each AUM measure per fund house and year.
WITH a AS (SELECT CAST(strptime(date, '%Y-%m-%d') AS DATE) AS d, * EXCLUDE (date) FROM aum_by_fund_house)
SELECT fund_house, CAST(year(d) AS INTEGER) AS year,
    arg_max(aum_lakh_crore, d) FILTER (WHERE aum_lakh_crore IS NOT NULL) AS aum_lakh_crore,
    arg_max(aum_crore, d) FILTER (WHERE aum_crore IS NOT NULL) AS aum_crore,
    arg_max(num_schemes, d) FILTER (WHERE num_schemes IS NOT NULL) AS num_schemes
FROM a GROUP BY fund_house, year(d)
