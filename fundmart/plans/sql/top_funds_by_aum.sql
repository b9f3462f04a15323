-- The five schemes with the largest AUM.
SELECT f.amfi_code, f.scheme_name, f.fund_house, p.aum_crore
FROM scheme_performance p JOIN fund_master f ON p.amfi_code = f.amfi_code
ORDER BY p.aum_crore DESC NULLS LAST, f.amfi_code
LIMIT 5
