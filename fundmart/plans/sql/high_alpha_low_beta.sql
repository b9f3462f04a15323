-- Schemes with alpha above 1.0 and beta below 1.0, highest alpha first.
SELECT p.amfi_code, f.scheme_name, p.alpha, p.beta, p.sharpe_ratio,
    coalesce(CASE WHEN regexp_full_match(trim(p.return_3yr_pct), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(p.return_3yr_pct) AS DOUBLE) END, 0.0) AS return_3yr_pct,
    coalesce(CASE WHEN regexp_full_match(trim(p.return_5yr_pct), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(p.return_5yr_pct) AS DOUBLE) END, 0.0) AS return_5yr_pct
FROM scheme_performance p JOIN fund_master f ON p.amfi_code = f.amfi_code
WHERE p.alpha > 1.0 AND p.beta < 1.0
ORDER BY p.alpha DESC, p.amfi_code
