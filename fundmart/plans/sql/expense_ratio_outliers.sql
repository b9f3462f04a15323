-- Schemes with an expense ratio outside [0.1, 2.5].
SELECT amfi_code, scheme_name, expense_ratio_pct FROM scheme_performance
WHERE expense_ratio_pct < 0.1 OR expense_ratio_pct > 2.5
