-- Expense ratio beside the cleaned three-year return and sub-category.
SELECT amfi_code, expense_ratio_pct,
    coalesce(CASE WHEN regexp_full_match(trim(return_3yr_pct), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(return_3yr_pct) AS DOUBLE) END, 0.0) AS return_3yr_pct,
    category
FROM scheme_performance
