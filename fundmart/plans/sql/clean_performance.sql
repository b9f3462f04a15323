-- Supplied return texts as numbers; anything that is not a decimal number reads 0.0.
SELECT amfi_code, scheme_name, fund_house, category, plan,
    coalesce(CASE WHEN regexp_full_match(trim(return_1yr_pct), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(return_1yr_pct) AS DOUBLE) END, 0.0) AS return_1yr_pct,
    coalesce(CASE WHEN regexp_full_match(trim(return_3yr_pct), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(return_3yr_pct) AS DOUBLE) END, 0.0) AS return_3yr_pct,
    coalesce(CASE WHEN regexp_full_match(trim(return_5yr_pct), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(return_5yr_pct) AS DOUBLE) END, 0.0) AS return_5yr_pct,
    coalesce(CASE WHEN regexp_full_match(trim(benchmark_3yr_pct), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(benchmark_3yr_pct) AS DOUBLE) END, 0.0) AS benchmark_3yr_pct,
    alpha, beta, sharpe_ratio, sortino_ratio, std_dev_ann_pct, max_drawdown_pct, aum_crore, expense_ratio_pct,
    morningstar_rating, risk_grade
FROM scheme_performance
