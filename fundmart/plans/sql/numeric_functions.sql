-- Lenient parsing, exact rounding, safe division and null defaults over scheme performance.
SELECT amfi_code,
    CASE WHEN regexp_full_match(trim(return_3yr_pct), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trim(return_3yr_pct) AS DOUBLE) END AS return_3yr_value,
    coalesce(CASE WHEN regexp_full_match(trim(return_3yr_pct), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trim(return_3yr_pct) AS DOUBLE) END, 0.0) AS return_3yr_or_zero,
    CAST(length(CAST(amfi_code AS VARCHAR)) AS INTEGER) AS code_digits,
    CAST(round(CAST(alpha AS DECIMAL(38, 6)), 2) AS DOUBLE) AS alpha_2dp,
    CAST(round(CAST(sharpe_ratio AS DECIMAL(38, 6)), 4) AS DOUBLE) AS sharpe_4dp,
    CASE WHEN beta <> 0 THEN alpha / beta END AS alpha_per_beta,
    alpha IS NULL OR isnan(alpha) AS alpha_missing,
    coalesce(aum_crore, 0.0) AS aum_or_zero
FROM scheme_performance
