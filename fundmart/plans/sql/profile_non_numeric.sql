-- Supplied return figures that are missing or do not read as a decimal number, per column.
WITH p AS (SELECT * FROM scheme_performance)
SELECT 'return_1yr_pct' AS column_name, count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(return_1yr_pct), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)) AS bad_values FROM p
UNION ALL
SELECT 'return_3yr_pct', count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(return_3yr_pct), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)) FROM p
UNION ALL
SELECT 'return_5yr_pct', count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(return_5yr_pct), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)) FROM p
UNION ALL
SELECT 'benchmark_3yr_pct', count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(benchmark_3yr_pct), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)) FROM p
