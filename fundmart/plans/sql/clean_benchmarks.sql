-- Index closes with dates parsed; no filling.
SELECT CAST(strptime(date, '%Y-%m-%d') AS DATE) AS date, index_name, close_value FROM benchmark_indices
