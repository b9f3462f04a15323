-- Stored answers as JSON text, read back: scheme name (empty default), price points and newest reported day.
WITH j AS (SELECT fetch_id, CAST(to_json(payload) AS VARCHAR) AS doc FROM nav_fetches)
SELECT fetch_id, coalesce(json_extract_string(doc, '$.meta.scheme_name'), '') AS scheme_name,
    CAST(coalesce(json_array_length(doc, '$.data'), 0) AS INTEGER) AS n_points,
    json_extract_string(doc, '$.data[0].date') AS newest_date
FROM j
