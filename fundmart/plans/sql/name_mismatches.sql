-- Successful answers for fund-master schemes with a flag for returned names lacking a word of the master name.
WITH ok AS (
    SELECT fetch_id, TRY_CAST(regexp_replace(scheme_code, '^\s+|\s+$', '', 'g') AS BIGINT) AS amfi_code,
        payload.meta.scheme_name AS fetched_name
    FROM nav_fetches WHERE fetch_status = 'ok' AND payload.meta IS NOT NULL
), j AS (
    SELECT ok.fetch_id, ok.amfi_code, f.scheme_name AS expected_name, ok.fetched_name,
        list_filter(string_split_regex(lower(f.scheme_name), '\s+'), lambda w: length(w) > 0) AS ew,
        coalesce(list_filter(string_split_regex(lower(ok.fetched_name), '\s+'), lambda w: length(w) > 0), []) AS fw
    FROM ok JOIN fund_master f ON ok.amfi_code = f.amfi_code
)
SELECT fetch_id, amfi_code, expected_name, fetched_name, len(list_filter(ew, lambda w: NOT list_contains(fw, w))) = 0 AS is_match
FROM j
