-- One row per reported day of every successful stored answer, with the requested code and trimmed name.
WITH ok AS (
    SELECT fetch_id, fetched_at, TRY_CAST(regexp_replace(scheme_code, '^\s+|\s+$', '', 'g') AS BIGINT) AS scheme_code,
        coalesce(regexp_replace(payload.meta.scheme_name, '^\s+|\s+$', '', 'g'), '') AS scheme_name,
        unnest(payload.data) AS d
    FROM nav_fetches WHERE fetch_status = 'ok' AND payload IS NOT NULL
)
SELECT fetch_id, CAST(fetched_at AS TIMESTAMP) AS fetched_at, scheme_code, scheme_name, d.date AS date,
    CASE WHEN regexp_full_match(trim(d.nav), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trim(d.nav) AS DOUBLE) END AS nav
FROM ok
