-- Rows of each requested scheme's latest successful, non-empty stored answer.
WITH f AS (
    SELECT *, TRY_CAST(regexp_replace(scheme_code, '^\s+|\s+$', '', 'g') AS BIGINT) AS code
    FROM nav_fetches WHERE fetch_status = 'ok' AND payload IS NOT NULL AND len(payload.data) > 0
), latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY fetched_at DESC, fetch_id DESC) AS rn
                   FROM f WHERE code IS NOT NULL) WHERE rn = 1
), rows AS (
    SELECT code AS scheme_code, coalesce(regexp_replace(payload.meta.scheme_name, '^\s+|\s+$', '', 'g'), '') AS scheme_name,
        unnest(payload.data) AS d
    FROM latest
)
SELECT scheme_code, scheme_name, d.date AS date,
    CASE WHEN regexp_full_match(trim(d.nav), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trim(d.nav) AS DOUBLE) END AS nav
FROM rows
