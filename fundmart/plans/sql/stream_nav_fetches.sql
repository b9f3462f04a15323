-- Newest valid fetched price per scheme and day (latest fetched_at, then larger fetch_id).
WITH fetched AS (
    SELECT fetch_id, fetched_at, TRY_CAST(regexp_replace(scheme_code, '^\s+|\s+$', '', 'g') AS BIGINT) AS amfi_code,
        unnest(payload.data) AS d
    FROM nav_fetches WHERE fetch_status = 'ok' AND payload IS NOT NULL
), prices AS (
    SELECT amfi_code, CAST(try_strptime(d.date, '%d-%m-%Y') AS DATE) AS date,
        CASE WHEN regexp_full_match(trim(d.nav), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(trim(d.nav) AS DOUBLE) END AS nav, fetched_at, fetch_id
    FROM fetched
), ok AS (
    SELECT * FROM prices WHERE amfi_code IS NOT NULL AND date IS NOT NULL AND nav IS NOT NULL AND NOT isnan(nav) AND nav > 0
)
SELECT amfi_code, date, nav, fetch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY amfi_code, date ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM ok
) WHERE rn = 1
