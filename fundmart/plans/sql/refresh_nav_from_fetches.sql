-- Prices merged from the history and the stored answers (newest answer wins), then filled to calendar days.
WITH fetched AS (
    SELECT fetch_id, fetched_at, TRY_CAST(regexp_replace(scheme_code, '^\s+|\s+$', '', 'g') AS BIGINT) AS amfi_code,
        unnest(payload.data) AS d
    FROM nav_fetches WHERE fetch_status = 'ok' AND payload IS NOT NULL
), cand AS (
    SELECT amfi_code, CAST(strptime(nav_date, '%Y-%m-%d') AS DATE) AS date, nav, 0 AS f,
        CAST(NULL AS TIMESTAMPTZ) AS fetched_at, CAST(NULL AS BIGINT) AS fetch_id
    FROM nav_history WHERE nav IS NOT NULL AND NOT isnan(nav) AND nav > 0
    UNION ALL
    SELECT amfi_code, CAST(try_strptime(d.date, '%d-%m-%Y') AS DATE),
        CASE WHEN regexp_full_match(trim(d.nav), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(trim(d.nav) AS DOUBLE) END, 1, fetched_at, fetch_id
    FROM fetched
), ok AS (
    SELECT * FROM cand WHERE amfi_code IS NOT NULL AND date IS NOT NULL AND nav IS NOT NULL AND NOT isnan(nav) AND nav > 0
), best AS (
    SELECT amfi_code, date AS d, nav, CASE WHEN f = 1 THEN 'fetch' ELSE 'history' END AS source
    FROM (SELECT *, row_number() OVER (PARTITION BY amfi_code, date
                ORDER BY f DESC, fetched_at DESC NULLS LAST, fetch_id DESC NULLS LAST) AS rn FROM ok)
    WHERE rn = 1
), span AS (
    SELECT amfi_code, min(d) AS lo, max(d) AS hi FROM best GROUP BY amfi_code
), days AS (
    SELECT amfi_code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span
)
SELECT days.amfi_code, days.date, best.nav, CASE WHEN best.d = days.date THEN best.source ELSE 'filled' END AS source
FROM days ASOF JOIN best ON days.amfi_code = best.amfi_code AND days.date >= best.d
