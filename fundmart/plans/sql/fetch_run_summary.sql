-- Requests, attempts, distinct schemes and price points received, per request outcome.
SELECT fetch_status, count(*) AS requests, coalesce(sum(attempts), 0) AS total_attempts,
    count(DISTINCT regexp_replace(scheme_code, '^\s+|\s+$', '', 'g')) AS schemes,
    coalesce(sum(coalesce(len(payload.data), 0)), 0) AS price_points
FROM nav_fetches GROUP BY fetch_status
