-- Fund-master codes against price-history codes: counts, differences and the ten smallest of each difference.
WITH m AS (SELECT DISTINCT amfi_code AS c FROM fund_master WHERE amfi_code IS NOT NULL),
h AS (SELECT DISTINCT amfi_code AS c FROM nav_history WHERE amfi_code IS NOT NULL),
mh AS (SELECT c FROM m EXCEPT SELECT c FROM h),
hm AS (SELECT c FROM h EXCEPT SELECT c FROM m)
SELECT (SELECT count(*) FROM m) AS master_codes, (SELECT count(*) FROM h) AS history_codes,
    (SELECT count(*) FROM mh) AS missing_in_history, (SELECT count(*) FROM hm) AS extra_in_history,
    coalesce((SELECT list(c ORDER BY c) FROM (SELECT c FROM mh ORDER BY c LIMIT 10)), []) AS missing_sample,
    coalesce((SELECT list(c ORDER BY c) FROM (SELECT c FROM hm ORDER BY c LIMIT 10)), []) AS extra_sample
