-- Folio totals by month with milestone months flagged.
SELECT CAST(strptime(month, '%Y-%m') AS DATE) AS month, total_folios_crore,
    month IN ('2022-01', '2023-10', '2025-12') AS is_milestone
FROM industry_folio_count ORDER BY month
