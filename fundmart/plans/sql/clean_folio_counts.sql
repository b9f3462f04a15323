-- Folio counts keyed by month start.
SELECT CAST(strptime(month, '%Y-%m') AS DATE) AS month, total_folios_crore, equity_folios_crore,
    debt_folios_crore, hybrid_folios_crore, others_folios_crore
FROM industry_folio_count
