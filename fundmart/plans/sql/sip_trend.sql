-- SIP inflow per month with the all-time high flagged.
SELECT CAST(strptime(month, '%Y-%m') AS DATE) AS month, sip_inflow_crore,
    coalesce(sip_inflow_crore = (SELECT max(sip_inflow_crore) FROM monthly_sip_inflows), false) AS is_peak
FROM monthly_sip_inflows
