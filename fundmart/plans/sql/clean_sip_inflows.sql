-- SIP inflows keyed by month start.
SELECT CAST(strptime(month, '%Y-%m') AS DATE) AS month, sip_inflow_crore, active_sip_accounts_crore,
    new_sip_accounts_lakh, sip_aum_lakh_crore, yoy_growth_pct
FROM monthly_sip_inflows
