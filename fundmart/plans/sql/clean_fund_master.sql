-- Fund master with launch dates parsed.
SELECT amfi_code, fund_house, scheme_name, category, sub_category, plan,
    CAST(strptime(launch_date, '%Y-%m-%d') AS DATE) AS launch_date, benchmark, expense_ratio_pct, exit_load_pct,
    min_sip_amount, min_lumpsum_amount, fund_manager, risk_category, sebi_category_code
FROM fund_master
