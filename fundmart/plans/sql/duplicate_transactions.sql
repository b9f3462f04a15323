-- Raw transaction rows that arrived more than once, compared in every column as stored.
SELECT investor_id, transaction_date, amfi_code, amount_inr, count(*) AS copies
FROM investor_transactions
GROUP BY investor_id, transaction_date, amfi_code, transaction_type, amount_inr, state, city, city_tier,
    age_group, gender, annual_income_lakh, payment_mode, kyc_status
HAVING count(*) > 1
