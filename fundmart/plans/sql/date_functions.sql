-- Parsed date and calendar attributes of every distinct transaction-date text.
WITH t AS (
    SELECT DISTINCT transaction_date AS raw_date FROM investor_transactions WHERE transaction_date IS NOT NULL
), p AS (
    SELECT raw_date, CAST(coalesce(
        try_strptime(raw_date, '%Y-%m-%d'),
        try_strptime(raw_date, '%d/%m/%Y'),
        try_strptime(raw_date, '%Y-%m-%d %H:%M:%S')) AS DATE) AS date
    FROM t
)
SELECT raw_date, date, strftime(date, '%Y-%m-%d') AS iso_day, CAST(date_trunc('month', date) AS DATE) AS month_start,
    strftime(date, '%Y-%m') AS year_month, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
    CAST(quarter(date) AS INTEGER) AS quarter, CAST(day(date) AS INTEGER) AS day,
    CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, dayname(date) AS day_name, monthname(date) AS month_name,
    CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM p
