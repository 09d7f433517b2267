WITH needed(day) AS (
    SELECT transaction_timestamp::DATE FROM payment_transactions
    UNION SELECT attempted_at::DATE FROM payment_attempts
    UNION SELECT refund_timestamp::DATE FROM refunds
    UNION SELECT settlement_date FROM settlements
    UNION VALUES (DATE '2024-06-01'), (DATE '2025-05-31')
), days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS d FROM needed
)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, year(d)::INT AS year, quarter(d)::INT AS quarter,
       month(d)::INT AS month, monthname(d) AS month_name, weekofyear(d)::INT AS week_of_year,
       dayofweek(d)::INT + 1 AS day_of_week, dayname(d) AS day_name, isodow(d) > 5 AS is_weekend
FROM days
