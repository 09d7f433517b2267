SELECT year(transaction_timestamp)::INT AS year, monthname(transaction_timestamp) AS month_name,
       sum(amount)::DECIMAL(24, 2) AS gmv_usd
FROM payment_transactions
WHERE transaction_status = 'SUCCESS' AND currency = 'USD'
  AND transaction_timestamp::DATE BETWEEN '2024-06-01' AND '2025-05-31'
GROUP BY 1, 2
ORDER BY min(transaction_timestamp)
