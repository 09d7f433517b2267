SELECT 'India' AS country, 'INR' AS currency, count(*) FILTER (merchant_country = 'India') AS transaction_count,
       (sum(amount) FILTER (transaction_status = 'SUCCESS' AND t.currency = 'INR'))::DECIMAL(24, 2) AS gmv
FROM payment_transactions t LEFT JOIN merchants USING (merchant_id)
