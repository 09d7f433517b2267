SELECT transaction_id, amount, currency, transaction_status, merchant_name, merchant_category, merchant_country,
       risk_tier, customer_city, customer_country, customer_segment, method_name, method_group, bank_name, bank_type,
       country AS bank_country, strftime(transaction_timestamp, '%Y%m%d')::INT AS date_key,
       quarter(transaction_timestamp)::INT AS quarter, monthname(transaction_timestamp) AS month_name,
       isodow(transaction_timestamp) > 5 AS is_weekend
FROM payment_transactions
JOIN merchants USING (merchant_id)
JOIN customers USING (customer_id)
JOIN payment_methods USING (payment_method_id)
LEFT JOIN banks USING (bank_id)
WHERE transaction_timestamp::DATE BETWEEN '2024-06-01' AND '2025-05-31'
