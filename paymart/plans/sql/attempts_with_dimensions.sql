WITH attempts AS (SELECT DISTINCT * FROM payment_attempts)
SELECT attempt_id, transaction_id, gateway_provider, attempt_status, latency_ms, amount, currency, transaction_status,
       merchant_name, customer_segment, method_name, bank_name, failure_code, failure_category, is_retryable,
       strftime(attempted_at, '%Y%m%d')::INT AS date_key, dayname(attempted_at) AS day_name
FROM attempts
JOIN payment_transactions USING (transaction_id)
JOIN merchants USING (merchant_id)
JOIN customers USING (customer_id)
JOIN payment_methods USING (payment_method_id)
LEFT JOIN banks USING (bank_id)
LEFT JOIN failure_codes USING (failure_code)
WHERE attempted_at::DATE BETWEEN '2024-06-01' AND '2025-05-31'
