WITH attempts AS (SELECT DISTINCT * FROM payment_attempts)
SELECT attempt_id, transaction_id, payment_intent_id, merchant_id, customer_id, payment_method_id, bank_id,
       gateway_provider, attempt_status, failure_code, latency_ms, currency, attempted_at,
       attempted_at::DATE AS attempt_date, strftime(attempted_at, '%Y%m%d')::INT AS date_key
FROM attempts LEFT JOIN payment_transactions USING (transaction_id)
