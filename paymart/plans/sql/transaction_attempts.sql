WITH attempts AS (SELECT DISTINCT * FROM payment_attempts)
SELECT transaction_id, attempt_id, gateway_provider, attempt_status, latency_ms, attempted_at, amount, currency,
       transaction_status
FROM payment_transactions JOIN attempts USING (transaction_id)
