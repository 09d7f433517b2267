SELECT transaction_id, payment_method_id, amount, currency, transaction_status,
       date_diff('second', transaction_timestamp, completed_at) AS processing_time_seconds
FROM payment_transactions
ORDER BY transaction_id
LIMIT 5
