SELECT transaction_id, payment_intent_id, t.merchant_id, t.customer_id, payment_method_id, bank_id, amount, t.currency,
       transaction_status, intent_status, transaction_timestamp, completed_at,
       date_diff('second', transaction_timestamp, completed_at) AS processing_time_seconds,
       transaction_timestamp::DATE AS transaction_date, strftime(transaction_timestamp, '%Y%m%d')::INT AS date_key
FROM payment_transactions t LEFT JOIN payment_intents USING (payment_intent_id)
