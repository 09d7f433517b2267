SELECT payment_intent_id, i.intent_status AS stored_status,
       CASE WHEN bool_or(transaction_status = 'SUCCESS') THEN 'SUCCEEDED'
            WHEN count(transaction_id) = 0 OR bool_or(transaction_status IN ('INITIATED', 'PENDING'))
                THEN i.intent_status
            ELSE 'FAILED' END AS intent_status,
       first(transaction_id ORDER BY transaction_timestamp, transaction_id)
           FILTER (transaction_status = 'SUCCESS') AS successful_transaction_id,
       count(transaction_id) AS transaction_count, i.created_at + INTERVAL 30 MINUTE AS expires_at
FROM payment_intents i LEFT JOIN payment_transactions USING (payment_intent_id)
GROUP BY payment_intent_id, i.intent_status, i.created_at
