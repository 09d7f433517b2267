WITH counted AS (
    SELECT t.*, count(DISTINCT attempt_id) AS attempt_count,
           count(DISTINCT attempt_id) FILTER (attempt_status = 'SUCCESS') AS successful_attempts
    FROM payment_transactions t LEFT JOIN payment_attempts USING (transaction_id)
    GROUP BY ALL
), judged AS (
    SELECT transaction_id, unnest([
               CASE WHEN transaction_status = 'SUCCESS' AND successful_attempts = 0 THEN 'not_collected' END,
               CASE WHEN transaction_status <> 'SUCCESS' AND successful_attempts >= 1 THEN 'not_recorded' END,
               CASE WHEN successful_attempts >= 2 THEN 'collected_twice' END,
               CASE WHEN transaction_status = 'INITIATED' AND attempt_count >= 1 THEN 'initiated_with_attempts' END,
               CASE WHEN transaction_status IN ('SUCCESS', 'FAILED')
                     AND (completed_at IS NULL OR completed_at < transaction_timestamp) THEN 'bad_completion' END,
               CASE WHEN i.payment_intent_id IS NOT NULL
                     AND (t.merchant_id <> i.merchant_id OR t.customer_id IS DISTINCT FROM i.customer_id
                          OR t.currency <> i.currency OR amount <> requested_amount) THEN 'differs_from_intent' END,
               CASE WHEN transaction_timestamp < i.created_at OR transaction_timestamp > expires_at
                    THEN 'outside_intent_life' END
           ]) AS rule,
           t.merchant_id, t.currency, amount, attempt_count, successful_attempts
    FROM counted t LEFT JOIN payment_intents i ON t.payment_intent_id = i.payment_intent_id
)
SELECT * FROM judged WHERE rule IS NOT NULL
