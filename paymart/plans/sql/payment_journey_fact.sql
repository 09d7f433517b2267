WITH calls AS (
    SELECT payment_intent_id, count(DISTINCT attempt_id) AS attempt_count
    FROM payment_attempts JOIN payment_transactions USING (transaction_id)
    GROUP BY ALL
), current_refunds AS (
    SELECT * FROM refunds QUALIFY row_number() OVER (PARTITION BY refund_id ORDER BY updated_at DESC) = 1
), journeys AS (
    SELECT i.payment_intent_id, i.merchant_id, i.currency, transaction_count,
           coalesce(attempt_count, 0) AS attempt_count, successful_transaction_id, t.completed_at AS paid_at,
           (SELECT min(refund_timestamp) FROM current_refunds r
            WHERE r.transaction_id = t.transaction_id AND refund_status = 'PROCESSED') AS refund_raised_at,
           (SELECT min(settlement_date) FROM settlements s
            WHERE s.merchant_id = t.merchant_id AND settlement_status = 'SETTLED'
              AND t.completed_at::DATE BETWEEN settlement_period_start AND settlement_period_end) AS payout_date
    FROM payment_intents i
    JOIN ($intent_outcomes) USING (payment_intent_id)
    LEFT JOIN calls USING (payment_intent_id)
    LEFT JOIN payment_transactions t ON t.transaction_id = successful_transaction_id
)
SELECT *, CASE WHEN refund_raised_at IS NOT NULL THEN 'refunded'
               WHEN payout_date IS NOT NULL THEN 'paid_out'
               WHEN successful_transaction_id IS NOT NULL THEN 'paid'
               WHEN attempt_count > 0 THEN 'attempted'
               WHEN transaction_count > 0 THEN 'started'
               ELSE 'created' END AS stage
FROM journeys
