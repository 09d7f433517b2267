WITH current_refunds AS (
    SELECT * FROM refunds QUALIFY row_number() OVER (PARTITION BY refund_id ORDER BY updated_at DESC) = 1
)
SELECT refund_id, transaction_id, t.merchant_id, amount AS refund_amount, t.currency, refund_status, refund_reason,
       refund_timestamp, processed_at
FROM current_refunds JOIN payment_transactions t USING (transaction_id)
WHERE transaction_status = 'SUCCESS'
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY refund_timestamp, refund_id) = 1
