WITH current_refunds AS (
    SELECT * FROM refunds QUALIFY row_number() OVER (PARTITION BY refund_id ORDER BY updated_at DESC) = 1
)
SELECT transaction_id, t.merchant_id, amount, t.currency, transaction_status, refund_id, refund_amount, refund_status,
       refund_reason, refund_timestamp
FROM payment_transactions t LEFT JOIN current_refunds USING (transaction_id)
