WITH current_refunds AS (
    SELECT * FROM refunds QUALIFY row_number() OVER (PARTITION BY refund_id ORDER BY updated_at DESC) = 1
)
SELECT refund_id, transaction_id, merchant_name, refund_amount, refund_status, refund_reason, refund_timestamp,
       payment_intent_id, customer_id, payment_method_id, amount, t.currency, transaction_status, transaction_timestamp
FROM current_refunds JOIN merchants USING (merchant_id) JOIN payment_transactions t USING (transaction_id)
