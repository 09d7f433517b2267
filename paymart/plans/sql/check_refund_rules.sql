WITH current_refunds AS (
    SELECT * FROM refunds QUALIFY row_number() OVER (PARTITION BY refund_id ORDER BY updated_at DESC) = 1
), matched AS (
    SELECT refund_id, transaction_id, refund_amount, amount, transaction_status,
           row_number() OVER (PARTITION BY transaction_id ORDER BY refund_timestamp, refund_id) AS n
    FROM current_refunds LEFT JOIN payment_transactions USING (transaction_id)
)
SELECT refund_id, 'not_successful' AS rule, transaction_id
FROM matched WHERE transaction_status IS DISTINCT FROM 'SUCCESS'
UNION ALL SELECT refund_id, 'amount_differs', transaction_id FROM matched WHERE refund_amount <> amount
UNION ALL SELECT refund_id, 'second_refund', transaction_id FROM matched WHERE n > 1
