WITH amounts AS (
    SELECT merchant_id, sum(amount)::DECIMAL(24, 2) AS total_amount
    FROM payment_transactions WHERE transaction_status = 'SUCCESS' GROUP BY 1
), calls AS (
    SELECT merchant_id, count(DISTINCT attempt_id) AS total_attempts
    FROM payment_attempts JOIN payment_transactions USING (transaction_id) GROUP BY 1
)
SELECT merchant_id, merchant_name, total_amount, total_attempts
FROM merchants JOIN amounts USING (merchant_id) JOIN calls USING (merchant_id)
