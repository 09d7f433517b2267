WITH charges AS (
    SELECT *, row_number() OVER (PARTITION BY payment_intent_id ORDER BY transaction_timestamp, transaction_id) AS n
    FROM payment_transactions WHERE transaction_status = 'SUCCESS'
)
SELECT payment_intent_id, count(*) AS success_count, min(transaction_id) FILTER (n = 1) AS first_transaction_id,
       (sum(amount) FILTER (n > 1))::DECIMAL(24, 2) AS extra_amount
FROM charges GROUP BY 1 HAVING count(*) > 1
