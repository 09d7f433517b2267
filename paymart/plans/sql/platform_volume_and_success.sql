WITH totals AS (
    SELECT count(*) AS n, count(DISTINCT payment_intent_id) AS total_intents,
           count(*) FILTER (transaction_status = 'SUCCESS') AS successful
    FROM payment_transactions
)
SELECT n AS total_payment_volume, total_intents,
       (SELECT count(DISTINCT attempt_id) FROM payment_attempts) AS total_attempts,
       ((20000 * successful + n) // nullif(2 * n, 0)) / 100 AS success_rate_pct
FROM totals
