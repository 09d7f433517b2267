WITH intents AS (
    SELECT count(*) AS tries, bool_or(transaction_status = 'SUCCESS') AS paid, bool_or(intent_status = 'FAILED') AS lost
    FROM payment_transactions LEFT JOIN payment_intents USING (payment_intent_id) GROUP BY payment_intent_id
), totals AS (
    SELECT count(*) AS n, count(*) FILTER (paid) AS paid, count(*) FILTER (lost) AS lost,
           count(*) FILTER (tries > 1) AS retried, sum(tries) AS tries
    FROM intents
)
SELECT n AS total_intents, ((20000 * paid + n) // nullif(2 * n, 0)) / 100 AS completion_rate_pct,
       ((20000 * lost + n) // nullif(2 * n, 0)) / 100 AS dropoff_rate_pct,
       ((20000 * retried + n) // nullif(2 * n, 0)) / 100 AS retry_rate_pct,
       ((200 * tries + n) // nullif(2 * n, 0)) / 100 AS avg_transactions_per_intent
FROM totals
