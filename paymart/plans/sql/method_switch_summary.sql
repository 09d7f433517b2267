WITH totals AS (
    SELECT count(*) AS n, sum((methods > 1)::INT)::BIGINT AS switched
    FROM (
        SELECT count(*) AS tries, count(DISTINCT payment_method_id) AS methods
        FROM payment_transactions GROUP BY payment_intent_id
    )
    WHERE tries > 1
)
SELECT n AS intents_with_retries, switched AS switched_methods,
       ((20000 * switched + n) // nullif(2 * n, 0)) / 100 AS method_switch_rate_pct
FROM totals
