WITH retried AS (
    SELECT coalesce(lag(method_name) OVER tries, 'NONE') AS from_method, coalesce(method_name, 'NONE') AS to_method,
           transaction_status
    FROM payment_transactions LEFT JOIN payment_methods USING (payment_method_id)
    WINDOW tries AS (PARTITION BY payment_intent_id ORDER BY transaction_timestamp, transaction_id)
    QUALIFY lag(transaction_status) OVER tries = 'FAILED'
), changes AS (
    SELECT from_method, to_method, count(*) AS retries, count(*) FILTER (transaction_status = 'SUCCESS') AS recovered
    FROM retried GROUP BY 1, 2
)
SELECT * EXCLUDE (n), ((20000 * recovered + retries) // nullif(2 * retries, 0)) / 100 AS recovery_rate_pct,
       ((20000 * retries + n) // nullif(2 * n, 0)) / 100 AS pct_of_from_method
FROM (SELECT *, sum(retries) OVER (PARTITION BY from_method) AS n FROM changes)
