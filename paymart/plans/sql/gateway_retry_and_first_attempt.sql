WITH transactions AS (
    SELECT count(DISTINCT attempt_id) AS attempts, first(attempt_status ORDER BY attempted_at, attempt_id) AS opening
    FROM payment_attempts GROUP BY transaction_id
), totals AS (
    SELECT count(*) AS n, count(*) FILTER (attempts > 1) AS retried, count(*) FILTER (opening = 'SUCCESS') AS at_once
    FROM transactions
)
SELECT n AS attempted_transactions, ((20000 * retried + n) // nullif(2 * n, 0)) / 100 AS gateway_retry_rate_pct,
       ((20000 * at_once + n) // nullif(2 * n, 0)) / 100 AS first_attempt_success_rate_pct
FROM totals
