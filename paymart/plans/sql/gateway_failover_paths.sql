WITH attempts AS (SELECT DISTINCT * FROM payment_attempts), retried AS (
    SELECT lag(gateway_provider) OVER tries AS from_gateway, gateway_provider AS to_gateway, attempt_status
    FROM attempts
    WINDOW tries AS (PARTITION BY transaction_id ORDER BY attempted_at, attempt_id)
    QUALIFY lag(attempt_status) OVER tries IN ('FAILED', 'TIMEOUT')
)
SELECT from_gateway, to_gateway, count(*) AS retries, count(*) FILTER (attempt_status = 'SUCCESS') AS recovered,
       ((20000 * recovered + retries) // nullif(2 * retries, 0)) / 100 AS recovery_rate_pct
FROM retried GROUP BY 1, 2
