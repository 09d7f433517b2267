WITH attempts AS (SELECT DISTINCT * FROM payment_attempts), totals AS (
    SELECT gateway_provider, count(*) AS n, count(*) FILTER (attempt_status = 'SUCCESS') AS successful,
           count(*) FILTER (attempt_status = 'TIMEOUT') AS timeouts
    FROM attempts GROUP BY 1
)
SELECT gateway_provider, n AS total_attempts, successful,
       ((20000 * successful + n) // nullif(2 * n, 0)) / 100 AS success_rate_pct,
       ((20000 * timeouts + n) // nullif(2 * n, 0)) / 100 AS timeout_rate_pct
FROM totals
ORDER BY success_rate_pct DESC, gateway_provider
