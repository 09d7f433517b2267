WITH attempts AS (SELECT DISTINCT * FROM payment_attempts), totals AS (
    SELECT gateway_provider, count(*) AS total_attempts, count(latency_ms) AS n, sum(latency_ms) AS total,
           list(latency_ms ORDER BY latency_ms NULLS LAST) AS sorted
    FROM attempts GROUP BY 1
)
SELECT gateway_provider, total_attempts,
       (sign(total) * (((abs(total) * 2)::HUGEINT + n) // nullif(2 * n, 0)))::BIGINT AS avg_latency_ms,
       sorted[(n * 95 + 99) // 100] AS p95_latency_ms
FROM totals
ORDER BY avg_latency_ms NULLS LAST, gateway_provider
