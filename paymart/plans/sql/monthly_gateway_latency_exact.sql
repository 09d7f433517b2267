WITH attempts AS (SELECT DISTINCT * FROM payment_attempts), months AS (
    SELECT gateway_provider, date_trunc('month', attempted_at)::DATE AS month_start, count(*) AS n,
           list(latency_ms ORDER BY latency_ms) AS sorted
    FROM attempts WHERE latency_ms IS NOT NULL GROUP BY 1, 2
)
SELECT gateway_provider, month_start, n AS measured_attempts, sorted[(n * 50 + 99) // 100] AS p50_latency_ms,
       sorted[(n * 95 + 99) // 100] AS p95_latency_ms, sorted[(n * 99 + 99) // 100] AS p99_latency_ms
FROM months
