WITH sizes(table_name, row_count) AS (
    SELECT table_name, row_count FROM ($star_schema_build)
    UNION ALL VALUES ('fact_transactions', 0), ('fact_attempts', 0), ('fact_refunds', 0)
)
SELECT 'row_count' AS section, table_name AS item, sum(row_count)::DOUBLE AS value FROM sizes GROUP BY 2
UNION ALL SELECT 'method_success_pct', method_name, success_rate_pct FROM ($success_rate_by_method)
UNION ALL SELECT 'gateway_avg_latency_ms', gateway_provider, avg_latency_ms FROM ($gateway_latency_summary)
UNION ALL SELECT 'top_refund_count', (row_number() OVER (ORDER BY refund_count DESC))::VARCHAR, refund_count
          FROM ($top_merchants_by_refunds)
