WITH attempts AS (SELECT DISTINCT * FROM payment_attempts), current_refunds AS (
    SELECT * FROM refunds QUALIFY row_number() OVER (PARTITION BY refund_id ORDER BY updated_at DESC) = 1
), facts(table_name, value, moment) AS (
    SELECT 'fact_transactions', amount, transaction_timestamp FROM payment_transactions
    UNION ALL SELECT 'fact_attempts', latency_ms, attempted_at FROM attempts
    UNION ALL SELECT 'fact_refunds', refund_amount, refund_timestamp FROM current_refunds
    UNION ALL SELECT 'fact_settlements', net_settlement_amount, settlement_date FROM settlements
), names(name) AS (
    VALUES ('fact_transactions'), ('fact_attempts'), ('fact_refunds'), ('fact_settlements')
)
SELECT name AS table_name, count(facts.table_name) AS row_count, sum(value)::DECIMAL(24, 2) AS control_total,
       strftime(min(moment), '%Y%m%d')::INT AS min_date_key, strftime(max(moment), '%Y%m%d')::INT AS max_date_key
FROM names LEFT JOIN facts ON name = facts.table_name
GROUP BY name
