WITH keys(table_name, row_key, row_count, distinct_rows) AS (
    SELECT 'merchants', merchant_id, count(*), count(DISTINCT t) FROM merchants t GROUP BY 2
    UNION ALL
    SELECT 'customers', customer_id, count(*), count(DISTINCT t) FROM customers t GROUP BY 2
    UNION ALL
    SELECT 'payment_methods', payment_method_id, count(*), count(DISTINCT t) FROM payment_methods t GROUP BY 2
    UNION ALL
    SELECT 'banks', bank_id, count(*), count(DISTINCT t) FROM banks t GROUP BY 2
    UNION ALL
    SELECT 'failure_codes', failure_code, count(*), count(DISTINCT t) FROM failure_codes t GROUP BY 2
    UNION ALL
    SELECT 'payment_intents', payment_intent_id, count(*), count(DISTINCT t) FROM payment_intents t GROUP BY 2
    UNION ALL
    SELECT 'payment_transactions', transaction_id, count(*), count(DISTINCT t) FROM payment_transactions t GROUP BY 2
    UNION ALL
    SELECT 'payment_attempts', attempt_id, count(*), count(DISTINCT t) FROM payment_attempts t GROUP BY 2
    UNION ALL
    SELECT 'refunds', refund_id, count(*), count(DISTINCT t) FROM refunds t GROUP BY 2
    UNION ALL
    SELECT 'settlements', settlement_id, count(*), count(DISTINCT t) FROM settlements t GROUP BY 2
)
SELECT * FROM keys WHERE row_count > 1
