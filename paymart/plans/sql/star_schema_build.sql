WITH attempts AS (SELECT DISTINCT * FROM payment_attempts), current_refunds AS (
    SELECT * FROM refunds QUALIFY row_number() OVER (PARTITION BY refund_id ORDER BY updated_at DESC) = 1
)
SELECT 'dim_merchant' AS table_name, 'ALL' AS currency, count(*) AS row_count, 9 AS column_count FROM merchants
UNION ALL SELECT 'dim_customer', 'ALL', count(*), 5 FROM customers
UNION ALL SELECT 'dim_payment_method', 'ALL', count(*), 3 FROM payment_methods
UNION ALL SELECT 'dim_bank', 'ALL', count(*), 4 FROM banks
UNION ALL SELECT 'dim_failure_code', 'ALL', count(*), 4 FROM failure_codes
UNION ALL SELECT 'dim_date', 'ALL', 365, 10
UNION ALL SELECT 'fact_settlements', 'ALL', count(*), 14 FROM settlements
UNION ALL SELECT 'fact_transactions', currency, count(*), 15 FROM payment_transactions GROUP BY 2
UNION ALL SELECT 'fact_refunds', currency, count(*), 12 FROM current_refunds GROUP BY 2
UNION ALL SELECT 'fact_attempts', coalesce(currency, 'NONE'), count(*), 15
          FROM attempts LEFT JOIN payment_transactions USING (transaction_id) GROUP BY 2
