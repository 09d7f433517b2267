WITH findings(table_name, row_key, column_name, missing_value) AS (
    SELECT 'payment_intents', payment_intent_id, 'merchant_id', merchant_id
    FROM payment_intents ANTI JOIN merchants USING (merchant_id)
    UNION ALL
    SELECT 'payment_intents', payment_intent_id, 'customer_id', customer_id
    FROM payment_intents ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'payment_transactions', transaction_id, 'payment_intent_id', payment_intent_id
    FROM payment_transactions ANTI JOIN payment_intents USING (payment_intent_id)
    UNION ALL
    SELECT 'payment_transactions', transaction_id, 'merchant_id', merchant_id
    FROM payment_transactions ANTI JOIN merchants USING (merchant_id)
    UNION ALL
    SELECT 'payment_transactions', transaction_id, 'customer_id', customer_id
    FROM payment_transactions ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'payment_transactions', transaction_id, 'payment_method_id', payment_method_id
    FROM payment_transactions ANTI JOIN payment_methods USING (payment_method_id)
    UNION ALL
    SELECT 'payment_transactions', transaction_id, 'bank_id', bank_id
    FROM payment_transactions ANTI JOIN banks USING (bank_id)
    UNION ALL
    SELECT 'payment_attempts', attempt_id, 'transaction_id', transaction_id
    FROM payment_attempts ANTI JOIN payment_transactions USING (transaction_id)
    UNION ALL
    SELECT 'payment_attempts', attempt_id, 'failure_code', failure_code
    FROM payment_attempts ANTI JOIN failure_codes USING (failure_code)
    UNION ALL
    SELECT 'refunds', refund_id, 'transaction_id', transaction_id
    FROM refunds ANTI JOIN payment_transactions USING (transaction_id)
    UNION ALL
    SELECT 'refunds', refund_id, 'merchant_id', merchant_id
    FROM refunds ANTI JOIN merchants USING (merchant_id)
    UNION ALL
    SELECT 'settlements', settlement_id, 'merchant_id', merchant_id
    FROM settlements ANTI JOIN merchants USING (merchant_id)
)
SELECT DISTINCT * FROM findings WHERE missing_value IS NOT NULL
