WITH slices AS (
    SELECT date_trunc('month', transaction_timestamp)::DATE AS month_start,
           strftime(transaction_timestamp, '%Y-%m') AS month_label, currency,
           coalesce(method_group, 'NONE') AS method_group, coalesce(customer_segment, 'NONE') AS customer_segment,
           count(*) AS n, count(DISTINCT payment_intent_id) AS intents,
           count(*) FILTER (transaction_status = 'SUCCESS') AS successful,
           count(DISTINCT payment_intent_id) FILTER (transaction_status = 'SUCCESS') AS paid,
           sum(amount) FILTER (transaction_status = 'SUCCESS') AS gmv
    FROM payment_transactions
    LEFT JOIN payment_methods USING (payment_method_id)
    LEFT JOIN customers USING (customer_id)
    GROUP BY 1, 2, 3, 4, 5
)
SELECT month_start, month_label, currency, method_group, customer_segment, n AS total_transactions,
       intents AS total_intents, ((20000 * successful + n) // nullif(2 * n, 0)) / 100 AS success_rate_pct,
       ((20000 * paid + intents) // nullif(2 * intents, 0)) / 100 AS completion_rate_pct,
       coalesce(gmv, 0)::DECIMAL(24, 2) AS gmv
FROM slices
