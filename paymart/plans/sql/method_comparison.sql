WITH totals AS (
    SELECT method_name, count(*) AS n, count(*) FILTER (transaction_status = 'SUCCESS') AS successful,
           sum(amount) FILTER (transaction_status = 'SUCCESS') AS gmv
    FROM payment_transactions JOIN merchants USING (merchant_id) JOIN payment_methods USING (payment_method_id)
    WHERE merchant_country = 'India' AND method_name IN ('UPI', 'CREDIT_CARD') GROUP BY 1
)
SELECT method_name, n AS total_transactions, successful,
       ((20000 * successful + n) // nullif(2 * n, 0)) / 100 AS success_rate_pct,
       ((sign(gmv) * (((abs(gmv) * 200)::HUGEINT + successful) // nullif(2 * successful, 0)))::BIGINT * 0.01)
           ::DECIMAL(12, 2) AS avg_successful_amount
FROM totals
