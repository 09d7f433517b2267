WITH totals AS (
    SELECT method_name, count(*) AS n,
           count(*) FILTER (transaction_status = 'SUCCESS') AS successful
    FROM payment_transactions JOIN payment_methods USING (payment_method_id) GROUP BY ALL
)
SELECT method_name, n AS total_transactions, successful,
       ((20000 * successful + n) // nullif(2 * n, 0)) / 100 AS success_rate_pct
FROM totals
ORDER BY success_rate_pct DESC, method_name
