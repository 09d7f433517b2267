WITH totals AS (
    SELECT merchant_name, merchant_category, count(*) AS n,
           count(*) FILTER (transaction_status = 'SUCCESS') AS successful
    FROM payment_transactions JOIN merchants USING (merchant_id) GROUP BY ALL
)
SELECT merchant_name, merchant_category, n AS total_transactions,
       ((20000 * successful + n) // nullif(2 * n, 0)) / 100 AS success_rate_pct
FROM totals
ORDER BY success_rate_pct, merchant_name, merchant_category
