WITH totals AS (
    SELECT merchant_country, count(*) AS n,
           count(*) FILTER (transaction_status = 'SUCCESS') AS successful
    FROM payment_transactions JOIN merchants USING (merchant_id) GROUP BY ALL
)
SELECT merchant_country, n AS total_transactions, successful,
       ((20000 * successful + n) // nullif(2 * n, 0)) / 100 AS success_rate_pct
FROM totals
ORDER BY success_rate_pct DESC, merchant_country
