WITH totals AS (
    SELECT if(isodow(transaction_timestamp) > 5, 'Weekend', 'Weekday') AS day_type, count(*) AS n,
           count(*) FILTER (transaction_status = 'SUCCESS') AS successful
    FROM payment_transactions WHERE transaction_timestamp::DATE BETWEEN '2024-06-01' AND '2025-05-31' GROUP BY 1
)
SELECT day_type, n AS total_transactions, ((20000 * successful + n) // nullif(2 * n, 0)) / 100 AS success_rate_pct
FROM totals
