SELECT currency, count(*) AS successful, sum(amount)::DECIMAL(24, 2) AS gmv,
       ((sign(gmv) * (((abs(gmv) * 200)::HUGEINT + successful) // nullif(2 * successful, 0)))::BIGINT * 0.01)
           ::DECIMAL(12, 2) AS avg_transaction_value
FROM payment_transactions WHERE transaction_status = 'SUCCESS'
GROUP BY 1
ORDER BY gmv DESC, currency
