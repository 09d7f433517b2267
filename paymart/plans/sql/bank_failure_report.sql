WITH attempts AS (SELECT DISTINCT * FROM payment_attempts)
SELECT bank_name, country AS bank_country, count(*) AS total_attempts,
       count(*) FILTER (attempt_status IN ('FAILED', 'TIMEOUT')) AS failed,
       ((20000 * failed + total_attempts) // nullif(2 * total_attempts, 0)) / 100 AS failure_rate_pct
FROM attempts JOIN payment_transactions USING (transaction_id) JOIN banks USING (bank_id)
GROUP BY 1, 2
ORDER BY failure_rate_pct DESC, 1, 2
