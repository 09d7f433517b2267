WITH counts AS (
    SELECT merchant_country, method_name, count(*) AS transaction_count
    FROM payment_transactions JOIN merchants USING (merchant_id) JOIN payment_methods USING (payment_method_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (n), ((20000 * transaction_count + n) // nullif(2 * n, 0)) / 100 AS pct_of_country
FROM counts JOIN (SELECT merchant_country, sum(transaction_count) AS n FROM counts GROUP BY 1) USING (merchant_country)
ORDER BY merchant_country, pct_of_country DESC, method_name
