SELECT coalesce(customer_segment, 'NONE') AS customer_segment, currency, count(*) AS total_transactions,
       count(*) FILTER (transaction_status = 'SUCCESS') AS successful, count(DISTINCT customer_id) AS customers,
       coalesce(sum(amount) FILTER (transaction_status = 'SUCCESS'), 0)::DECIMAL(24, 2) AS gmv
FROM payment_transactions JOIN customers USING (customer_id) JOIN payment_methods USING (payment_method_id)
WHERE method_group = 'CARD'
GROUP BY 1, 2
