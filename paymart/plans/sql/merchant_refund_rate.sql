WITH current_refunds AS (
    SELECT * FROM refunds QUALIFY row_number() OVER (PARTITION BY refund_id ORDER BY updated_at DESC) = 1
), events AS (
    SELECT merchant_id, false AS is_refund FROM payment_transactions WHERE transaction_status = 'SUCCESS'
    UNION ALL
    SELECT merchant_id, true FROM current_refunds
)
SELECT merchant_id, merchant_name, merchant_category, count(*) FILTER (NOT is_refund) AS total_successful,
       count(*) FILTER (is_refund) AS total_refunds,
       ((20000 * total_refunds + total_successful) // nullif(2 * total_successful, 0)) / 100 AS refund_rate_pct
FROM events JOIN merchants USING (merchant_id)
GROUP BY merchant_id, merchant_name, merchant_category
HAVING total_successful > 0
ORDER BY refund_rate_pct DESC, 1
