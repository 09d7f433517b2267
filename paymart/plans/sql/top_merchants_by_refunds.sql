WITH current_refunds AS (
    SELECT * FROM refunds QUALIFY row_number() OVER (PARTITION BY refund_id ORDER BY updated_at DESC) = 1
)
SELECT merchant_name, merchant_category, count(*) AS refund_count, sum(refund_amount)::DECIMAL(24, 2) AS total_refunded
FROM current_refunds JOIN merchants USING (merchant_id)
GROUP BY 1, 2
ORDER BY 3 DESC, 1, 2
LIMIT 5
