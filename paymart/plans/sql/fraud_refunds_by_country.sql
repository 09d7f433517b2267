WITH current_refunds AS (
    SELECT * FROM refunds QUALIFY row_number() OVER (PARTITION BY refund_id ORDER BY updated_at DESC) = 1
)
SELECT merchant_country, count(*) AS fraud_refunds, sum(refund_amount)::DECIMAL(24, 2) AS fraud_refund_amount
FROM current_refunds JOIN merchants USING (merchant_id)
WHERE refund_reason = 'FRAUD'
GROUP BY 1
ORDER BY 3 DESC, 1
