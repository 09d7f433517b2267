WITH current_refunds AS (
    SELECT * FROM refunds QUALIFY row_number() OVER (PARTITION BY refund_id ORDER BY updated_at DESC) = 1
)
SELECT refund_id, refund_amount, refund_status, refund_reason, refund_timestamp, currency, merchant_name,
       merchant_category, merchant_country, risk_tier, strftime(refund_timestamp, '%Y%m%d')::INT AS date_key,
       quarter(refund_timestamp)::INT AS quarter, monthname(refund_timestamp) AS month_name
FROM current_refunds JOIN merchants USING (merchant_id)
WHERE refund_timestamp::DATE BETWEEN '2024-06-01' AND '2025-05-31'
