WITH earned AS (
    SELECT merchant_id, date_trunc('month', completed_at)::DATE AS settlement_period_start,
           sum(amount)::DECIMAL(24, 2) AS earned_gross
    FROM payment_transactions WHERE transaction_status = 'SUCCESS' AND completed_at IS NOT NULL GROUP BY 1, 2
), booked AS (
    SELECT merchant_id, date_trunc('month', settlement_period_start)::DATE AS settlement_period_start,
           sum(gross_payment_amount)::DECIMAL(24, 2) AS booked_gross
    FROM settlements WHERE settlement_status <> 'FAILED' GROUP BY 1, 2
)
SELECT *, (coalesce(booked_gross, 0) - coalesce(earned_gross, 0))::DECIMAL(24, 2) AS difference,
       CASE WHEN booked_gross IS NULL THEN 'not_booked' WHEN earned_gross IS NULL THEN 'no_transactions'
            WHEN difference = 0 THEN 'agrees' ELSE 'differs' END AS finding
FROM earned FULL JOIN booked USING (merchant_id, settlement_period_start)
