WITH months AS (
    SELECT merchant_id, date_trunc('month', completed_at)::DATE AS settlement_period_start,
           last_day(completed_at) AS settlement_period_end, count(*) AS transaction_count,
           sum(amount)::DECIMAL(24, 2) AS gross_payment_amount
    FROM payment_transactions WHERE transaction_status = 'SUCCESS' AND completed_at IS NOT NULL GROUP BY ALL
)
SELECT 'SET' || strftime(settlement_period_start, '%Y%m')
           || if(length(merchant_id) <= 20, '_' || merchant_id, '#' || left(sha256(merchant_id), 20)) AS settlement_id,
       *, 0::DECIMAL(24, 2) AS refund_deductions, 0::DECIMAL(24, 2) AS chargeback_deductions,
       round(gross_payment_amount * 0.02, 2)::DECIMAL(24, 2) AS platform_fee,
       round(platform_fee * 0.18, 2)::DECIMAL(24, 2) AS tax_amount,
       (gross_payment_amount - platform_fee - tax_amount)::DECIMAL(24, 2) AS net_settlement_amount
FROM months
