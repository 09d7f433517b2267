WITH current_refunds AS (
    SELECT * FROM refunds QUALIFY row_number() OVER (PARTITION BY refund_id ORDER BY updated_at DESC) = 1
), entries(merchant_id, moment, gross, refunded, charged_back) AS (
    SELECT merchant_id, completed_at, amount, 0, 0
    FROM payment_transactions WHERE transaction_status = 'SUCCESS' AND completed_at IS NOT NULL
    UNION ALL
    SELECT merchant_id, refund_timestamp, 0, refund_amount, 0 FROM current_refunds WHERE refund_status = 'PROCESSED'
    UNION ALL
    SELECT merchant_id, settlement_period_start, 0, 0, chargeback_deductions
    FROM settlements WHERE settlement_status <> 'FAILED'
), months AS (
    SELECT merchant_id, date_trunc('month', moment)::DATE AS settlement_period_start,
           sum(gross)::DECIMAL(24, 2) AS gross_payment_amount, sum(refunded)::DECIMAL(24, 2) AS refund_deductions,
           sum(charged_back)::DECIMAL(24, 2) AS chargeback_deductions
    FROM entries GROUP BY ALL
)
SELECT *, round(gross_payment_amount * 0.02, 2)::DECIMAL(24, 2) AS platform_fee,
       round(platform_fee * 0.18, 2)::DECIMAL(24, 2) AS tax_amount,
       (gross_payment_amount - refund_deductions - chargeback_deductions - platform_fee - tax_amount)::DECIMAL(24, 2)
           AS net_settlement_amount
FROM months
