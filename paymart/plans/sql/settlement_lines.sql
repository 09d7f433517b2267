SELECT transaction_id, merchant_id, date_trunc('month', completed_at)::DATE AS settlement_period_start,
       amount AS gross_amount, round(amount * 0.02, 2)::DECIMAL(12, 2) AS fee_amount,
       round(fee_amount * 0.18, 2)::DECIMAL(12, 2) AS tax_amount,
       (amount - fee_amount - tax_amount)::DECIMAL(12, 2) AS net_amount
FROM payment_transactions
WHERE transaction_status = 'SUCCESS' AND completed_at IS NOT NULL
