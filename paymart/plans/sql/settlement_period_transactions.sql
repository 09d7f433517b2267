SELECT settlement_id, transaction_id, merchant_id, settlement_period_start, settlement_period_end, settlement_status,
       transaction_timestamp::DATE AS transaction_date, transaction_status, amount, currency
FROM settlements JOIN payment_transactions USING (merchant_id)
WHERE transaction_timestamp::DATE BETWEEN settlement_period_start AND settlement_period_end
