WITH attempts AS (SELECT DISTINCT * FROM payment_attempts), current_refunds AS (
    SELECT * FROM refunds QUALIFY row_number() OVER (PARTITION BY refund_id ORDER BY updated_at DESC) = 1
), tries AS (
    SELECT merchant_id, count(*) AS tries, count(*) FILTER (transaction_status = 'SUCCESS') AS paid
    FROM payment_transactions GROUP BY 1
), gateways AS (
    SELECT merchant_id, count(*) AS calls, count(*) FILTER (attempt_status IN ('FAILED', 'TIMEOUT')) AS failed
    FROM attempts JOIN payment_transactions USING (transaction_id) GROUP BY 1
), reversals AS (
    SELECT merchant_id, count(*) AS refunded, count(*) FILTER (refund_reason = 'FRAUD') AS fraud
    FROM current_refunds GROUP BY 1
), payouts AS (
    SELECT merchant_id, count(*) AS settled, sum(net_settlement_amount) AS net,
           count(*) FILTER (settlement_date - settlement_period_end <= 3) AS on_time
    FROM settlements WHERE settlement_status = 'SETTLED' GROUP BY 1
)
SELECT merchant_id, merchant_name, risk_tier, coalesce(tries, 0) AS total_transactions, coalesce(paid, 0) AS successful,
       ((20000 * paid + tries) // nullif(2 * tries, 0)) / 100 AS success_rate_pct,
       coalesce(calls, 0) AS total_attempts,
       ((20000 * failed + calls) // nullif(2 * calls, 0)) / 100 AS attempt_failure_rate_pct,
       coalesce(refunded, 0) AS total_refunds, coalesce(fraud, 0) AS fraud_refunds,
       ((20000 * total_refunds + paid) // nullif(2 * paid, 0)) / 100 AS refund_rate_pct,
       coalesce(net, 0)::DECIMAL(24, 2) AS net_payment_value,
       ((20000 * on_time + settled) // nullif(2 * settled, 0)) / 100 AS sla_compliance_pct
FROM merchants
LEFT JOIN tries USING (merchant_id)
LEFT JOIN gateways USING (merchant_id)
LEFT JOIN reversals USING (merchant_id)
LEFT JOIN payouts USING (merchant_id)
