WITH current_refunds AS (
    SELECT * FROM refunds QUALIFY row_number() OVER (PARTITION BY refund_id ORDER BY updated_at DESC) = 1
), totals AS (
    SELECT count(*) AS n, count(*) FILTER (refund_reason = 'FRAUD') AS fraud,
           (SELECT count(*) FROM payment_transactions WHERE transaction_status = 'SUCCESS') AS paid
    FROM current_refunds
)
SELECT n AS total_refunds, paid AS total_successful,
       ((20000 * n + paid) // nullif(2 * paid, 0)) / 100 AS refund_rate_pct,
       ((20000 * fraud + n) // nullif(2 * n, 0)) / 100 AS fraud_refund_rate_pct
FROM totals
