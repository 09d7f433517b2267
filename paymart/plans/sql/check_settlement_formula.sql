WITH figures(settlement_id, rule, booked, expected) AS (
    SELECT settlement_id, 'fee', platform_fee, round(gross_payment_amount * 0.02, 2) FROM settlements
    UNION ALL
    SELECT settlement_id, 'tax', tax_amount, round(platform_fee * 0.18, 2) FROM settlements
    UNION ALL
    SELECT settlement_id, 'net', net_settlement_amount,
           gross_payment_amount - (refund_deductions + chargeback_deductions + platform_fee + tax_amount)
    FROM settlements
)
SELECT settlement_id, rule, booked::DECIMAL(24, 2) AS booked_amount, expected::DECIMAL(24, 2) AS expected_amount
FROM figures WHERE booked <> expected
UNION ALL
SELECT settlement_id, 'period', NULL, NULL
FROM settlements WHERE day(settlement_period_start) <> 1 OR settlement_period_end <> last_day(settlement_period_start)
