SELECT year(settlement_date)::INT AS year, monthname(settlement_date) AS month_name,
       sum(platform_fee)::DECIMAL(24, 2) AS platform_revenue,
       sum(net_settlement_amount)::DECIMAL(24, 2) AS merchant_payouts,
       sum(gross_payment_amount)::DECIMAL(24, 2) AS gross_volume
FROM settlements
WHERE settlement_status = 'SETTLED' AND settlement_date BETWEEN '2024-06-01' AND '2025-05-31'
GROUP BY 1, 2
ORDER BY min(settlement_date)
