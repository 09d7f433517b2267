WITH currencies(merchant_country, local_currency) AS (
    VALUES ('United States', 'USD'), ('United Kingdom', 'GBP'), ('Germany', 'EUR'), ('India', 'INR'),
           ('Australia', 'AUD'), ('Singapore', 'SGD'), ('Japan', 'JPY')
)
SELECT settlement_id, settlement_status, net_settlement_amount,
       (settlement_date - settlement_period_end)::INT AS settlement_delay_days, merchant_name, merchant_category,
       merchant_country, risk_tier, local_currency AS merchant_currency,
       strftime(settlement_date, '%Y%m%d')::INT AS date_key, quarter(settlement_date)::INT AS quarter,
       monthname(settlement_date) AS month_name
FROM settlements JOIN merchants USING (merchant_id) LEFT JOIN currencies USING (merchant_country)
WHERE settlement_date BETWEEN '2024-06-01' AND '2025-05-31'
