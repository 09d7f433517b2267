WITH currencies(merchant_country, local_currency) AS (
    VALUES ('United States', 'USD'), ('United Kingdom', 'GBP'), ('Germany', 'EUR'), ('India', 'INR'),
           ('Australia', 'AUD'), ('Singapore', 'SGD'), ('Japan', 'JPY')
), totals AS (
    SELECT if(grouping(local_currency) = 1, 'ALL', coalesce(local_currency, 'OTHER')) AS currency,
           sum(platform_fee) AS fee, sum(net_settlement_amount) AS net,
           (sum(gross_payment_amount) * 100)::HUGEINT AS cents
    FROM settlements LEFT JOIN merchants USING (merchant_id) LEFT JOIN currencies USING (merchant_country)
    WHERE settlement_status = 'SETTLED'
    GROUP BY ROLLUP (local_currency)
)
SELECT currency, fee::DECIMAL(24, 2) AS total_platform_revenue,
       sign(fee) * sign(cents) * (((abs(fee) * 2000000)::HUGEINT + abs(cents)) // nullif(2 * abs(cents), 0)) / 100
           AS take_rate_pct,
       net::DECIMAL(24, 2) AS net_payment_value
FROM totals
