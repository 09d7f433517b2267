WITH currencies(merchant_country, local_currency) AS (
    VALUES ('United States', 'USD'), ('United Kingdom', 'GBP'), ('Germany', 'EUR'), ('India', 'INR'),
           ('Australia', 'AUD'), ('Singapore', 'SGD'), ('Japan', 'JPY')
)
SELECT merchant_id, merchant_country, local_currency AS currency
FROM merchants LEFT JOIN currencies USING (merchant_country)
