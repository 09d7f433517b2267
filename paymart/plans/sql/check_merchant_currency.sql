WITH currencies(merchant_country, local_currency) AS (
    VALUES ('United States', 'USD'), ('United Kingdom', 'GBP'), ('Germany', 'EUR'), ('India', 'INR'),
           ('Australia', 'AUD'), ('Singapore', 'SGD'), ('Japan', 'JPY')
)
SELECT transaction_id, merchant_id, merchant_country, currency, local_currency AS expected_currency
FROM payment_transactions JOIN merchants USING (merchant_id) LEFT JOIN currencies USING (merchant_country)
WHERE local_currency IS NULL OR currency <> local_currency
