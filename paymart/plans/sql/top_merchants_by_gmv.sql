WITH paid AS (
    SELECT * FROM payment_transactions JOIN merchants USING (merchant_id) WHERE transaction_status = 'SUCCESS'
), lists AS (
    SELECT currency, merchant_name, sum(amount) AS gmv FROM paid GROUP BY 1, 2
    UNION ALL
    SELECT 'ALL', merchant_name, sum(amount) FROM paid GROUP BY 2
)
SELECT currency, (row_number() OVER (PARTITION BY currency ORDER BY gmv DESC, merchant_name))::INT AS rank,
       merchant_name, gmv::DECIMAL(24, 2) AS gmv
FROM lists
QUALIFY rank <= 5
