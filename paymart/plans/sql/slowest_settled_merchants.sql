WITH totals AS (
    SELECT merchant_name, merchant_category, count(*) AS total_settlements, count(settlement_date) AS dated,
           sum(settlement_date - settlement_period_end) AS days, max(settlement_date - settlement_period_end) AS longest
    FROM settlements JOIN merchants USING (merchant_id) WHERE settlement_status = 'SETTLED' GROUP BY 1, 2
)
SELECT merchant_name, merchant_category, total_settlements,
       sign(days) * (((abs(days) * 20)::HUGEINT + dated) // nullif(2 * dated, 0)) / 10 AS avg_delay_days,
       longest::INT AS max_delay_days
FROM totals
ORDER BY avg_delay_days DESC NULLS LAST, 1, 2
LIMIT 10
