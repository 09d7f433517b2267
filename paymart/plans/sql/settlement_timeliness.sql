WITH totals AS (
    SELECT count(*) AS n, count(delay) AS dated, sum(delay) AS days, count(*) FILTER (delay <= 3) AS on_time
    FROM (SELECT settlement_date - settlement_period_end AS delay FROM settlements WHERE settlement_status = 'SETTLED')
)
SELECT n AS total_settlements,
       sign(days) * (((abs(days) * 20)::HUGEINT + dated) // nullif(2 * dated, 0)) / 10 AS avg_settlement_delay_days,
       ((20000 * on_time + n) // nullif(2 * n, 0)) / 100 AS sla_compliance_pct
FROM totals
