SELECT * EXCLUDE (created_at, updated_at), (settlement_date - settlement_period_end)::INT AS settlement_delay_days,
       strftime(settlement_date, '%Y%m%d')::INT AS date_key
FROM settlements
