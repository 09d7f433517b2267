WITH current_refunds AS (
    SELECT * FROM refunds QUALIFY row_number() OVER (PARTITION BY refund_id ORDER BY updated_at DESC) = 1
)
SELECT * EXCLUDE (created_at, updated_at),
       date_diff('second', refund_timestamp, processed_at) AS refund_processing_time_seconds,
       refund_timestamp::DATE AS refund_date, strftime(refund_timestamp, '%Y%m%d')::INT AS date_key
FROM current_refunds
