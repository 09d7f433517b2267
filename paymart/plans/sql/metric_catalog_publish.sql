WITH figures AS (
    FROM ($platform_volume_and_success)
    POSITIONAL JOIN (SELECT completion_rate_pct, retry_rate_pct, dropoff_rate_pct FROM ($intent_conversion_and_retries))
    POSITIONAL JOIN (SELECT * EXCLUDE (currency) FROM ($platform_revenue) WHERE currency = 'ALL')
    POSITIONAL JOIN (SELECT * EXCLUDE (attempted_transactions) FROM ($gateway_retry_and_first_attempt))
    POSITIONAL JOIN (SELECT refund_rate_pct, fraud_refund_rate_pct FROM ($refund_rates))
    POSITIONAL JOIN (SELECT * EXCLUDE (total_settlements) FROM ($settlement_timeliness))
    POSITIONAL JOIN (SELECT method_switch_rate_pct FROM ($method_switch_summary))
)
SELECT metric, value
FROM (SELECT COLUMNS(*)::DOUBLE FROM figures) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
