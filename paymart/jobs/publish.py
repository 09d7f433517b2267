"""Computing the whole metric catalogue in one run and publishing it as tables."""

from pyspark.sql import DataFrame

from paymart.operators import metrics
from paymart.operators.frames import union_by_name
from paymart.operators.star import Star
from paymart.reports import gateways, merchants, methods, platform
from paymart.session import map_concurrently

# The single-valued metrics, under the family that computes them together.
SCALAR_METRICS = {
    metrics.payment_success: ("total_payment_volume", "success_rate_pct"),
    metrics.attempt_outcomes: ("total_attempts",),
    metrics.intent_conversion: (
        "total_intents",
        "completion_rate_pct",
        "retry_rate_pct",
        "dropoff_rate_pct",
    ),
    metrics.gateway_retries: (
        "gateway_retry_rate_pct",
        "first_attempt_success_rate_pct",
    ),
    metrics.refund_rate: ("refund_rate_pct", "fraud_refund_rate_pct"),
    metrics.payouts: (
        "total_platform_revenue",
        "take_rate_pct",
        "net_payment_value",
        "avg_settlement_delay_days",
        "sla_compliance_pct",
    ),
    metrics.method_switching: ("method_switch_rate_pct",),
}

GROUPED_REPORTS = (
    platform.gmv_by_currency,
    gateways.gateway_success_and_timeouts,
    gateways.gateway_latency_percentiles,
    methods.method_preference_by_country,
    merchants.merchant_success_rate,
    merchants.merchant_refund_rate,
    merchants.risk_tier_performance,
    gateways.failure_category_distribution,
    gateways.bank_failure_report,
    gateways.retryable_failure_split,
)


def headline_metrics(star: Star) -> DataFrame:
    """One row of `metric` and `value` for each single-valued metric."""
    return union_by_name(
        family(star)
        .withColumnRenamed("total_transactions", "total_payment_volume")
        .selectExpr(*[f"double({name}) AS {name}" for name in names])
        .unpivot([], None, "metric", "value")
        for family, names in SCALAR_METRICS.items()
    )


def publish_metrics(star: Star, folder: str) -> dict[str, DataFrame]:
    """Replace the tables in `folder` with ``headline_metrics`` and the grouped reports, and return them by name."""
    reports = {
        report.__name__: report for report in (headline_metrics, *GROUPED_REPORTS)
    }

    def publish(name: str) -> DataFrame:
        rows = reports[name](star)
        rows.write.parquet(f"{folder}/{name}", mode="overwrite", compression="snappy")
        return star.spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    with star.shared():
        return dict(
            zip(reports, map_concurrently(star.spark, publish, reports), strict=True)
        )
