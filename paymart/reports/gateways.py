"""Reports on gateway performance and the causes of failed attempts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.dates import month_start
from paymart.functions.numbers import percent
from paymart.operators import metrics
from paymart.operators.facts import ATTEMPTS
from paymart.operators.measures import Slice
from paymart.operators.percentiles import exact_percentiles
from paymart.operators.sequences import with_previous_row
from paymart.operators.star import Star
from paymart.rules import FAILED_ATTEMPT_STATUSES

_PER_GATEWAY = Slice(["gateway_provider"])


def gateway_success_and_timeouts(star: Star) -> DataFrame:
    """Return success and timeout rates per gateway, highest success rate first."""
    rates = metrics.attempt_outcomes(star, _PER_GATEWAY).orderBy(
        F.desc("success_rate_pct"), "gateway_provider"
    )
    return rates.select(
        "gateway_provider",
        "total_attempts",
        "successful",
        "success_rate_pct",
        "timeout_rate_pct",
    )


def gateway_latency_percentiles(star: Star, exact: bool = False) -> DataFrame:
    """Return mean, p50, p95 and p99 latency per gateway, highest p95 first."""
    latencies = metrics.attempt_latency(star, _PER_GATEWAY, exact)
    return latencies.orderBy(F.desc_nulls_last("p95_latency_ms"), "gateway_provider")


def gateway_latency_summary(star: Star, exact: bool = False) -> DataFrame:
    """Return mean and p95 latency per gateway, lowest mean first."""
    latencies = metrics.attempt_latency(star, _PER_GATEWAY, exact).drop(
        "p50_latency_ms", "p99_latency_ms"
    )
    return latencies.orderBy(F.asc_nulls_last("avg_latency_ms"), "gateway_provider")


def monthly_gateway_latency_exact(star: Star) -> DataFrame:
    """Return exact latency percentiles per gateway and month, for SLA reporting."""
    attempts = star.rows(ATTEMPTS, ["gateway_provider", "attempt_date", "latency_ms"])
    attempts_with_month = attempts.withColumn(
        "month_start", month_start("attempt_date")
    )
    percentiles = exact_percentiles(
        attempts_with_month,
        ["gateway_provider", "month_start"],
        "latency_ms",
        metrics.LATENCY_PERCENTILES,
    )
    return percentiles.withColumnRenamed("measured", "measured_attempts")


def gateway_failover_paths(star: Star) -> DataFrame:
    """Return retry counts and recovery rates for each pair of failed gateway and next gateway attempted."""
    order_cols = ["attempted_at", "attempt_id"]
    lag_cols = ["gateway_provider", "attempt_status"]
    attempts = star.rows(ATTEMPTS, ["transaction_id", *order_cols, *lag_cols])
    return (
        with_previous_row(
            attempts, "transaction_id", order_cols, lag_cols, probe=star.scan(ATTEMPTS)
        )
        .where(F.col("previous.attempt_status").isin(*FAILED_ATTEMPT_STATUSES))
        .groupBy(
            F.expr("previous.gateway_provider AS from_gateway"),
            F.expr("gateway_provider AS to_gateway"),
        )
        .agg(
            F.count("*").alias("retries"),
            F.expr("count_if(attempt_status = 'SUCCESS') AS recovered"),
        )
        .withColumn("recovery_rate_pct", percent("recovered", "retries"))
    )


def failure_category_distribution(star: Star) -> DataFrame:
    """Return the distribution of failed attempts by failure category, most frequent first."""
    shares = metrics.failure_shares(star, Slice(["failure_category"]))
    return shares.orderBy(F.desc("failure_count"), "failure_category")


def retryable_failure_split(star: Star) -> DataFrame:
    """Return the count and share of retryable and non-retryable failed attempts."""
    return metrics.failure_shares(star, Slice(["is_retryable"])).withColumnRenamed(
        "pct_of_total", "pct_of_failures"
    )


def top_failure_reasons(star: Star, n: int = 10) -> DataFrame:
    """Return the `n` most frequent failure codes. Shares are relative to all failures, not just the top `n`."""
    shares = metrics.failure_shares(
        star, Slice(["failure_code", "failure_category", "failure_description"])
    )
    return shares.orderBy(F.desc("failure_count"), "failure_code").limit(n)


def bank_failure_report(star: Star) -> DataFrame:
    """Return the attempt failure rate per known bank, across all failure causes, highest first."""
    rates = metrics.attempt_outcomes(star, Slice(["bank_name", "bank_country"])).dropna(
        subset="bank_name"
    )
    ranked = rates.orderBy(F.desc("failure_rate_pct"), "bank_name", "bank_country")
    return ranked.select(
        "bank_name", "bank_country", "total_attempts", "failed", "failure_rate_pct"
    )
