"""Shared platform metric definitions that can be computed for any slice.

Each metric takes a `Star` and a `Slice` and returns the slice's grouping columns followed by related
metric columns; Spark prunes those the caller does not select. Statuses are matched exactly.
Amounts stay in each fact's original currency and are never converted, so monetary totals are meaningful
only when the slice is grouped by currency or filtered to a single currency.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions.numbers import (
    MONEY_TOTAL_TYPE,
    mean,
    mean_amount,
    percent,
    rounded_mean,
)
from paymart.operators.facts import ATTEMPTS, REFUNDS, SETTLEMENTS, TRANSACTIONS
from paymart.operators.frames import merge_on_keys
from paymart.operators.measures import (
    ALL_FACTS,
    Measure,
    Slice,
    count_in,
    count_where,
    distinct_sketch,
    first_row,
    max_of,
    min_of,
    roll_up,
    row_count,
    select_slice_rows,
    total,
    sum_for_status,
)
from paymart.operators.percentiles import exact_percentiles
from paymart.operators.star import Star
from paymart.rules import FAILED_ATTEMPT_STATUSES, PAYOUT_SLA_DAYS

LATENCY_PERCENTILES = {"p50_latency_ms": 50, "p95_latency_ms": 95, "p99_latency_ms": 99}


def payment_success(star: Star, cut: Slice = ALL_FACTS) -> DataFrame:
    """Compute transaction counts, success rate, and the gross merchandise value (GMV) and mean of successful payments."""
    totals = roll_up(
        star,
        TRANSACTIONS,
        cut,
        total_transactions=row_count(),
        successful=count_in("transaction_status", "SUCCESS"),
        gmv=sum_for_status("amount", "transaction_status", "SUCCESS"),
    )
    return totals.withColumns(
        {
            "gmv": F.col("gmv").cast(MONEY_TOTAL_TYPE),
            "success_rate_pct": percent("successful", "total_transactions"),
            "avg_transaction_value": mean_amount("gmv", "successful"),
        }
    )


def gross_value(star: Star, cut: Slice = ALL_FACTS) -> DataFrame:
    """Compute the count, GMV and mean amount of successful transactions, omitting groups that have none."""
    success_metrics = payment_success(star, cut.only("transaction_status", "SUCCESS"))
    return success_metrics.select(*cut.by, "successful", "gmv", "avg_transaction_value")


def _aggregate_by_intent(star: Star, cut: Slice, **measures: Measure) -> DataFrame:
    return roll_up(
        star,
        TRANSACTIONS,
        cut.per("payment_intent_id"),
        tries=row_count(),
        successes=count_in("transaction_status", "SUCCESS"),
        **measures,
    )


def intent_volume(star: Star, cut: Slice = ALL_FACTS) -> DataFrame:
    """Count intents with at least one transaction, and compute their transaction count and success rate."""
    totals = (
        _aggregate_by_intent(star, cut)
        .groupBy(*cut.by)
        .agg(
            F.expr("coalesce(sum(tries), 0) AS total_transactions"),
            F.count("*").alias("total_intents"),
            F.sum("successes").alias("successful"),
        )
    )
    return totals.withColumn(
        "success_rate_pct", percent("successful", "total_transactions")
    ).drop("successful")


def intent_conversion(star: Star, cut: Slice = ALL_FACTS) -> DataFrame:
    """Compute completion, drop-off and retry rates for intents with at least one transaction.

    Drop-off uses the status stored by checkout, so drop-off and completion rates may not sum to 100%.
    """
    totals = (
        _aggregate_by_intent(star, cut.per("intent_status"))
        .groupBy(*cut.by)
        .agg(
            F.count("*").alias("total_intents"),
            F.expr("count_if(successes > 0) AS completed"),
            F.expr("count_if(intent_status = 'FAILED') AS given_up"),
            F.expr("count_if(tries > 1) AS retried"),
            F.expr("sum(tries) AS all_tries"),
        )
    )
    return totals.select(
        *cut.by,
        "total_intents",
        percent("completed", "total_intents").alias("completion_rate_pct"),
        percent("given_up", "total_intents").alias("dropoff_rate_pct"),
        percent("retried", "total_intents").alias("retry_rate_pct"),
        mean("all_tries", "total_intents", 2).alias("avg_transactions_per_intent"),
    )


def method_switching(star: Star, cut: Slice = ALL_FACTS) -> DataFrame:
    """Compute the count and percentage of retried intents that used more than one payment method."""
    intents = _aggregate_by_intent(
        star,
        cut,
        lowest=min_of("payment_method_id"),
        highest=max_of("payment_method_id"),
    )
    totals = (
        intents.where("tries > 1")
        .groupBy(*cut.by)
        .agg(
            F.count("*").alias("intents_with_retries"),
            F.expr("sum(int(lowest <> highest)) AS switched_methods"),
        )
    )
    return totals.withColumn(
        "method_switch_rate_pct", percent("switched_methods", "intents_with_retries")
    )


def distinct_customers(
    star: Star, cut: Slice = ALL_FACTS, exact: bool = False
) -> DataFrame:
    """Count distinct customers with transactions. The count is approximate unless `exact` is set, which costs a shuffle."""
    if exact:
        per_customer = roll_up(
            star, TRANSACTIONS, cut.per("customer_id"), tries=row_count()
        )
        return per_customer.groupBy(*cut.by).agg(
            F.count("customer_id").alias("distinct_customers")
        )
    sketches = roll_up(star, TRANSACTIONS, cut, sketch=distinct_sketch("customer_id"))
    return sketches.select(
        *cut.by, F.hll_sketch_estimate("sketch").alias("distinct_customers")
    )


def payouts(
    star: Star, cut: Slice = ALL_FACTS, sla_days: int = PAYOUT_SLA_DAYS
) -> DataFrame:
    """Compute booked fees, take rate, net and gross amounts, and delay after period end for paid settlements.

    A settlement without a date counts as missing the `sla_days` target. Settlements have no currency column;
    slice them by `merchant_currency`.
    """
    amount_measures = {
        "total_platform_revenue": total("platform_fee"),
        "net_payment_value": total("net_settlement_amount"),
        "gross_volume": total("gross_payment_amount"),
    }
    totals = roll_up(
        star,
        SETTLEMENTS,
        cut.only("settlement_status", "SETTLED"),
        **amount_measures,
        total_settlements=row_count(),
        dated=count_where("settlement_delay_days", "IS NOT NULL"),
        on_time=count_where("settlement_delay_days", f"<= {sla_days:d}"),
        delay_days=total("settlement_delay_days"),
        max_delay_days=max_of("settlement_delay_days"),
    )
    return totals.select(
        *cut.by,
        "total_settlements",
        *[F.col(name).cast(MONEY_TOTAL_TYPE) for name in amount_measures],
        take_rate().alias("take_rate_pct"),
        mean("delay_days", "dated", 1).alias("avg_settlement_delay_days"),
        percent("on_time", "total_settlements").alias("sla_compliance_pct"),
        "max_delay_days",
    )


def take_rate() -> Column:
    """Return platform fees as a percentage of gross volume, using the totals from `payouts`."""
    return percent("total_platform_revenue", "gross_volume")


def refund_volume(star: Star, cut: Slice = ALL_FACTS) -> DataFrame:
    """Compute the count and total amount of refunds in any status, plus the fraud refund count and rate."""
    totals = roll_up(
        star,
        REFUNDS,
        cut,
        total_refunds=row_count(),
        fraud_refunds=count_in("refund_reason", "FRAUD"),
        total_refunded=total("refund_amount"),
    )
    return totals.withColumns(
        {
            "total_refunded": F.col("total_refunded").cast(MONEY_TOTAL_TYPE),
            "fraud_refund_rate_pct": percent("fraud_refunds", "total_refunds"),
        }
    )


def refund_rate(star: Star, cut: Slice = ALL_FACTS) -> DataFrame:
    """Compute refunds in any status as a percentage of successful transactions.

    Each fact table is aggregated separately to avoid join fan-out.
    """
    counts = merge_on_keys(
        [
            gross_value(star, cut).select(
                *cut.by, F.col("successful").alias("total_successful")
            ),
            refund_volume(star, cut).select(
                *cut.by, "total_refunds", "fraud_refund_rate_pct"
            ),
        ],
        cut.by,
    ).fillna(0, ["total_successful", "total_refunds"])
    return counts.withColumn(
        "refund_rate_pct", percent("total_refunds", "total_successful")
    )


def attempt_outcomes(star: Star, cut: Slice = ALL_FACTS) -> DataFrame:
    """Compute gateway attempt counts and success, failure and timeout rates. Timeouts also count as failures."""
    totals = roll_up(
        star,
        ATTEMPTS,
        cut,
        total_attempts=row_count(),
        successful=count_in("attempt_status", "SUCCESS"),
        failed=count_in("attempt_status", *FAILED_ATTEMPT_STATUSES),
        timed_out=count_in("attempt_status", "TIMEOUT"),
    )
    return totals.withColumns(
        {
            "success_rate_pct": percent("successful", "total_attempts"),
            "failure_rate_pct": percent("failed", "total_attempts"),
            "timeout_rate_pct": percent("timed_out", "total_attempts"),
        }
    )


def attempt_latency(
    star: Star, cut: Slice = ALL_FACTS, exact: bool = False
) -> DataFrame:
    """Compute mean, p50, p95 and p99 latency. Percentiles are approximate unless `exact` is set."""
    attempts = select_slice_rows(star, ATTEMPTS, cut, "latency_ms")
    totals = attempts.groupBy(*cut.by).agg(
        F.count("*").alias("total_attempts"),
        F.count("latency_ms").alias("measured"),
        F.sum("latency_ms").alias("latency_total"),
        F.percentile_approx(
            "latency_ms", [p / 100 for p in LATENCY_PERCENTILES.values()]
        ).alias("sketched"),
    )
    summary_columns = [
        *cut.by,
        "total_attempts",
        rounded_mean("latency_total", "measured").alias("avg_latency_ms"),
    ]
    if exact:
        percentiles = exact_percentiles(
            attempts, cut.by, "latency_ms", LATENCY_PERCENTILES
        )
        return merge_on_keys(
            [totals.select(*summary_columns), percentiles.drop("measured")], cut.by
        )
    return totals.select(
        *summary_columns,
        *[
            F.get("sketched", i).alias(name)
            for i, name in enumerate(LATENCY_PERCENTILES)
        ],
    )


def gateway_retries(star: Star, cut: Slice = ALL_FACTS) -> DataFrame:
    """Compute gateway retry and first-attempt success rates for transactions with at least one attempt."""
    per_transaction = roll_up(
        star,
        ATTEMPTS,
        cut.per("transaction_id"),
        lowest_id=min_of("attempt_id"),
        highest_id=max_of("attempt_id"),
        opening=first_row("attempted_at", "attempt_id", "attempt_status"),
    )
    totals = per_transaction.groupBy(*cut.by).agg(
        F.count("*").alias("attempted_transactions"),
        F.expr("count_if(lowest_id <> highest_id) AS retried"),
        F.expr("count_if(opening.attempt_status = 'SUCCESS') AS at_once"),
    )
    return totals.select(
        *cut.by,
        "attempted_transactions",
        percent("retried", "attempted_transactions").alias("gateway_retry_rate_pct"),
        percent("at_once", "attempted_transactions").alias(
            "first_attempt_success_rate_pct"
        ),
    )


def failure_shares(star: Star, cut: Slice = ALL_FACTS) -> DataFrame:
    """Count failed attempts with a known failure code and compute each group's percentage of the total."""
    failed_slice = cut.only("attempt_status", *FAILED_ATTEMPT_STATUSES)
    # Every known failure code has a non-null `is_retryable`, so matching True or False excludes only unknown codes.
    counts = roll_up(
        star,
        ATTEMPTS,
        failed_slice.only("is_retryable", True, False),
        failure_count=row_count(),
    )
    counts_with_total = counts.withColumn(
        "all_failures", counts.select(F.sum("failure_count")).scalar()
    )
    return counts_with_total.select(
        *cut.by,
        "failure_count",
        percent("failure_count", "all_failures").alias("pct_of_total"),
    )


def method_shares(star: Star, cut: Slice = ALL_FACTS) -> DataFrame:
    """Compute each payment method's transaction count and percentage share within each group."""
    counts = roll_up(
        star, TRANSACTIONS, cut.per("method_name"), transaction_count=row_count()
    )
    group_window = Window.partitionBy(
        *[name for name in cut.by if name != "method_name"]
    )
    counts_with_total = counts.withColumn(
        "group_total", F.sum("transaction_count").over(group_window)
    )
    return counts_with_total.select(
        *counts.columns, percent("transaction_count", "group_total").alias("share_pct")
    )
