"""Reports comparing merchants by transactions, refunds and payouts.

Merchant names are not unique. Reports without `merchant_id` combine merchants that share the same grouping key.
Rankings break ties by their grouping columns, so they are deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions.numbers import MONEY_TOTAL_TYPE, money_or_zero, percent
from paymart.operators import metrics
from paymart.operators.measures import Slice
from paymart.operators.star import Star

_NAME_AND_CATEGORY = ("merchant_name", "merchant_category")
_PER_MERCHANT = Slice(["merchant_id"])


def _success_rates(star: Star, by: Sequence[str]) -> DataFrame:
    return metrics.payment_success(star, Slice(by)).select(
        *by, "total_transactions", "successful", "success_rate_pct"
    )


def _refund_rates(star: Star, by: Sequence[str]) -> DataFrame:
    rates = (
        metrics.refund_rate(star, Slice(by))
        .where("total_successful > 0")
        .orderBy(F.desc("refund_rate_pct"), *by)
    )
    return rates.select(*by, "total_successful", "total_refunds", "refund_rate_pct")


def success_rate_by_country(star: Star) -> DataFrame:
    """Return the success rate per merchant country, highest first."""
    return _success_rates(star, ["merchant_country"]).orderBy(
        F.desc("success_rate_pct"), "merchant_country"
    )


def risk_tier_performance(star: Star) -> DataFrame:
    """Return the success rate per risk tier, highest first."""
    return (
        _success_rates(star, ["risk_tier"])
        .drop("successful")
        .orderBy(F.desc("success_rate_pct"), "risk_tier")
    )


def merchant_success_rate(star: Star) -> DataFrame:
    """Return the success rate per merchant, lowest first."""
    return (
        _success_rates(star, _NAME_AND_CATEGORY)
        .drop("successful")
        .orderBy("success_rate_pct", *_NAME_AND_CATEGORY)
    )


def worst_merchants(star: Star, n: int = 10) -> DataFrame:
    """Return the `n` merchants with the lowest success rate, with no minimum transaction count."""
    group_cols = [*_NAME_AND_CATEGORY, "merchant_country", "risk_tier"]
    return (
        _success_rates(star, group_cols)
        .drop("successful")
        .orderBy("success_rate_pct", *group_cols)
        .limit(n)
    )


def merchant_refund_rate(star: Star) -> DataFrame:
    """Return refunds per successful transaction by merchant, highest first, omitting those with no successes."""
    return _refund_rates(star, ["merchant_id", *_NAME_AND_CATEGORY])


def refund_rate_by_category(star: Star) -> DataFrame:
    """Return refunds per successful transaction by category, highest first, omitting those with no successes."""
    return _refund_rates(star, ["merchant_category"])


def fraud_refunds_by_country(star: Star) -> DataFrame:
    """Return the count and amount of fraud refunds per merchant country, largest amount first."""
    fraud_refunds = metrics.refund_volume(
        star, Slice(["merchant_country"], {"refund_reason": "FRAUD"})
    )
    totals = fraud_refunds.selectExpr(
        "merchant_country", "fraud_refunds", "total_refunded AS fraud_refund_amount"
    )
    return totals.orderBy(F.desc("fraud_refund_amount"), "merchant_country")


def top_merchants_by_refunds(star: Star, n: int = 5) -> DataFrame:
    """Return the `n` merchants with the most refunds, regardless of refund status."""
    totals = metrics.refund_volume(star, Slice(_NAME_AND_CATEGORY))
    counts = totals.selectExpr(
        *_NAME_AND_CATEGORY, "total_refunds AS refund_count", "total_refunded"
    )
    return counts.orderBy(F.desc("refund_count"), *_NAME_AND_CATEGORY).limit(n)


def top_merchants_by_gmv(star: Star, n: int = 5) -> DataFrame:
    """Return the top `n` merchant names by GMV per currency and overall (``ALL``, without currency conversion).

    Spark keeps only the top `n` rows per currency in each task before shuffling for the window ranking.
    """
    merchant_gmv = (
        metrics.gross_value(star, Slice(["currency", "merchant_name"]))
        .groupingSets(
            [["currency", "merchant_name"], ["merchant_name"]],
            "currency",
            "merchant_name",
        )
        .agg(F.sum("gmv").cast(MONEY_TOTAL_TYPE).alias("gmv"))
    )
    rank = F.row_number().over(
        Window.partitionBy("currency").orderBy(F.desc("gmv"), "merchant_name")
    )
    top_merchants = merchant_gmv.withColumn("rank", rank).where(F.col("rank") <= n)
    return top_merchants.fillna("ALL", "currency").select(
        "currency", "rank", "merchant_name", "gmv"
    )


def slowest_settled_merchants(star: Star, n: int = 10) -> DataFrame:
    """Return the `n` merchants with the longest average settlement delay."""
    delays = metrics.payouts(star, Slice(_NAME_AND_CATEGORY)).selectExpr(
        *_NAME_AND_CATEGORY,
        "total_settlements",
        "avg_settlement_delay_days AS avg_delay_days",
        "max_delay_days"
    )
    return delays.orderBy(
        F.desc_nulls_last("avg_delay_days"), *_NAME_AND_CATEGORY
    ).limit(n)


def merchant_drill_across(star: Star) -> DataFrame:
    """Return GMV and attempt count per merchant.

    The two fact tables are aggregated separately before the join to avoid fan-out, which would count each
    transaction amount once per attempt.
    """
    amounts = metrics.gross_value(star, _PER_MERCHANT).selectExpr(
        "merchant_id", "gmv AS total_amount"
    )
    attempts = metrics.attempt_outcomes(star, _PER_MERCHANT).select(
        "merchant_id", "total_attempts"
    )
    merchants = star.rows("dim_merchant", ["merchant_id", "merchant_name"])
    return merchants.join(amounts, "merchant_id").join(attempts, "merchant_id")


def merchant_health_scorecard(star: Star) -> DataFrame:
    """Return one row of payment, gateway, refund and payout metrics per merchant, including those with no activity."""
    columns_by_metric = {
        metrics.payment_success: [
            "total_transactions",
            "successful",
            "success_rate_pct",
        ],
        metrics.attempt_outcomes: ["total_attempts", "failure_rate_pct"],
        metrics.refund_volume: ["total_refunds", "fraud_refunds"],
        metrics.payouts: ["net_payment_value", "sla_compliance_pct"],
    }
    scorecard = star.rows("dim_merchant", ["merchant_id", "merchant_name", "risk_tier"])
    for metric_fn, cols in columns_by_metric.items():
        scorecard = scorecard.join(
            metric_fn(star, _PER_MERCHANT).select("merchant_id", *cols),
            "merchant_id",
            "left",
        )
    count_cols = [
        "total_transactions",
        "successful",
        "total_attempts",
        "total_refunds",
        "fraud_refunds",
    ]
    return scorecard.fillna(0, count_cols).select(
        "merchant_id",
        "merchant_name",
        "risk_tier",
        "total_transactions",
        "successful",
        "success_rate_pct",
        "total_attempts",
        F.col("failure_rate_pct").alias("attempt_failure_rate_pct"),
        "total_refunds",
        "fraud_refunds",
        percent("total_refunds", "successful").alias("refund_rate_pct"),
        money_or_zero("net_payment_value").alias("net_payment_value"),
        "sla_compliance_pct",
    )
