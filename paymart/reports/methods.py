"""Reports on payment method usage and success rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions.numbers import percent
from paymart.operators import metrics
from paymart.operators.facts import TRANSACTIONS
from paymart.operators.measures import Slice
from paymart.operators.sequences import with_previous_row
from paymart.operators.star import Star


def success_rate_by_method(star: Star) -> DataFrame:
    """Return the success rate per payment method, highest first. Method IDs that share a name are combined."""
    rates = metrics.payment_success(star, Slice(["method_name"])).orderBy(
        F.desc("success_rate_pct"), "method_name"
    )
    return rates.select(
        "method_name", "total_transactions", "successful", "success_rate_pct"
    )


def method_preference_by_country(star: Star) -> DataFrame:
    """Return each payment method's share of transactions per merchant country, most used first."""
    shares = metrics.method_shares(star, Slice(["merchant_country"])).withColumnRenamed(
        "share_pct", "pct_of_country"
    )
    return shares.orderBy("merchant_country", F.desc("pct_of_country"), "method_name")


def method_comparison(star: Star, country: str, methods: Sequence[str]) -> DataFrame:
    """Return the success rate and mean successful amount for the given payment methods in one merchant country."""
    method_slice = Slice(
        ["method_name"], {"merchant_country": country, "method_name": methods}
    )
    return metrics.payment_success(star, method_slice).selectExpr(
        "method_name",
        "total_transactions",
        "successful",
        "success_rate_pct",
        "avg_transaction_value AS avg_successful_amount",
    )


def method_change_after_failure(star: Star) -> DataFrame:
    """Return retry counts and recovery rates for each pair of failed method and next method used within an intent.

    Unknown methods are reported as ``NONE``.
    """
    order_cols = ["transaction_timestamp", "transaction_id"]
    lag_cols = ["payment_method_id", "transaction_status"]
    transactions = star.rows(
        TRANSACTIONS, ["payment_intent_id", *order_cols, *lag_cols]
    )
    transitions_by_id = (
        with_previous_row(transactions, "payment_intent_id", order_cols, lag_cols)
        .where("previous.transaction_status = 'FAILED'")
        .groupBy(
            F.expr("previous.payment_method_id AS from_id"),
            F.expr("payment_method_id AS to_id"),
        )
        .agg(
            F.count("*").alias("retries"),
            F.expr("count_if(transaction_status = 'SUCCESS') AS recovered"),
        )
    )
    method_names = star.rows("dim_payment_method", ["payment_method_id", "method_name"])
    transitions = (
        transitions_by_id.join(
            method_names.toDF("from_id", "from_method"), "from_id", "left"
        )
        .join(method_names.toDF("to_id", "to_method"), "to_id", "left")
        .fillna("NONE", ["from_method", "to_method"])
        .groupBy("from_method", "to_method")
        .agg(F.sum("retries").alias("retries"), F.sum("recovered").alias("recovered"))
    )
    return transitions.withColumn(
        "from_total", F.sum("retries").over(Window.partitionBy("from_method"))
    ).select(
        *transitions.columns,
        percent("recovered", "retries").alias("recovery_rate_pct"),
        percent("retries", "from_total").alias("pct_of_from_method"),
    )


def weekend_success_rate(star: Star) -> DataFrame:
    """Return weekend and weekday success rates for dates in the date dimension."""
    rates = metrics.payment_success(star, Slice(["day_type"]))
    return rates.select("day_type", "total_transactions", "success_rate_pct")
