"""Platform-wide reports on volume, gross merchandise value (GMV) and revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.dates import month_label, month_start
from paymart.functions.numbers import MONEY_TOTAL_TYPE, money_or_zero, percent
from paymart.operators import metrics
from paymart.operators.dimensions import with_month
from paymart.operators.facts import TRANSACTIONS
from paymart.operators.frames import merge_on_keys, union_by_name
from paymart.operators.measures import Slice, distinct_sketch
from paymart.operators.star import Star
from paymart.rules import COUNTRY_CURRENCY

_CALENDAR_MONTH_COLUMNS = ("year", "month", "month_name")


def platform_volume_and_success(star: Star) -> DataFrame:
    """Return one row with the transaction, intent and gateway attempt counts and the success rate."""
    totals = merge_on_keys(
        [
            metrics.intent_volume(star),
            metrics.attempt_outcomes(star).select("total_attempts"),
        ]
    )
    return totals.selectExpr(
        "total_transactions AS total_payment_volume",
        "total_intents",
        "total_attempts",
        "success_rate_pct",
    )


def gmv_by_currency(star: Star) -> DataFrame:
    """Return GMV and mean transaction value per currency, highest GMV first."""
    return metrics.gross_value(star, Slice(["currency"])).orderBy(
        F.desc("gmv"), "currency"
    )


def country_volume_and_gmv(star: Star, country: str) -> DataFrame:
    """Return one row with the transaction count for a country's merchants and the GMV in its currency.

    GMV is filtered by currency rather than by merchant, so it scans only one partition of a materialized warehouse.
    """
    currency = COUNTRY_CURRENCY.get(country)
    volume = metrics.payment_success(star, Slice(where={"merchant_country": country}))
    gmv = metrics.gross_value(
        star, Slice(where={"currency": [currency] if currency else []})
    )
    return merge_on_keys(
        [
            volume.selectExpr("total_transactions AS transaction_count"),
            gmv.select("gmv"),
        ]
    ).select(
        F.lit(country).alias("country"),
        F.lit(currency).cast("string").alias("currency"),
        "transaction_count",
        "gmv",
    )


def platform_revenue(star: Star) -> DataFrame:
    """Return revenue, take rate and net payouts per merchant currency, plus an unconverted ``ALL`` total row.

    Unknown merchants and countries without a currency mapping are reported as ``OTHER``.
    """
    sum_cols = ["total_platform_revenue", "net_payment_value", "gross_volume"]
    per_currency = metrics.payouts(
        star, Slice(["merchant_currency"], keep_unmatched=True)
    ).select(
        F.coalesce("merchant_currency", F.lit("OTHER")).alias("currency"), *sum_cols
    )
    overall = per_currency.agg(
        *[F.sum(name).cast(MONEY_TOTAL_TYPE).alias(name) for name in sum_cols]
    )
    return union_by_name(
        [overall.withColumn("currency", F.lit("ALL")), per_currency]
    ).select(
        "currency",
        "total_platform_revenue",
        metrics.take_rate().alias("take_rate_pct"),
        "net_payment_value",
    )


def refund_rates(star: Star) -> DataFrame:
    """Return one row with refunds per successful transaction and the share of refunds due to fraud."""
    rates = metrics.refund_rate(star)
    return rates.select(
        "total_refunds", "total_successful", "refund_rate_pct", "fraud_refund_rate_pct"
    )


def settlement_timeliness(star: Star) -> DataFrame:
    """Return one row with the settlement count, mean settlement delay and SLA compliance rate."""
    return metrics.payouts(star).select(
        "total_settlements", "avg_settlement_delay_days", "sla_compliance_pct"
    )


def monthly_gmv_trend(star: Star, currency: str) -> DataFrame:
    """Return monthly GMV for one currency in date order, omitting months without GMV or outside the date dimension."""
    monthly = metrics.gross_value(
        star, Slice(_CALENDAR_MONTH_COLUMNS, {"currency": currency})
    )
    return monthly.orderBy("year", "month").select(
        "year", "month_name", F.col("gmv").alias(f"gmv_{currency.lower()}")
    )


def monthly_revenue_trend(star: Star) -> DataFrame:
    """Return fees, payouts and gross volume by payout month. Payouts outside the date dimension are excluded."""
    monthly = metrics.payouts(star, Slice(_CALENDAR_MONTH_COLUMNS)).orderBy(
        "year", "month"
    )
    return monthly.selectExpr(
        "year",
        "month_name",
        "total_platform_revenue AS platform_revenue",
        "net_payment_value AS merchant_payouts",
        "gross_volume",
    )


def monthly_metric_slices(star: Star) -> DataFrame:
    """Return key metrics by month, currency, method group and customer segment.

    Unknown method groups and segments are reported as ``NONE``. Transactions are pre-aggregated to one row per
    intent and slice, so intent and transaction counts are computed in a single pass.
    """
    dim_cols = ["method_group", "customer_segment"]
    grain = ["month_start", "currency", *dim_cols]
    columns = [
        "payment_intent_id",
        "transaction_date",
        "transaction_status",
        "amount",
        "currency",
        *dim_cols,
    ]
    per_intent = (
        star.select(TRANSACTIONS, columns, keep_unmatched=True)
        .fillna("NONE", dim_cols)
        .withColumn("month_start", month_start("transaction_date"))
        .groupBy(*grain, "payment_intent_id")
        .agg(
            F.count("*").alias("tries"),
            F.expr("count_if(transaction_status = 'SUCCESS') AS successes"),
            F.expr("sum(amount) FILTER (WHERE transaction_status = 'SUCCESS') AS paid"),
        )
    )
    totals = per_intent.groupBy(*grain).agg(
        F.sum("tries").alias("total_transactions"),
        F.count("*").alias("total_intents"),
        F.sum("successes").alias("successful"),
        F.expr("count_if(successes > 0) AS completed"),
        F.sum("paid").alias("gmv"),
    )
    return with_month(totals, "month_start").select(
        "month_start",
        "month_label",
        "currency",
        *dim_cols,
        "total_transactions",
        "total_intents",
        percent("successful", "total_transactions").alias("success_rate_pct"),
        percent("completed", "total_intents").alias("completion_rate_pct"),
        money_or_zero("gmv").alias("gmv"),
    )


def distinct_customers_estimate(star: Star) -> DataFrame:
    """Return transaction counts and approximate distinct customer counts per month and overall (period ``ALL``).

    The overall estimate merges the monthly HyperLogLog sketches, so the fact table is scanned only once.
    """
    monthly = (
        star.rows(TRANSACTIONS, ["transaction_date", "customer_id"])
        .groupBy(month_start("transaction_date").alias("month_start"))
        .agg(
            F.count("*").alias("total_transactions"),
            F.expr(distinct_sketch("customer_id").partial).alias("sketch"),
        )
    )
    overall = monthly.agg(
        F.lit("ALL").alias("period"),
        F.coalesce(F.sum("total_transactions"), F.lit(0)).alias("total_transactions"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    periods = union_by_name(
        [overall, monthly.withColumn("period", month_label("month_start"))]
    )
    return periods.select(
        "period",
        "total_transactions",
        F.hll_sketch_estimate("sketch").alias("distinct_customers"),
    )
