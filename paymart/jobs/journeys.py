"""The payment journey fact: each checkout's progress through transactions, attempts, payment, refund and payout."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.dates import month_start
from paymart.jobs.warehouse import Warehouse
from paymart.operators.facts import ATTEMPTS, REFUNDS, SETTLEMENTS, TRANSACTIONS
from paymart.operators.ledger import explode_periods_by_month
from paymart.operators.skew import skew_join
from paymart.operators.star import Star
from paymart.sources import catalog

JOURNEYS = "fact_payment_journeys"

_STAGE_SQL = """CASE
    WHEN refund_raised_at IS NOT NULL THEN 'refunded'
    WHEN payout_date IS NOT NULL THEN 'paid_out'
    WHEN successful_transaction_id IS NOT NULL THEN 'paid'
    WHEN attempt_count > 0 THEN 'attempted'
    WHEN transaction_count > 0 THEN 'started'
    ELSE 'created' END"""


def build_payment_journeys(intents: DataFrame, star: Star) -> DataFrame:
    """Return one row per payment intent with the furthest `stage` it reached, including intents with no transactions.

    The payment time, earliest processed refund and earliest payout all come from the intent's first successful
    transaction. Attempts and refunds are pre-aggregated to one row per transaction before joining.
    """
    columns = [
        "transaction_id",
        "payment_intent_id",
        "merchant_id",
        "transaction_timestamp",
        "completed_at",
    ]
    transactions = star.rows(
        TRANSACTIONS, [*columns, "transaction_status = 'SUCCESS' AS is_success"]
    )
    transactions = transactions.withColumn(
        "day", F.when(F.col("is_success"), F.to_date("completed_at"))
    )
    attempt_counts = (
        star.rows(ATTEMPTS, ["transaction_id"])
        .groupBy("transaction_id")
        .agg(F.count("*").alias("calls"))
    )
    refunds = star.rows(
        REFUNDS, ["transaction_id", "refund_status", "refund_timestamp"]
    )
    processed_refunds = refunds.where("refund_status = 'PROCESSED'").groupBy(
        "transaction_id"
    )
    enriched_transactions = (
        skew_join(
            transactions,
            _get_payout_dates(transactions, star),
            ["merchant_id", "day"],
            "left",
            "transaction_id",
        )
        .join(attempt_counts, "transaction_id", "left")
        .join(
            processed_refunds.agg(F.min("refund_timestamp").alias("refund_raised_at")),
            "transaction_id",
            "left",
        )
    )

    payment_columns = [
        F.col("transaction_id").alias("successful_transaction_id"),
        F.col("completed_at").alias("paid_at"),
    ]
    success_struct = F.struct(
        "transaction_timestamp", *payment_columns, "refund_raised_at", "payout_date"
    )
    by_intent = enriched_transactions.groupBy("payment_intent_id").agg(
        F.count("*").alias("transaction_count"),
        F.sum("calls").alias("attempt_count"),
        F.min(F.when(F.col("is_success"), success_struct)).alias("success"),
    )
    checkouts = intents.select("payment_intent_id", "merchant_id", "currency")
    journeys = (
        checkouts.join(by_intent, "payment_intent_id", "left")
        .fillna(0)
        .select("*", "success.*")
    )
    return journeys.drop("success", "transaction_timestamp").withColumn(
        "stage", F.expr(_STAGE_SQL)
    )


def write_journeys(intents: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite and register the journey fact table, partitioned by currency, and return the stored table."""
    journeys = build_payment_journeys(intents, warehouse.star)
    catalog.write_curated(
        journeys, warehouse.path(JOURNEYS), ["currency"], expected_rows=intents.count()
    )
    warehouse.register([JOURNEYS])
    return warehouse.star.scan(JOURNEYS).select(journeys.columns)


def _get_payout_dates(transactions: DataFrame, star: Star) -> DataFrame:
    """Return the earliest payout date per merchant and payment `day`, among settled periods that cover that day."""
    payment_days = (
        transactions.where("day IS NOT NULL")
        .select("merchant_id", month_start("day").alias("month"), "day")
        .distinct()
    )
    period_columns = ["settlement_period_start", "settlement_period_end"]
    settlements = star.rows(
        SETTLEMENTS,
        [
            "settlement_id",
            "merchant_id",
            *period_columns,
            "settlement_date",
            "settlement_status",
        ],
    )
    date_range = transactions.agg(F.min("day"), F.max("day")).first()
    periods = explode_periods_by_month(
        settlements.where("settlement_status = 'SETTLED'"), *date_range
    )
    matching_periods = skew_join(
        periods,
        payment_days,
        ["merchant_id", "month"],
        "inner",
        "settlement_id",
        probe=settlements,
    )
    matching_periods = matching_periods.where(
        "day BETWEEN settlement_period_start AND settlement_period_end"
    )
    return matching_periods.groupBy("merchant_id", "day").agg(
        F.min("settlement_date").alias("payout_date")
    )
