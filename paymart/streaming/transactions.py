"""Streaming jobs for transactions.

Both are order-independent aggregations. Each batch is partially aggregated by key
before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart import schema
from paymart.functions.numbers import MONEY_TOTAL_TYPE
from paymart.operators.ledger import (
    MERCHANT_MONTH_KEY,
    STANDARD_TARIFF,
    Tariff,
    monthly_gross,
    filter_settleable,
    with_payout,
)
from paymart.streaming.base import StreamJob
from paymart.streaming.keyed import KeyedTable


class IntentProgressStream(StreamJob):
    """Maintains each intent's transaction count, distinct method count, start time, latest status and first success.

    Intents have fact-table cardinality, so their partial aggregates are kept only in the output table and the query
    itself is stateless.
    """

    table = schema.PAYMENT_TRANSACTIONS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        transaction_ddl = "struct<transaction_timestamp: timestamp_ntz, transaction_id: string, transaction_status: string>"
        intents_ddl = (
            "payment_intent_id string, transaction_count bigint, methods array<string>, "
            f"first_started_at timestamp_ntz, last_try {transaction_ddl}, first_success {transaction_ddl}"
        )
        self._intents = KeyedTable(
            spark, f"{folder}/intents", intents_ddl, ["payment_intent_id"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        sort_key = F.struct(
            "transaction_timestamp", "transaction_id", "transaction_status"
        )
        partials_df = batch_df.groupBy("payment_intent_id").agg(
            F.count("*").alias("transaction_count"),
            # This set is bounded by the number of payment methods, regardless of the intent's transaction count.
            F.collect_set("payment_method_id").alias("methods"),
            F.min("transaction_timestamp").alias("first_started_at"),
            F.max(sort_key).alias("last_try"),
            F.min(F.when(F.col("transaction_status") == "SUCCESS", sort_key)).alias(
                "first_success"
            ),
        )
        self._intents.accumulate(
            partials_df,
            batch_id,
            transaction_count=F.sum,
            methods=lambda name: F.array_distinct(F.flatten(F.collect_list(name))),
            first_started_at=F.min,
            last_try=F.max,
            first_success=F.min,
        )

    def read(self) -> DataFrame:
        return self._intents.read().selectExpr(
            "payment_intent_id",
            "transaction_count",
            "bigint(size(methods)) AS distinct_methods",
            "first_started_at",
            "last_try.transaction_status AS last_status",
            "first_success.transaction_id AS successful_transaction_id",
        )


class SettlementAccrualStream(StreamJob):
    """Maintains month-to-date gross, fee, tax and net per merchant. The fee is always computed on the monthly total."""

    table = schema.PAYMENT_TRANSACTIONS
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, tariff: Tariff = STANDARD_TARIFF
    ):
        super().__init__(spark, folder)
        self._tariff = tariff
        amount_columns = (
            "gross_payment_amount",
            "platform_fee",
            "tax_amount",
            "net_settlement_amount",
        )
        amounts_ddl = ", ".join(f"{name} {MONEY_TOTAL_TYPE}" for name in amount_columns)
        balances_ddl = f"merchant_id string, settlement_period_start date, transaction_count bigint, {amounts_ddl}"
        self._balances = KeyedTable(
            spark, f"{folder}/balances", balances_ddl, MERCHANT_MONTH_KEY
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_payout(monthly_gross(filter_settleable(stream_df)), self._tariff)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._balances.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._balances.read()
