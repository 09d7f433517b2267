"""Streaming jobs for gateway attempts, where duplicates may arrive days apart.

Tracking every ID in the state store would make state unbounded. A duplicate has the same timestamp as the original,
so these jobs deduplicate against the stored rows for the batch's dates and keep no streaming state.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart import schema
from paymart.functions.dates import hour_start, month_start
from paymart.functions.numbers import percent, rounded_mean
from paymart.operators.facts import (
    ATTEMPTS,
    FACT_COLUMNS,
    INHERITED_BY_ATTEMPTS,
    timed_attempts,
)
from paymart.operators.lookups import prefilter_for_join
from paymart.operators.skew import estimate_size_bytes, skew_join
from paymart.session import create_local_dataframe
from paymart.sources.partitioned import PartitionedTable
from paymart.sources.raw import TableSource
from paymart.streaming.base import StreamJob
from paymart.streaming.keyed import KeyedTable


class _AttemptBatch:
    """A micro-batch of attempts and its distinct attempt dates."""

    def __init__(self, batch_df: DataFrame):
        self.rows = _with_date_columns(batch_df)
        self.days: list[date] = [
            day for (day,) in self.rows.select("attempt_date").distinct().collect()
        ]

    def on_same_days(self, table: PartitionedTable) -> DataFrame:
        """Read the stored rows for the batch's dates. The last partition column of `table` must be the month."""
        months = {day.replace(day=1).isoformat() for day in self.days}
        stored_df = table.read(
            {partition for partition in table.partitions() if partition[-1] in months}
        )
        date_literals = ", ".join(f"DATE '{day}'" for day in self.days)
        return stored_df.where(f"attempt_date IN ({date_literals or 'NULL'})")

    def not_among(self, stored_df: DataFrame) -> DataFrame:
        """Return the deduplicated attempts that are not already in `stored_df`."""
        stored_ids_df = prefilter_for_join(
            stored_df.select("attempt_id"), self.rows, "attempt_id"
        ).distinct()
        return self.rows.dropDuplicates(["attempt_id"]).join(
            stored_ids_df, "attempt_id", "left_anti"
        )


def _with_date_columns(attempts_df: DataFrame) -> DataFrame:
    return timed_attempts(attempts_df.drop("created_at")).withColumn(
        "attempt_month", month_start("attempt_date")
    )


class AttemptFactStream(StreamJob):
    """Maintains the attempts fact table, partitioned by currency and month.

    Each batch is joined to the transactions in `source` at processing time. Writes are idempotent: a replayed batch
    appends only the rows that are still missing.
    """

    table = schema.PAYMENT_ATTEMPTS

    def __init__(self, spark: SparkSession, folder: str, source: TableSource):
        super().__init__(spark, folder)
        self._source = source
        empty_df = _with_date_columns(
            create_local_dataframe(spark, [], self.table.ddl)
        ).join(self._transactions(), "transaction_id")
        fact_schema = empty_df.select(*FACT_COLUMNS[ATTEMPTS], "attempt_month").schema
        self._fact = PartitionedTable(
            spark, f"{folder}/{ATTEMPTS}", fact_schema, ["currency", "attempt_month"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        attempts = _AttemptBatch(batch_df)
        if not attempts.days:
            return
        new_df = attempts.not_among(attempts.on_same_days(self._fact))
        transactions_df = prefilter_for_join(
            self._transactions(), batch_df, "transaction_id"
        )
        facts_df = skew_join(
            new_df,
            transactions_df,
            ["transaction_id"],
            "left",
            "attempt_id",
            probe=batch_df,
        )
        self._fact.append(self._fact.by_folder(facts_df, estimate_size_bytes(batch_df)))

    def read(self) -> DataFrame:
        return self._fact.read().select(*FACT_COLUMNS[ATTEMPTS])

    def _transactions(self) -> DataFrame:
        return self._source.read(schema.PAYMENT_TRANSACTIONS).select(
            "transaction_id", *INHERITED_BY_ATTEMPTS
        )


class GatewayHealthStream(StreamJob):
    """Maintains hourly success rate, timeout rate and latency per gateway. Late rows count in their event-time hour."""

    table = schema.PAYMENT_ATTEMPTS

    _HOUR = ("gateway_provider", "hour_start")
    _SUMS = {
        "total_attempts": "count(*)",
        "successful": "count_if(attempt_status = 'SUCCESS')",
        "timed_out": "count_if(attempt_status = 'TIMEOUT')",
        "measured": "count(latency_ms)",
        "latency_total": "sum(latency_ms)",
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        sums_ddl = ", ".join(f"{name} bigint" for name in self._SUMS)
        hourly_ddl = f"gateway_provider string, hour_start timestamp_ntz, {sums_ddl}, max_latency_ms int"
        self._hours = KeyedTable(
            spark, f"{folder}/hours", hourly_ddl, ["hour_start", "gateway_provider"]
        )
        seen_ddl = (
            "attempt_id string, attempt_date date, batch_id bigint, attempt_month date"
        )
        self._seen = PartitionedTable(
            spark, f"{folder}/seen", seen_ddl, ["attempt_month"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.drop("transaction_id", "failure_code", "created_at")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        attempts = _AttemptBatch(batch_df)
        # Deduplicate against earlier batches only, so a replayed batch produces the same metrics.
        new_df = attempts.not_among(
            attempts.on_same_days(self._seen).where(F.col("batch_id") < batch_id)
        ).persist()
        try:
            partials_df = new_df.groupBy(
                "gateway_provider", hour_start("attempted_at").alias("hour_start")
            ).agg(
                *[
                    F.expr(f"{agg_expr} AS {name}")
                    for name, agg_expr in self._SUMS.items()
                ],
                F.max("latency_ms").alias("max_latency_ms"),
            )
            self._hours.accumulate(
                partials_df,
                batch_id,
                **dict.fromkeys(self._SUMS, F.sum),
                max_latency_ms=F.max,
            )
            self._seen.append(
                new_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
            )
        finally:
            new_df.unpersist()

    def read(self) -> DataFrame:
        return self._hours.read().select(
            *self._HOUR,
            "total_attempts",
            percent("successful", "total_attempts").alias("success_rate_pct"),
            percent("timed_out", "total_attempts").alias("timeout_rate_pct"),
            rounded_mean("latency_total", "measured").alias("avg_latency_ms"),
            "max_latency_ms",
        )
