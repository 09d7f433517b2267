"""Daily summaries of gateway attempts that answer any date range query without rescanning the attempts.

Counts and sums are additive. Percentiles and distinct counts are not, so each summary stores mergeable sketches:
KLL (Karnin, Lang and Liberty, 2016) for latencies and HyperLogLog for distinct customers.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.functions.numbers import percent, rounded_mean
from paymart.operators.frames import union_by_name
from paymart.operators.lookups import prefilter_for_join
from paymart.operators.metrics import LATENCY_PERCENTILES
from paymart.operators.skew import estimate_size_bytes, skew_join
from paymart.session import create_local_dataframe
from paymart.sources.partitioned import PartitionedTable
from paymart.sources.workspace import scratch_tables

# Percentile error is at most about 0.1, and distinct count error is typically 0.8%. Each sketch is under 50 kB.
LATENCY_SKETCH_SIZE = 2_048
CUSTOMER_SKETCH_BITS = 14

_KEY_COLUMNS = ["gateway_provider", "day"]
_SUMMARY_SCHEMA = """gateway_provider string, day date, total_attempts bigint, successful bigint, measured bigint,
    latency_total decimal(26,0), latencies binary, customers binary, deliveries array<int>, month int"""


class GatewaySummaries:
    """A table with one row per gateway and day, partitioned by month. Each row lists the deliveries merged into it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._table = PartitionedTable(spark, path, _SUMMARY_SCHEMA, ["month"])

    def read(self) -> DataFrame:
        """Read the stored daily summaries."""
        return self._table.read()

    def add(
        self, attempts: DataFrame, transactions: DataFrame, delivery_number: int
    ) -> int:
        """Merge a delivery into the daily summaries and return the number of summary rows inserted or updated.

        Rows are deduplicated within a delivery, but an attempt must not appear in two deliveries. Summaries that
        already include the delivery are skipped, so replays are idempotent and a retry applies only what is missing.
        """
        with scratch_tables(self.spark) as materialize:
            incoming = materialize(
                _summarise_attempts(attempts, transactions, delivery_number)
            )
            existing = self._table.read(self._table.partitions_of(incoming))
            updates = materialize(
                incoming.join(
                    existing.where(F.array_contains("deliveries", delivery_number)),
                    _KEY_COLUMNS,
                    "left_anti",
                )
            )
            if affected_months := self._table.partitions_of(updates):
                grouped = union_by_name(
                    [self._table.read(affected_months), updates]
                ).groupBy(*_KEY_COLUMNS, "month")
                merged = grouped.agg(
                    *_build_merge_aggregates(),
                    F.sort_array(F.flatten(F.collect_list("deliveries"))).alias(
                        "deliveries"
                    ),
                )
                self._table.replace(
                    self._table.by_folder(merged, estimate_size_bytes(updates)),
                    affected_months,
                )
            return updates.count()

    def over(self, ranges: Iterable[tuple[date, date]]) -> DataFrame:
        """Return metrics for each inclusive (`first_day`, `last_day`) range, per gateway with attempts in it."""
        ranges_df = create_local_dataframe(
            self.spark, set(ranges), "first_day date, last_day date"
        )
        return self._answers(ranges_df, ["first_day", "last_day"])

    def rolling(self, window_days: Sequence[int] = (7, 30)) -> DataFrame:
        """Return each gateway's metrics over trailing calendar-day windows, for every `end_date` with attempts."""
        window_lengths = F.explode(F.lit(sorted(set(window_days)))).alias("window_days")
        window_ends = self.read().select(
            "gateway_provider", F.col("day").alias("end_date"), window_lengths
        )
        ranges = window_ends.withColumns(
            {
                "first_day": F.expr("end_date - window_days + 1"),
                "last_day": F.col("end_date"),
            }
        )
        return self._answers(ranges, ["end_date", "window_days"])

    def _answers(self, ranges: DataFrame, group_columns: list[str]) -> DataFrame:
        """Aggregate metrics per gateway and range. Ranges are exploded by month to join only those months' summaries."""
        ranges = ranges.where("first_day <= last_day")
        first_month, last_month = ranges.agg(
            F.min(_to_month_key("first_day")), F.max(_to_month_key("last_day"))
        ).first()
        months_expr = "explode(sequence(trunc(first_day, 'month'), last_day, INTERVAL 1 MONTH)) AS start"
        range_months = ranges.selectExpr("*", months_expr).withColumn(
            "month", _to_month_key("start")
        )
        join_keys = [
            name
            for name in ("gateway_provider", "month")
            if name in range_months.columns
        ]
        summaries = (
            self.read()
            .where(F.col("month").between(first_month, last_month))
            .join(range_months, join_keys)
        )
        totals = (
            summaries.where("day BETWEEN first_day AND last_day")
            .groupBy("gateway_provider", *group_columns)
            .agg(*_build_merge_aggregates())
        )
        percentiles = (
            F.expr(
                f"IF(measured > 0, int(kll_sketch_get_quantile_bigint(latencies, {rank / 100}D)), NULL) AS {name}"
            )
            for name, rank in LATENCY_PERCENTILES.items()
        )
        return totals.select(
            "gateway_provider",
            *group_columns,
            "total_attempts",
            percent("successful", "total_attempts").alias("success_rate_pct"),
            rounded_mean("latency_total", "measured").alias("avg_latency_ms"),
            *percentiles,
            F.hll_sketch_estimate("customers").alias("distinct_customers"),
        )


def _to_month_key(date_column: str) -> Column:
    return F.expr(f"year({date_column}) * 100 + month({date_column})")


def _summarise_attempts(
    attempts: DataFrame, transactions: DataFrame, delivery_number: int
) -> DataFrame:
    columns = [
        "attempt_id",
        "transaction_id",
        "gateway_provider",
        "attempt_status",
        "latency_ms",
    ]
    deduplicated = attempts.select(
        *columns, F.to_date("attempted_at").alias("day")
    ).distinct()
    customer_lookup = prefilter_for_join(
        transactions.select("transaction_id", "customer_id"), attempts, "transaction_id"
    )
    # Hash the ID so that empty strings are counted; the sketch would otherwise ignore them.
    customer_hash = F.when(F.isnotnull("customer_id"), F.xxhash64("customer_id"))
    by_day = skew_join(
        deduplicated,
        customer_lookup,
        ["transaction_id"],
        "left",
        "attempt_id",
        attempts,
    ).groupBy(*_KEY_COLUMNS)
    return by_day.agg(
        F.count("*").alias("total_attempts"),
        F.expr("count_if(attempt_status = 'SUCCESS') AS successful"),
        F.count("latency_ms").alias("measured"),
        F.sum(F.col("latency_ms").cast("decimal(16,0)")).alias("latency_total"),
        F.kll_sketch_agg_bigint("latency_ms", LATENCY_SKETCH_SIZE).alias("latencies"),
        F.hll_sketch_agg(customer_hash, CUSTOMER_SKETCH_BITS).alias("customers"),
        F.lit([delivery_number]).alias("deliveries"),
        _to_month_key("day").alias("month"),
    )


def _build_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge multiple summaries into one."""
    return [
        *(
            F.sum(name).alias(name)
            for name in ("total_attempts", "successful", "measured")
        ),
        F.sum("latency_total").cast("decimal(26,0)").alias("latency_total"),
        F.kll_merge_agg_bigint("latencies", LATENCY_SKETCH_SIZE).alias("latencies"),
        F.hll_union_agg("customers").alias("customers"),
    ]
