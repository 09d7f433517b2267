"""Incrementally upsert into the refund fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart import schema
from paymart.functions.dates import month_start
from paymart.operators.facts import FACT_COLUMNS, REFUNDS, timed_refunds
from paymart.operators.frames import union_by_name
from paymart.operators.lookups import prefilter_for_join
from paymart.operators.skew import estimate_size_bytes
from paymart.operators.versions import latest_per_key
from paymart.session import create_local_dataframe
from paymart.sources import workspace
from paymart.sources.partitioned import PartitionedTable

_COLUMNS = [*FACT_COLUMNS[REFUNDS], "updated_at", "delivery_no"]
_PARTITION_COLUMNS = ["currency", "refund_month"]


def _to_fact_rows(refunds_df: DataFrame, delivery_no: int) -> DataFrame:
    extra_columns = {
        "delivery_no": F.lit(delivery_no),
        "refund_month": month_start("refund_timestamp"),
    }
    return (
        timed_refunds(refunds_df)
        .withColumns(extra_columns)
        .select(*_COLUMNS, "refund_month")
    )


class RefundFact:
    """The refund fact table, partitioned by currency and month so a delivery rewrites only affected partitions."""

    def __init__(self, spark: SparkSession, path: str):
        fact_schema = _to_fact_rows(
            create_local_dataframe(spark, [], schema.REFUNDS.ddl), 0
        ).schema
        self._table = PartitionedTable(spark, path, fact_schema, _PARTITION_COLUMNS)

    def read(self) -> DataFrame:
        """Return one row per refund, with its `updated_at` and the `delivery_no` that last changed it."""
        return self._table.read().select(*_COLUMNS)

    def merge(self, delivery_df: DataFrame, delivery_no: int) -> int:
        """Upsert refunds that are new or have a later `updated_at` and return the number of partitions rewritten.

        Stale and replayed rows are ignored and trigger no write. A refund whose currency or month changes moves
        to its new partition; if a run is interrupted between the two partition writes, a replay completes the move.
        """
        incoming_df = _to_fact_rows(
            latest_per_key(delivery_df, ["refund_id"], ["updated_at"]), delivery_no
        )
        existing_df = prefilter_for_join(
            self._table.read().select("refund_id", "updated_at", *_PARTITION_COLUMNS),
            delivery_df,
            "refund_id",
        )
        with workspace.scratch_tables(delivery_df.sparkSession) as materialize:
            changes_df = materialize(_compute_upsert_changes(existing_df, incoming_df))
            affected_partitions = self._table.partitions_of(changes_df)
            if affected_partitions:
                deletes_df = changes_df.where("leaves").select(
                    "refund_id", "updated_at"
                )
                unchanged_df = self._table.read(affected_partitions).join(
                    deletes_df, deletes_df.columns, "left_anti"
                )
                merged_df = union_by_name(
                    [unchanged_df, changes_df.where("NOT leaves")]
                )
                self._table.replace(
                    self._table.by_folder(merged_df, estimate_size_bytes(merged_df)),
                    affected_partitions,
                )
        return len(affected_partitions)


def _compute_upsert_changes(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return the rows to insert, plus the key, version and partition of each row to delete (flagged by `leaves`)."""
    matched_df = existing_df.join(
        incoming_df.selectExpr("refund_id", "updated_at AS offered_at"), "refund_id"
    )
    latest_df = matched_df.groupBy("refund_id").agg(
        F.max("updated_at").alias("stored_at")
    )
    inserts_df = incoming_df.join(latest_df, "refund_id", "left").where(
        "stored_at IS NULL OR updated_at > stored_at"
    )
    deletes_df = matched_df.where("updated_at < offered_at")
    return union_by_name(
        [
            inserts_df.drop("stored_at").withColumn("leaves", F.lit(False)),
            deletes_df.drop("offered_at").withColumn("leaves", F.lit(True)),
        ]
    )
