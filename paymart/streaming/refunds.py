"""Streaming totals over refund updates, where a newer row supersedes an older one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart import schema
from paymart.functions.numbers import AMOUNT_TYPE, MONEY_TOTAL_TYPE
from paymart.operators.frames import union_by_name
from paymart.operators.versions import latest_per_key
from paymart.streaming.base import StreamJob
from paymart.streaming.keyed import KeyedTable

_GROUP_KEY = ("currency", "refund_status")
_STATE_SCHEMA = f"struct<currency: string, refund_status: string, refund_amount: {AMOUNT_TYPE}, refund_reason: string>"

# A single refund's contribution to each metric of its group.
_METRIC_EXPRS = {
    "refund_count": "1",
    "refund_amount": "refund_amount",
    "fraud_refunds": "int(refund_reason <=> 'FRAUD')",
}


def _compute_deltas(transitions_df: DataFrame) -> DataFrame:
    """Compute per-group metric deltas by adding each refund's `state` and retracting its `old_state`, if any."""
    signed_df = (
        transitions_df.selectExpr("stack(2, state, 1, old_state, -1) AS (side, sign)")
        .dropna()
        .select("side.*", "sign")
    )
    return signed_df.groupBy(*_GROUP_KEY).agg(
        *(
            F.expr(f"sum(sign * {expr}) AS {name}")
            for name, expr in _METRIC_EXPRS.items()
        )
    )


class RefundTotalsStream(StreamJob):
    """Maintains refund counts and amounts per currency and status.

    Streaming aggregations do not support retractions, so the job stores each refund's latest state and adjusts the
    totals by the difference between the old and new states of the refunds updated in each batch.
    """

    table = schema.REFUNDS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        states_ddl = (
            f"refund_id string, updated_at timestamp_ntz, state {_STATE_SCHEMA}"
        )
        self._refunds = KeyedTable(
            spark, f"{folder}/refunds", states_ddl, ["refund_id"]
        )
        metrics_ddl = f"refund_count bigint, refund_amount {MONEY_TOTAL_TYPE}, fraud_refunds bigint"
        totals_ddl = f"currency string, refund_status string, {metrics_ddl}"
        self._totals = KeyedTable(spark, f"{folder}/totals", totals_ddl, _GROUP_KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        state = F.struct(*_GROUP_KEY, "refund_amount", "refund_reason")
        return stream_df.select("refund_id", "updated_at", state.alias("state"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_and_update_totals(
            stored_df: DataFrame, updates_df: DataFrame
        ) -> DataFrame:
            previous_df = stored_df.selectExpr(
                "refund_id", "updated_at AS known_at", "state AS old_state"
            )
            transitions_df = updates_df.join(previous_df, "refund_id", "left").where(
                "known_at IS NULL OR updated_at > known_at"
            )
            self._totals.accumulate(
                _compute_deltas(transitions_df),
                batch_id,
                **dict.fromkeys(_METRIC_EXPRS, F.sum),
            )
            return latest_per_key(
                union_by_name([stored_df, updates_df]), ["refund_id"], ["updated_at"]
            )

        self._refunds.update(
            latest_per_key(batch_df, ["refund_id"], ["updated_at"]),
            batch_id,
            merge_and_update_totals,
        )

    def read(self) -> DataFrame:
        return self._totals.read().where("refund_count > 0")
