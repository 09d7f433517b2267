"""Data skew utilities: size estimation, hot key detection and salted joins.

A single merchant, or the sentinel transaction used for health checks, can account for a large share of
a fact table. Hot key detection only affects how rows are partitioned, never the result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paymart.session import shuffle_partitions, create_local_dataframe

# Minimum row count for a key to be considered hot. The session config overrides the default.
HOT_KEY_ROWS_SETTING = "spark.paymart.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Keys outside the top 1,000 each account for under 0.1% of the rows and are not salted.
MAX_HOT_KEYS = 1_000

_SAMPLED_ROWS_PER_HOT_KEY = 100
_PARTS_PER_TASK = 4
_MIN_BYTES_PER_TASK = 128 * 2**10
_BYTES_PER_SPLIT = 128 * 2**20


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without triggering a Spark job."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the session's broadcast join threshold."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(frame) <= threshold


def spread(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition a small table across cores for CPU-intensive work. Large tables already have enough input splits."""
    size_bytes = estimate_size_bytes(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        rows.repartition(num_partitions, *key)
        if num_partitions > 1 and size_bytes < num_cores * _BYTES_PER_SPLIT
        else rows
    )


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count for a key to be considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def rows_per_part(spark: SparkSession, total_rows: float) -> float:
    """Return the target row count per salt bucket, aiming for a few buckets per task while avoiding tiny ones."""
    return max(
        max(get_hot_key_threshold(spark), total_rows / shuffle_partitions(spark))
        / _PARTS_PER_TASK,
        1,
    )


class HotKeys:
    """The most frequent values of a key column, including null, estimated by sampling only that column."""

    def __init__(self, rows: DataFrame, key: str):
        self.key = key
        self._spark = rows.sparkSession
        self._key_type = rows.schema[key].dataType
        threshold = get_hot_key_threshold(self._spark)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        sample_counts = rows.select(key).sample(fraction, seed=0).groupBy(key).count()
        top_keys = (
            sample_counts.where(F.col("count") >= threshold * fraction)
            .orderBy(F.desc("count"))
            .take(MAX_HOT_KEYS)
        )
        estimated_counts = {value: count / fraction for value, count in top_keys}
        bucket_size = rows_per_part(self._spark, sum(estimated_counts.values()))
        self.parts = {
            value: math.ceil(count / bucket_size)
            for value, count in estimated_counts.items()
            if count > bucket_size
        }

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add a ``_parts`` column with the number of salt buckets for the row's key, or null if it is not hot."""
        schema = StructType().add("_hot_key", self._key_type).add("_parts", "integer")
        hot_keys_df = F.broadcast(
            create_local_dataframe(self._spark, self.parts.items(), schema)
        )
        return rows.join(
            hot_keys_df, F.col(self.key).eqNullSafe(F.col("_hot_key")), "left"
        ).drop("_hot_key")


def _distinct_by(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop exact duplicates, partitioning and sorting by `key` so that a join on it can reuse the shuffle."""
    dedup_window = Window.partitionBy(
        *key, *(name for name in rows.columns if name not in key)
    ).orderBy(F.lit(0))
    return (
        rows.repartition(*key)
        .withColumn("_copy", F.row_number().over(dedup_window))
        .where("_copy = 1")
        .drop("_copy")
    )


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    id_col: str,
    probe: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Perform ``facts.join(lookup, on, how)``, handling skew in the first join key of `facts`.

    If a side is small enough, Spark broadcasts it and skew is not a problem. Otherwise, fact rows with a
    hot key are salted by a hash of `id_col`, and the matching lookup rows are replicated to every salt bucket.
    `probe` is a cheaper DataFrame to sample with the same key distribution, such as the facts before other joins.
    `how` is ``inner``, ``left``, ``left_semi``, ``left_anti`` or ``right``.
    If `distinct` is set, fact rows are deduplicated. In a shuffle join, this adds no extra shuffle.
    """
    broadcast_candidates = {"inner": [lookup, facts], "right": [facts]}.get(
        how, [lookup]
    )
    if any(map(fits_broadcast, broadcast_candidates)):
        return (facts.distinct() if distinct else facts).join(lookup, list(on), how)
    if how == "right" and (probe is not None or len(on) > 1):
        raise ValueError("a right join takes one join column and no probe")
    hot_keys = HotKeys(facts if probe is None else probe, on[0])
    if not hot_keys.parts:
        return (_distinct_by(facts, on) if distinct else facts).join(
            lookup, list(on), how
        )

    num_buckets = F.coalesce("_parts", F.lit(1))
    salted_facts = (
        hot_keys.mark(facts)
        .withColumn("_salt", F.pmod(F.xxhash64(id_col), num_buckets).cast("int"))
        .drop("_parts")
    )
    num_replicas = F.when(F.isnull(on[0]), 1).otherwise(num_buckets)
    salted_lookup = hot_keys.mark(lookup).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_replicas - 1))
    )
    joined = (
        _distinct_by(salted_facts, [*on, "_salt"]) if distinct else salted_facts
    ).join(salted_lookup, [*on, "_salt"], how)
    if how == "right":
        # Hot keys are known to exist in the facts, so unmatched lookup replicas are salting artifacts. Drop them.
        joined = joined.where(F.isnotnull(id_col) | (num_replicas == 1))
    return joined.drop("_salt", "_parts")
