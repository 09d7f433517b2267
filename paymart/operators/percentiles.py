"""Compute exact percentiles of an integer column without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_BITS = 16


def exact_percentiles(
    df: DataFrame, group_by: Sequence[str], value: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's non-null value count as `measured`, plus one column per named percentile.

    Uses the nearest-rank method without interpolation: percentile p of n values has rank ceil(n * p / 100).
    Rows are counted per value, and the counts are bucketed by the upper 16 bits of the 32-bit value.
    Cumulative sums across buckets, then within each bucket, give each value's rank. No window partition
    exceeds 65,536 rows.
    """
    value_counts = (
        df.where(F.isnotnull(value))
        .groupBy(*group_by, value)
        .agg(F.count("*").alias("_rows"))
    )
    value_counts = value_counts.withColumn("_bucket", F.shiftright(value, _BUCKET_BITS))

    group_window = Window.partitionBy(*group_by)
    buckets = value_counts.groupBy(*group_by, "_bucket").agg(
        F.sum("_rows").alias("_rows")
    )
    buckets = buckets.select(
        F.struct(*group_by, "_bucket").alias("_place"),
        (F.sum("_rows").over(group_window.orderBy("_bucket")) - F.col("_rows")).alias(
            "_below"
        ),
        F.sum("_rows").over(group_window).alias("measured"),
    )

    # Use a struct join key so the join is null-safe on the grouping columns.
    ranked_df = value_counts.withColumn("_place", F.struct(*group_by, "_bucket")).join(
        buckets, "_place"
    )
    ranked_df = ranked_df.withColumn(
        "_position",
        F.col("_below")
        + F.sum("_rows").over(Window.partitionBy("_place").orderBy(value)),
    )
    return ranked_df.groupBy(*group_by).agg(
        F.coalesce(F.max("measured"), F.lit(0)).alias("measured"),
        *[
            F.min(
                F.when(
                    F.col("_position") * 100 >= F.col("measured") * percentile,
                    F.col(value),
                )
            ).alias(name)
            for name, percentile in percentiles.items()
        ],
    )
