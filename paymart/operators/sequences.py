"""Skew-tolerant lag and preceding-row counts over each key's ordered rows.

A window partitioned by key alone would sort all rows of a hot key in one task. Instead, sampled rows serve as
cut points that split the key into ranges, each with its own window partition. The row preceding a range is
the cut point itself, so no data is needed from another task.

`order_by` must be non-null and unique within a key. `probe` is a cheaper DataFrame to sample from, such as the
input before a join or deduplication; each of its rows must appear in `df`.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.operators.skew import MAX_HOT_KEYS, get_hot_key_threshold, rows_per_part

# Allows ranges of about 1/10,000 of the rows while staying small enough to embed in the query plan.
MAX_CUT_POINTS = 10_000

_MICROSECOND_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def with_previous_row(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    lag_columns: Sequence[str],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add `previous`, a struct of `lag_columns` from the key's preceding row, or null for its first row."""
    cut_points = _CutPoints(df if probe is None else probe, key, order_by, lag_columns)
    if not cut_points.count:
        return df.withColumn(
            "previous",
            F.lag(F.struct(*lag_columns)).over(
                Window.partitionBy(key).orderBy(*order_by)
            ),
        )
    previous_in_range = F.lag(F.struct(*lag_columns)).over(
        Window.partitionBy(key, "_slice").orderBy(*order_by)
    )
    boundary = cut_points.at(F.col("_slice"))
    previous_at_boundary = F.when(
        boundary.isNotNull() & boundary[key].eqNullSafe(F.col(key)),
        F.struct(*[boundary[name].alias(name) for name in lag_columns]),
    )
    sliced_df = cut_points.slice(df).withColumn("previous", previous_in_range)
    return sliced_df.select(
        *df.columns, F.coalesce("previous", previous_at_boundary).alias("previous")
    )


def with_preceding_count(
    df: DataFrame, key: str, order_by: Sequence[str], probe: DataFrame | None = None
) -> DataFrame:
    """Add `earlier_rows`, the count of preceding rows with the same key. `probe` must have exactly the same rows as `df`."""
    probe = df if probe is None else probe
    cut_points = _CutPoints(probe, key, order_by)
    if not cut_points.count:
        row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
        return df.withColumn("earlier_rows", row_number.cast("long") - 1)

    # One row per range of a hot key, so the row count is at most twice the number of cut points.
    range_counts = (
        cut_points.slice(probe.where(cut_points.is_hot)).groupBy(key, "_slice").count()
    )
    range_offset = F.sum("count").over(
        Window.partitionBy(key).orderBy("_slice")
    ) - F.col("count")
    offsets = range_counts.select(
        F.struct(key, "_slice").alias("_place"), range_offset.alias("_before")
    )

    row_number = F.row_number().over(
        Window.partitionBy(key, "_slice").orderBy(*order_by)
    )
    numbered_df = cut_points.slice(df).withColumns(
        {"_position": row_number, "_place": F.struct(key, "_slice")}
    )
    preceding_count = F.expr("coalesce(_before, 0) + _position - 1 AS earlier_rows")
    return numbered_df.join(F.broadcast(offsets), "_place", "left").select(
        *df.columns, preceding_count
    )


class _CutPoints:
    """Range boundaries sampled from hot keys, at a rate of a few rows per task.

    They are embedded in the query plan as a literal, so retried tasks use the same boundaries.
    """

    def __init__(
        self,
        probe: DataFrame,
        key: str,
        order_by: Sequence[str],
        lag_columns: Sequence[str] = (),
    ):
        self._columns = [key, *order_by, *lag_columns]
        spark = probe.sparkSession
        candidates = probe.select(*self._columns)
        total_rows = probe.count()
        sampled_rows = []
        if total_rows >= get_hot_key_threshold(spark):
            sample_df = candidates.sample(
                min(1 / rows_per_part(spark, total_rows), MAX_CUT_POINTS / total_rows),
                seed=0,
            )
            json_df = sample_df.select(
                key,
                F.to_json(F.struct("*"), _MICROSECOND_FORMAT_OPTIONS).alias("_point"),
            )
            sampled_rows = json_df.orderBy(F.xxhash64("_point")).take(MAX_CUT_POINTS)
        hot_keys = {
            value
            for value, sample_count in Counter(
                value for value, _ in sampled_rows
            ).most_common(MAX_HOT_KEYS)
            if sample_count > 1
        }
        json_points = [point for value, point in sampled_rows if value in hot_keys]

        self.count = len(json_points)
        self.is_hot = F.col(key).isin(list(hot_keys - {None})) | F.isnull(key)
        self._points = F.sort_array(
            F.from_json(
                F.lit(f"[{','.join(json_points)}]"),
                f"array<{candidates.schema.simpleString()}>",
            )
        )

    def at(self, index: Column) -> Column:
        """Return the cut point at the 1-based `index`, or null if it is out of range."""
        return F.get(self._points, index - 1)

    def slice(self, df: DataFrame) -> DataFrame:
        """Add the range index ``_slice``: for hot keys, the number of cut points before the row, found by binary search."""
        sliced_df = df.withColumns(
            {
                "_point": F.when(self.is_hot, F.struct(*self._columns)),
                "_slice": F.lit(0),
            }
        )
        for power in reversed(range(self.count.bit_length())):
            candidate_index = F.col("_slice") + 2**power
            next_index = F.when(
                self.at(candidate_index) < F.col("_point"), candidate_index
            ).otherwise(F.col("_slice"))
            sliced_df = sliced_df.withColumn("_slice", next_index)
        return sliced_df.drop("_point")
