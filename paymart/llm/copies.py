"""Row numbering for duplicate rows, so that large sets of duplicates can be distributed across many tasks.

Identical rows are aggregated to counts before any shuffle, then expanded again with an index per copy. Unlike random
salting, this is deterministic across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.session import shuffle_partitions
from paymart.sources.workspace import written


def replicate_rows(counts_df: DataFrame, partition_col: str) -> DataFrame:
    """Replicate each row `count` times, replacing `count` with a zero-based `copy` index.

    Rows are exploded in two stages and repartitioned by `partition_col` and `copy` in between, so that a task generates
    only about sqrt(count) copies at a time.
    """
    chunk_size = F.ceil(F.sqrt("count"))
    copy_index = F.col("copy")
    chunks = counts_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("count") - 1, chunk_size))
    )
    chunks = chunks.repartition(
        shuffle_partitions(counts_df.sparkSession), partition_col, "copy"
    )
    return chunks.withColumn(
        "copy",
        F.explode(
            F.sequence(copy_index, F.least(copy_index + chunk_size, "count") - 1)
        ),
    ).drop("count")


def with_group_row_numbers(
    df: DataFrame, group_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Add `place`, the zero-based row number within `group_col` ordered by `order_cols`. Tied rows must be identical.

    To support groups of any size, rows are range-partitioned, and each partition's row numbers are offset by the
    group's row count in the preceding partitions.
    """
    row_counts = df.groupBy(df.columns).count()
    partitioned = written(
        row_counts.repartitionByRange(group_col, *order_cols).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    partition_sizes = partitioned.groupBy(group_col, "slice").agg(
        F.sum("count").alias("count")
    )
    partition_offset = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("slice")
    ) - F.col("count")
    row_offset = F.sum("count").over(
        Window.partitionBy(group_col, "slice").orderBy(*order_cols)
    ) - F.col("count")
    with_offsets = partitioned.join(
        partition_sizes.select(group_col, "slice", partition_offset.alias("place")),
        [group_col, "slice"],
    )
    replicated = replicate_rows(
        with_offsets.withColumn("place", F.col("place") + row_offset), "place"
    )
    return replicated.withColumn("place", F.col("place") + F.col("copy")).drop("copy")
