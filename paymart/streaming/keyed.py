"""A copy-on-write keyed table on plain Parquet, where streaming updates rewrite only the affected key ranges."""

import math
from bisect import bisect_left
from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paymart.operators.frames import union_by_name
from paymart.operators.lookups import range_index
from paymart.session import create_local_dataframe
from paymart.sources import files

# A range is split when it would grow beyond this many rows. The session setting overrides the default.
RANGE_ROWS_SETTING = "spark.paymart.rangeRows"
DEFAULT_RANGE_ROWS = 1_000_000

_RANGES_FILE = "_ranges.json"
_COMPLETE = "_COMPLETE"


class KeyRange(NamedTuple):
    """Manifest entry for the file holding keys from `low` up to the next range's lower bound."""

    low: str
    file: str
    rows: int


class KeyedTable:
    """A table with one row per `key`, range-partitioned into files by the first key column.

    Batch IDs must be consecutive from 0. Each batch writes a directory with new versions of the affected ranges and a
    manifest of all current files. A marker file commits the batch, and a replayed batch is rebuilt from the previous
    one. Files not referenced by the last two manifests are no longer read and can be deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: str, key: Sequence[str]
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.schema = StructType.fromDDL(columns)

    def read(self) -> DataFrame:
        """Return the rows as of the last committed batch."""

        def is_uncommitted(batch_id: int) -> bool:
            return not files.exists(self.spark, f"{self._folder(batch_id)}/{_COMPLETE}")

        upper_bound = next(2**power for power in range(64) if is_uncommitted(2**power))
        return self._rows_of(
            self._ranges(bisect_left(range(upper_bound), True, key=is_uncommitted) - 1)
        )

    def update(
        self,
        changes_df: DataFrame,
        batch_id: int,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the ranges affected by `changes_df`, applying `merge` to their stored rows and the changes."""
        ranges = self._ranges(batch_id - 1)
        batch_dir = self._folder(batch_id)
        range_key = F.col(self.key[0]).cast("string")
        range_id = range_index(
            range_key, [key_range.low for key_range in ranges[1:]], "string"
        ).alias("range")
        changes_df = changes_df.persist()
        try:
            change_counts = dict(changes_df.groupBy(range_id).count().collect())
            affected = {index: ranges[index] for index in change_counts if ranges}
            sizes = {
                index: count + (affected[index].rows if ranges else 0)
                for index, count in change_counts.items()
            }
            merged_df = (
                merge(self._rows_of(list(affected.values())), changes_df)
                .to(self.schema)
                .select("*", range_id)
            )
            writer = self._by_range(merged_df, sizes, range_key).write.option(
                "partitionOverwriteMode", "static"
            )
            writer.option("maxRecordsPerFile", 0).parquet(
                batch_dir, "overwrite", "range", compression="snappy"
            )
        finally:
            changes_df.unpersist()
        file_col = F.substring_index("_metadata.file_path", "/", -3).alias("file")
        stats_df = (
            self.spark.read.schema(self.schema)
            .parquet(batch_dir)
            .groupBy(file_col)
            .agg(F.min(range_key), F.count("*"))
        )
        current_ranges = [
            key_range for index, key_range in enumerate(ranges) if index not in affected
        ]
        current_ranges += [
            KeyRange(low, unquote(name), count)
            for name, low, count in stats_df.collect()
        ]
        files.write_json(
            self.spark,
            f"{batch_dir}/{_RANGES_FILE}",
            {"ranges": sorted(current_ranges)},
        )
        files.write_json(self.spark, f"{batch_dir}/{_COMPLETE}", {})

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. `df` must have one row per key."""
        self.update(
            df,
            batch_id,
            lambda stored_df, new_df: union_by_name(
                [stored_df.join(new_df, self.key, "left_anti"), new_df]
            ),
        )

    def accumulate(
        self,
        partials_df: DataFrame,
        batch_id: int,
        **agg_funcs: Callable[[str], Column],
    ) -> None:
        """Merge a batch's partial aggregates into the stored ones, using a function per column such as sum or max."""
        agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
        self.update(
            partials_df,
            batch_id,
            lambda stored_df, new_df: union_by_name([stored_df, new_df])
            .groupBy(*self.key)
            .agg(*agg_exprs),
        )

    def _by_range(
        self, df: DataFrame, sizes: dict[int, int], range_key: Column
    ) -> DataFrame:
        """Repartition to one partition per range, splitting oversized ranges into partitions of half the row limit."""
        max_rows = int(self.spark.conf.get(RANGE_ROWS_SETTING, str(DEFAULT_RANGE_ROWS)))
        is_oversized = F.col("range").isin(
            [index for index, size in sizes.items() if size > max_rows]
        )
        num_partitions = sum(
            math.ceil(2 * size / max_rows) if size > max_rows else 1
            for size in sizes.values()
        )
        return df.repartitionByRange(
            max(num_partitions, 1), "range", F.when(is_oversized, range_key)
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{batch_id:010d}"

    def _ranges(self, batch_id: int) -> list[KeyRange]:
        if batch_id < 0:
            return []
        manifest = files.read_json(
            self.spark, f"{self._folder(batch_id)}/{_RANGES_FILE}"
        )
        return [KeyRange(*entry) for entry in manifest["ranges"]]

    def _rows_of(self, ranges: Sequence[KeyRange]) -> DataFrame:
        if not ranges:
            return create_local_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(
            *(f"{self.path}/{key_range.file}" for key_range in ranges)
        )
