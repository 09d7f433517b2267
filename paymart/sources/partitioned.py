"""Partitioned Parquet tables that support partition-level updates."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from paymart.session import create_local_dataframe
from paymart.sources import files

# Partition column values, as strings.
Partition = tuple[str, ...]

_SMALL_WRITE_BYTES = 4 * 2**20

# Larger writes skip the extra shuffle by partition. Each task writes its rows directly to their partitions.
MAX_GATHERED_BYTES = 16 * 2**20

# Spark's placeholder for null values in partition directory names.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _text_columns(schema: StructType, names: Sequence[str]) -> list[str]:
    return [name for name in names if schema[name].dataType == StringType()]


def escape_partition_values(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Escape string values in the partition columns `by` for storage.

    Spark would write empty strings to the null partition. To keep them distinct, an underscore is appended to values
    that are empty or contain only underscores.
    """
    string_columns = _text_columns(rows.schema, by)
    return rows.withColumns(
        {
            name: F.expr(f"IF(btrim({name}, '_') = '', {name} || '_', {name})")
            for name in string_columns
        }
    )


def unescape_partition_exprs(schema: StructType, by: Sequence[str]) -> list[str]:
    """Return one SQL expression per column of `schema`, reversing `escape_partition_values`."""
    string_columns = _text_columns(schema, by)
    unescape_template = "IF(btrim({0}, '_') = '', substr({0}, 2), {0}) AS {0}"
    return [
        unescape_template.format(name) if name in string_columns else f"`{name}`"
        for name in schema.names
    ]


def is_small_write(size: int) -> bool:
    """Return whether a write of about `size` bytes is small enough to justify a shuffle just to reduce file count."""
    return size <= MAX_GATHERED_BYTES


def _parse_partition_value(folder_name: str) -> str:
    value = unquote(folder_name.partition("=")[2])
    return value if value.strip("_") else value[1:]


class PartitionedTable:
    """A Parquet table with a fixed schema, partitioned by the `by` columns.

    Overwrites use Spark's dynamic partition overwrite: new files are staged and committed only after
    every task has succeeded. A failed write therefore leaves the table unchanged, and the new rows
    can be derived from the ones they replace. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        by: Sequence[str],
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.by = list(by)

    def partitions(self) -> set[Partition]:
        """Return the partitions that have a directory in storage."""
        return set(self._folders())

    def has_blank_values(self) -> bool:
        """Return whether any partition value was escaped by `escape_partition_values`."""
        return any(
            not value.strip("_")
            for partition in self.partitions()
            for value in partition
        )

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Return the distinct partitions in `rows`. Only one row per partition is collected to the driver."""
        values = (
            rows.select(*self.by)
            .distinct()
            .selectExpr(*[f"CAST({name} AS STRING)" for name in self.by])
        )
        return {
            tuple(_HIVE_DEFAULT_PARTITION if value is None else value for value in row)
            for row in values.collect()
        }

    def read(self, partitions: set[Partition] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Return an empty DataFrame if the table was never written."""
        partition_paths = self._folders()
        selected_paths = [
            path
            for partition, path in partition_paths.items()
            if partitions is None or partition in partitions
        ]
        if not selected_paths:
            return create_local_dataframe(self.spark, [], self.schema)
        paths = (
            [self.path]
            if len(selected_paths) == len(partition_paths)
            else selected_paths
        )
        escaped_df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return escaped_df.selectExpr(*unescape_partition_exprs(self.schema, self.by))

    def by_folder(self, rows: DataFrame, size: int) -> DataFrame:
        """Repartition about `size` bytes of rows to limit files per partition while still splitting large partitions.

        Adaptive query execution would coalesce a small write into one task, which opens the output files sequentially.
        """
        if size <= _SMALL_WRITE_BYTES:
            return rows.repartition(
                self.spark.sparkContext.defaultParallelism, *self.by
            )
        return rows.hint("rebalance", *self.by)

    def append(self, rows: DataFrame) -> None:
        """Append `rows` as new files."""
        self._stored_form(rows).write.parquet(
            self.path, "append", self.by, compression="snappy"
        )

    def replace(
        self,
        rows: DataFrame,
        partitions: set[Partition] | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        """Overwrite `partitions`, or the whole table by default, with `rows`, sorting each file by `sort_by`."""
        old_file_by_directory = {
            directory: files.find_data_file(self.spark, directory)
            for partition, directory in self._folders().items()
            if partitions is None or partition in partitions
        }
        # Sort by the escaped partition values so that the writer does not need to sort again.
        escaped_df = self._stored_form(rows)
        sorted_df = (
            escaped_df.sortWithinPartitions(*self.by, *sort_by)
            if sort_by
            else escaped_df
        )
        writer = sorted_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, "overwrite", self.by, compression="snappy")
        # Dynamic overwrite skips partitions that receive no rows, so truncate any that still contain an old file.
        for directory, old_file in old_file_by_directory.items():
            if old_file and files.exists(self.spark, old_file):
                create_local_dataframe(self.spark, [], self.schema).drop(
                    *self.by
                ).write.parquet(directory, "overwrite")

    def _stored_form(self, rows: DataFrame) -> DataFrame:
        return escape_partition_values(rows.select(*self.schema.names), self.by)

    def _folders(self) -> dict[Partition, str]:
        pattern = "/".join([self.path, *(f"{name}=*" for name in self.by)])
        return {
            tuple(
                map(_parse_partition_value, directory.split("/")[-len(self.by) :])
            ): directory
            for directory in files.glob(self.spark, pattern)
        }
