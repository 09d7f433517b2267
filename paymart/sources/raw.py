"""The raw zone: a directory with one Parquet table per operational table."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from paymart.schema import Table
from paymart.sources import files
from paymart.sources.staging import check_row_count, replacing


class TableSource(Protocol):
    """A source of operational tables, such as a directory, a database or a validated store."""

    spark: SparkSession

    def has(self, table: Table) -> bool:
        """Return whether `table` exists in the source."""

    def read(self, table: Table) -> DataFrame:
        """Read all rows of `table` with its declared schema."""


@dataclass(frozen=True)
class RawZone:
    """A directory of tables named ``<table>`` or ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the existing path of table `name`, or the path it would be written to."""
        suffixed_path = f"{self.folder}/{name}.parquet"
        return (
            suffixed_path
            if files.exists(self.spark, suffixed_path)
            else f"{self.folder}/{name}"
        )

    def has(self, table: Table) -> bool:
        """Return whether the table has been written."""
        return files.exists(self.spark, self.path(table.name))

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema, avoiding a schema inference job."""
        return self.spark.read.schema(table.ddl).parquet(self.path(table.name))

    def write(
        self, table: Table, rows: DataFrame, expected_rows: int | None = None
    ) -> None:
        """Overwrite a table with `rows`. See `save` for failure handling."""
        save(rows, self.path(table.name), expected_rows)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append `rows` to a table as new files."""
        rows.write.parquet(self.path(table.name), mode="append", compression="snappy")


def save(rows: DataFrame, path: str, expected_rows: int | None = None) -> DataFrame:
    """Overwrite the table at `path` with `rows` as Snappy Parquet and return a DataFrame over the written files.

    The existing table is unchanged if the write fails or the row count differs from `expected_rows`.
    """
    reader = rows.sparkSession.read.schema(rows.schema)
    with replacing(rows.sparkSession, path) as staging_path:
        rows.write.parquet(staging_path, compression="snappy")
        if expected_rows is not None:
            check_row_count(reader.parquet(staging_path), expected_rows, path)
    return reader.parquet(path)
