"""Write curated tables and register them in the Spark SQL catalog."""

import json
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paymart.sources import files
from paymart.sources.partitioned import (
    PartitionedTable,
    unescape_partition_exprs,
    escape_partition_values,
)
from paymart.sources.staging import check_row_count, replacing

# Sidecar file with a curated table's schema and partition columns, so that even an empty table can be registered.
_LAYOUT_FILE = "_layout.json"

# Name suffix for a backing table that is exposed through a view.
_BACKING_TABLE_SUFFIX = "_as_stored"


def quoted(*names: str) -> str:
    """Build a qualified SQL identifier, quoting and escaping each part."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _location_clause(spark: SparkSession, path: str) -> str:
    """The catalog would resolve a relative path against its own folder, so it is given in full."""
    return f"LOCATION {_quote_sql_literal(files.qualify_path(spark, path))}"


def write_curated(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    expected_rows: int | None = None,
    max_rows_per_file: int | None = None,
    rebalance: bool = True,
) -> int:
    """Overwrite the table at `path`, including all existing partitions, and return the number of rows written.

    The existing table is unchanged if the write fails or the Parquet footer row count differs from `expected_rows`.
    Rows are rebalanced by partition, so small partitions get few files and large ones are still written in parallel.
    `max_rows_per_file` caps the rows in each file and makes the sort order hold across a partition's files as well as
    within them. With `rebalance=False`, the rebalance shuffle is skipped and Parquet v2 delta encodings are used.
    """
    spark = df.sparkSession
    df = escape_partition_values(df, partition_by)
    sort_columns = [*partition_by, *sort_by]
    if max_rows_per_file and sort_by:
        df = df.repartitionByRange(*sort_columns)
    elif partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    writer = (df.sortWithinPartitions(*sort_columns) if sort_columns else df).write
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    if not rebalance:
        writer = writer.option("parquet.writer.version", "v2")
    with replacing(spark, path) as staging_path:
        writer.parquet(
            staging_path, partitionBy=list(partition_by), compression="snappy"
        )
        write_layout(spark, staging_path, df.schema, partition_by)
        return check_row_count(
            spark.read.schema(df.schema).parquet(staging_path), expected_rows, path
        )


def write_layout(
    spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str]
) -> None:
    """Write the layout file, marking the table at `path` as complete and ready to register."""
    layout = {
        "columns": schema.toNullable().toDDL(),
        "partition_by": list(partition_by),
    }
    files.write_json(spark, f"{path}/{_LAYOUT_FILE}", layout)


def read_layout(spark: SparkSession, path: str) -> dict:
    """Read the `columns` and `partition_by` metadata of the table at `path`."""
    return files.read_json(spark, f"{path}/{_LAYOUT_FILE}")


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """Read the table at `path` directly from its files, leaving partition values escaped."""
    return spark.read.schema(read_layout(spark, path)["columns"]).parquet(path)


def is_written(spark: SparkSession, path: str) -> bool:
    """Return whether `write_curated` has finished writing a table at `path`."""
    return files.exists(spark, f"{path}/{_LAYOUT_FILE}")


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create `database` if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} {_location_clause(spark, location)}"
    )


def create_table(
    spark: SparkSession,
    table: str,
    columns: str,
    path: str,
    partition_by: Sequence[str] = (),
    clauses: str = "",
) -> None:
    """Create an external table over the Parquet files at `path`, without registering any partitions."""
    partitioning = (
        f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        if partition_by
        else ""
    )
    location = _location_clause(spark, path)
    spark.sql(
        f"CREATE TABLE {table} ({columns}) USING parquet {partitioning} {clauses} {location}"
    )


def partition_folders(
    spark: SparkSession, path: str, partition_by: Sequence[str]
) -> list[str]:
    """List the leaf partition directories of the table at `path`."""
    return files.glob(spark, "/".join([path, *(f"{name}=*" for name in partition_by)]))


def add_partitions(
    spark: SparkSession,
    table: str,
    partition_paths: Sequence[str],
    partition_by: Sequence[str],
) -> None:
    """Add the given partitions to `table` if missing, in a single statement and without listing other directories."""

    def build_partition_clause(path: str) -> str:
        values = (
            unquote(part.partition("=")[2])
            for part in path.split("/")[-len(partition_by) :]
        )
        pairs = (
            f"{quoted(name)} = {_quote_sql_literal(value)}"
            for name, value in zip(partition_by, values, strict=True)
        )
        return f"PARTITION ({', '.join(pairs)}) {_location_clause(spark, path)}"

    if partition_paths:
        spark.sql(
            f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(map(build_partition_clause, partition_paths))}"
        )


def unregister_table(spark: SparkSession, database: str, name: str) -> None:
    """Drop an external table from the catalog if it exists, keeping its data files."""
    table = quoted(database, name)
    if spark.catalog.tableExists(
        backing_table := quoted(database, name + _BACKING_TABLE_SUFFIX)
    ):
        spark.sql(f"DROP VIEW IF EXISTS {table}")
        table = backing_table
    if spark.catalog.tableExists(table):
        # Dropping an external table removes only its metadata. Dropping a managed table would also delete its data.
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} exists and is not an external table")
        spark.sql(f"DROP TABLE {table}")


def register_table(spark: SparkSession, database: str, name: str, path: str) -> None:
    """Register the output of `write_curated` as an external table with all partitions, replacing any existing entry.

    The catalog cannot store empty partition values. A table that may contain them is exposed through a view called
    `name`, which unescapes the values.
    """
    layout = read_layout(spark, path)
    columns = layout["columns"]
    partition_by = layout["partition_by"]
    needs_view = (
        bool(partition_by)
        and PartitionedTable(spark, path, columns, partition_by).has_blank_values()
    )
    table = quoted(database, name + _BACKING_TABLE_SUFFIX if needs_view else name)
    unregister_table(spark, database, name)
    create_table(spark, table, columns, path, partition_by)
    if partition_by:
        spark.catalog.recoverPartitions(table)
    if needs_view:
        select_list = ", ".join(
            unescape_partition_exprs(spark.table(table).schema, partition_by)
        )
        spark.sql(
            f"CREATE VIEW {quoted(database, name)} AS SELECT {select_list} FROM {table}"
        )


def sync_partitions(
    spark: SparkSession,
    database: str,
    name: str,
    path: str,
    changed_paths: Sequence[str],
) -> None:
    """Sync the partitions at `changed_paths` to the catalog without dropping the table.

    Falls back to full registration if the table is not registered at `path` or needs a view for the first time.
    """
    partition_by = read_layout(spark, path)["partition_by"]
    backing_table = quoted(database, name + _BACKING_TABLE_SUFFIX)
    has_view = spark.catalog.tableExists(backing_table)
    values = (
        part.partition("=")[2]
        for directory in changed_paths
        for part in directory.split("/")[-len(partition_by) :]
    )
    needs_view = not has_view and not all(value.strip("_") for value in values)
    if needs_view or get_table_location(spark, database, name) != files.qualify_path(
        spark, path
    ):
        register_table(spark, database, name, path)
    elif changed_paths:
        add_partitions(
            spark,
            table := backing_table if has_view else quoted(database, name),
            changed_paths,
            partition_by,
        )
        spark.catalog.refreshTable(table)


def get_table_location(spark: SparkSession, database: str, name: str) -> str | None:
    """Return the table's location from the catalog, or None if it is not registered."""
    for table in (
        quoted(database, name + _BACKING_TABLE_SUFFIX),
        quoted(database, name),
    ):
        if spark.catalog.tableExists(table):
            return json.loads(
                spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").first()[0]
            )["location"]
    return None


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """Return the `table_name` of each table in `database`, excluding temporary views and backing tables."""
    tables = spark.sql(f"SHOW TABLES IN {quoted(database)}").where("NOT isTemporary")
    return tables.where(
        f"NOT endswith(tableName, '{_BACKING_TABLE_SUFFIX}')"
    ).selectExpr("tableName AS table_name")
