"""Compact a fact table into fewer files of bounded size, each covering a narrow date range.

Parquet footer statistics then let a `date_key` filter skip nearly all files, and a merchant filter skip most of the
files within a day.
"""

import math
import posixpath
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from paymart.jobs.incremental import with_compacted_batches
from paymart.jobs.warehouse import Warehouse, get_clustering_columns
from paymart.operators.frames import union_by_name
from paymart.sources import catalog
from paymart.sources.staging import AuditError, replacing
from paymart.sources.workspace import scratch_tables, written

# On the order of a hundred megabytes for any of the fact tables.
ROWS_PER_FILE = 4_000_000

# Each task writes about this many full files plus a remainder, which keeps files more than half full on average.
_FILES_PER_TASK = 4

# If writing multiple files would make a task sort more rows than this, each task writes a single file instead.
MAX_SHARED_TASK_ROWS = 100_000

# Target fill ratio for single-file tasks. Range boundaries are sampled, so leave headroom for oversized partitions.
_FILL_FACTOR = 0.7


class CompactionResult(NamedTuple):
    """The number of top-level partitions rewritten, and scanned versus total files per `month`, before and after."""

    folders_rewritten: int
    report: DataFrame


def compact(
    warehouse: Warehouse, fact: str, file_rows: int = ROWS_PER_FILE
) -> CompactionResult:
    """Compact each partition of a fact table from its existing files, then re-register the table.

    A partition is already compact if no file exceeds `file_rows` rows, files average at least half that, and no two
    files' date ranges overlap by more than one day. Such partitions trigger no rewrite, so the call is idempotent.
    The others are replaced one currency at a time, only after the new files are verified to contain the same rows.
    Batch partitions that deliveries added to a currency are evaluated together and merged into one.
    """
    if file_rows < 1:
        raise ValueError("a file must hold at least one row")
    spark = warehouse.spark
    path = warehouse.path(fact)
    partition_columns = catalog.read_layout(spark, path)["partition_by"]
    with scratch_tables(spark) as materialize:
        before = after = materialize(
            _get_file_stats(
                with_compacted_batches(catalog.read_curated(spark, path)),
                partition_columns,
            )
        )
        partition_stats = _folders(before, partition_columns, file_rows)
        partition_dirs = sorted(
            {
                _get_top_level_partition(p, partition_columns)
                for p in partition_stats
                if p.is_disordered
            }
        )
        try:
            if partition_dirs:
                _replace(
                    warehouse,
                    fact,
                    partition_dirs,
                    [
                        p
                        for p in partition_stats
                        if _get_top_level_partition(p, partition_columns)
                        in partition_dirs
                    ],
                    file_rows,
                )
                after = materialize(
                    _get_file_stats(
                        catalog.read_curated(spark, path), partition_columns
                    )
                )
        finally:
            # Always re-register: a failed or interrupted run may also have changed some currencies' partitions.
            warehouse.register([fact])
        return CompactionResult(
            len(partition_dirs), written(_build_compaction_report(before, after))
        )


def _replace(
    warehouse: Warehouse,
    fact: str,
    partition_dirs: list[str],
    folders: list[Row],
    file_rows: int,
) -> None:
    """Rewrite the top-level `partition_dirs` to staging and swap them in only if their checksums match the originals."""
    spark = warehouse.spark
    path = warehouse.path(fact)
    layout = catalog.read_layout(spark, path)
    partition_columns = layout["partition_by"]
    reader = spark.read.schema(layout["columns"]).option("basePath", path)
    existing = with_compacted_batches(
        reader.parquet(*(posixpath.join(path, subdir) for subdir in partition_dirs))
    )
    with replacing(spark, path, partition_dirs) as staging_path:
        _rewrite(
            existing,
            partition_columns,
            get_clustering_columns(fact),
            folders,
            file_rows,
            staging_path,
        )
        catalog.write_layout(spark, staging_path, existing.schema, partition_columns)
        if _compute_partition_checksums(
            catalog.read_curated(spark, staging_path), partition_columns
        ) != _compute_partition_checksums(existing, partition_columns):
            raise AuditError(
                f"the rewritten rows of {fact} differ from the stored ones"
            )


def _get_file_stats(df: DataFrame, by: list[str]) -> DataFrame:
    """Return the row count and min/max date key of each file. Null date keys sort first and are treated as 0."""
    date_key = F.zeroifnull("date_key")
    by_file = df.groupBy(F.col("_metadata.file_path").alias("file"), *by)
    return by_file.agg(
        F.count("*").alias("rows"),
        F.min(date_key).alias("first_day"),
        F.max(date_key).alias("last_day"),
    )


def _folders(files: DataFrame, by: list[str], file_rows: int) -> list[Row]:
    """Collect each partition's values, row count, a sample file, and whether it needs compaction (`is_disordered`)."""
    overlaps = F.col("first_day") < F.lag("last_day").over(
        Window.partitionBy(*by).orderBy("first_day", "last_day")
    )
    by_partition = files.withColumn(
        "is_faulty", overlaps | (F.col("rows") > file_rows)
    ).groupBy(*by)
    needs_compaction = F.bool_or("is_faulty") | (
        F.count("*") > F.ceil(2 * F.sum("rows") / file_rows)
    )
    aggregates = [
        F.sum("rows").alias("rows"),
        F.min("file").alias("any_file"),
        needs_compaction.alias("is_disordered"),
    ]
    return by_partition.agg(*aggregates).collect()


def _get_top_level_partition(folder: Row, by: list[str]) -> str:
    """Return the top-level partition directory containing `folder`, or an empty string for an unpartitioned table."""
    return unquote(folder.any_file).split("/")[-len(by) - 1] if by else ""


def _repartition_by_range(
    rows: DataFrame, by: list[str], order: list[str], folders: list[Row], file_rows: int
) -> DataFrame:
    """Range-partition `rows` so that each task sorts a few small files or one large file."""
    large_partitions = [p for p in folders if p.rows > file_rows]
    partition_schema = rows.select(by).schema

    def in_partitions(partitions: list[Row]) -> Column:
        return F.struct(*by).isin(
            [
                F.struct(*(F.lit(p[name]) for name in by)).cast(partition_schema)
                for p in partitions
            ]
        )

    total_rows = sum(p.rows for p in folders)
    if _FILES_PER_TASK * file_rows <= MAX_SHARED_TASK_ROWS:
        num_tasks = math.ceil(total_rows / (_FILES_PER_TASK * file_rows))
        return rows.repartitionByRange(
            num_tasks,
            *by,
            *(F.when(in_partitions(large_partitions), F.col(name)) for name in order),
        )
    # Repartition each large table partition separately, so that no range includes a small slice of the next one.
    num_tasks = [
        math.ceil(p.rows / (_FILL_FACTOR * file_rows)) for p in large_partitions
    ]
    dfs = [
        rows.where(in_partitions([p])).repartitionByRange(n, *order)
        for p, n in zip(large_partitions, num_tasks, strict=True)
    ]
    if remaining_rows := total_rows - sum(p.rows for p in large_partitions):
        dfs.append(
            rows.where(~in_partitions(large_partitions)).repartitionByRange(
                math.ceil(remaining_rows / file_rows), *(by or order)
            )
        )
    return union_by_name(dfs)


def _rewrite(
    rows: DataFrame,
    by: list[str],
    order: list[str],
    folders: list[Row],
    file_rows: int,
    path: str,
) -> None:
    """Write sorted Parquet files using a single range shuffle on the partition columns and `order`.

    A day or merchant may span files, but a partition that fits in one file is never split.
    """
    repartitioned = _repartition_by_range(rows, by, order, folders, file_rows)
    writer = repartitioned.sortWithinPartitions(*by, *order).write.option(
        "maxRecordsPerFile", file_rows
    )
    writer.parquet(path, partitionBy=by, compression="snappy")


def _compute_partition_checksums(rows: DataFrame, by: list[str]) -> set[Row]:
    """Return the row count and the sum of full-row hashes for each partition."""
    columns = sorted(rows.columns)
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(28,0)")
    return set(rows.groupBy(*by).agg(F.count("*"), F.sum(row_hash)).collect())


def _build_compaction_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the files that a query for each month must scan, before and after compaction.

    Footers only give min/max statistics, so every file whose date range overlaps the month counts.
    """
    file_stats = union_by_name(
        [
            before.withColumn("is_old", F.lit(True)),
            after.withColumn("is_old", F.lit(False)),
        ]
    )
    min_date_key = (
        file_stats.selectExpr(
            "min(coalesce(nullif(first_day, 0), nullif(last_day, 0)))"
        ).first()[0]
        or 0
    )
    first_month, last_month = (
        f"{column} DIV 10000 * 12 + {column} DIV 100 % 100 - 1"
        for column in ("since", "last_day")
    )
    dated_files = file_stats.where("last_day > 0").withColumn(
        "since", F.greatest("first_day", F.lit(min_date_key))
    )
    file_months = dated_files.selectExpr(
        "is_old", f"explode(sequence({first_month}, {last_month})) AS number"
    )
    return file_months.groupBy(
        F.expr("format_string('%04d-%02d', number DIV 12, number % 12 + 1) AS month")
    ).agg(
        F.count_if("is_old").alias("touched_before"),
        F.lit(before.count()).alias("files_before"),
        F.count_if(~F.col("is_old")).alias("touched_after"),
        F.lit(after.count()).alias("files_after"),
    )
