"""Build the star schema as Parquet tables and register them in the catalog for SQL queries."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.operators.facts import ATTEMPTS, FACT_COLUMNS, REFUNDS, TRANSACTIONS
from paymart.operators.frames import union_by_name
from paymart.operators.skew import estimate_size_bytes
from paymart.operators.star import FACTS, STAR_TABLES, CuratedStar, Star
from paymart.session import map_concurrently, create_local_dataframe
from paymart.sources import catalog, files
from paymart.sources.partitioned import is_small_write

log = logging.getLogger(__name__)

# Amounts are only summed within a currency, so fact tables with a currency column are partitioned by it.
PARTITIONING = {
    TRANSACTIONS: ("currency",),
    ATTEMPTS: ("currency",),
    REFUNDS: ("currency",),
}


def get_clustering_columns(fact: str) -> list[str]:
    """Return a fact table's clustering columns. The trailing ID lets a skewed day or merchant span multiple files."""
    return ["date_key", "merchant_id", FACT_COLUMNS[fact][0]]


@dataclass(frozen=True)
class Warehouse:
    """The curated tables in ``<folder>/curated`` and their catalog entries in `database`."""

    spark: SparkSession
    folder: str
    database: str

    @property
    def star(self) -> CuratedStar:
        """The registered star schema that reports query."""
        return CuratedStar(self.spark, self.database)

    def path(self, table: str) -> str:
        """Return the storage path of a curated table."""
        return f"{self.folder}/curated/{table}"

    def exists(self) -> bool:
        """Return whether any curated table has been written."""
        return files.exists(self.spark, f"{self.folder}/curated")

    def open(self) -> CuratedStar:
        """Register written tables that are missing from the catalog, e.g. when the catalog is not persistent."""
        locations = {
            table: catalog.get_table_location(self.spark, self.database, table)
            for table in STAR_TABLES
        }
        for table, path in locations.items():
            if path not in (None, files.qualify_path(self.spark, self.path(table))):
                raise ValueError(
                    f"{self.database}.{table} belongs to another warehouse, at {path}"
                )
        unregistered_tables = [
            table for table, path in locations.items() if path is None
        ]
        self.register(
            [
                table
                for table in unregistered_tables
                if catalog.is_written(self.spark, self.path(table))
            ]
        )
        return self.star

    def build(
        self,
        source: Star,
        tables: Sequence[str] = STAR_TABLES,
        file_rows: int | None = None,
    ) -> dict[str, int]:
        """Write and register `tables` (all ten by default) and return the number of rows written to each."""
        row_counts = map_concurrently(
            self.spark, lambda table: self.write(source, table, file_rows), tables
        )
        self.register(tables)
        return dict(zip(tables, row_counts, strict=True))

    def write(
        self,
        source: Star,
        table: str,
        file_rows: int | None = None,
        audited: bool = False,
    ) -> int:
        """Overwrite one table, unless the write fails or, if `audited`, its row count differs from the source's.

        Facts are sorted by day within each file, so date filters can skip row groups. With `file_rows` they are
        clustered by day and merchant into files of at most that many rows, so date filters skip whole files. Without
        it, a large fact table gets one file per task per currency, which can be compacted later.
        """
        expected_count = source.rows(table, []).count() if audited else None
        sort_by = (
            []
            if table not in FACTS
            else get_clustering_columns(table) if file_rows else ["date_key"]
        )
        df = source.table(table)
        partition_by = PARTITIONING.get(table, ())
        should_repartition = (
            not partition_by
            or bool(file_rows)
            or is_small_write(estimate_size_bytes(source.scan(table)))
        )
        row_count = catalog.write_curated(
            df,
            self.path(table),
            partition_by,
            sort_by,
            expected_count,
            file_rows,
            should_repartition,
        )
        log.info("%s: %d rows written", table, row_count)
        return row_count

    def register(self, tables: Iterable[str] = STAR_TABLES) -> None:
        """Register written tables in the catalog, replacing existing entries."""
        catalog.create_database(self.spark, self.database, f"{self.folder}/database")
        map_concurrently(
            self.spark,
            lambda table: catalog.register_table(
                self.spark, self.database, table, self.path(table)
            ),
            tables,
        )

    def inventory(self) -> DataFrame:
        """Count rows and columns per registered table and currency (``ALL`` if unpartitioned, ``NONE`` for null)."""
        table_dfs = {name: self.star.scan(name) for name in STAR_TABLES}
        tagged_dfs = [
            df.selectExpr(
                f"'{name}' AS table_name",
                (
                    "coalesce(currency, 'NONE') AS currency"
                    if name in PARTITIONING
                    else "'ALL' AS currency"
                ),
                f"{len(df.columns)} AS column_count",
                "true AS is_row",
            )
            for name, df in table_dfs.items()
        ]
        # Add placeholder rows so unpartitioned tables are listed even when empty.
        placeholders = [
            (name, "ALL", len(df.columns))
            for name, df in table_dfs.items()
            if name not in PARTITIONING
        ]
        tagged_dfs.append(
            create_local_dataframe(
                self.spark,
                placeholders,
                "table_name string, currency string, column_count int",
            )
        )
        grouped = union_by_name(tagged_dfs).groupBy(
            "table_name", "currency", "column_count"
        )
        counts_df = grouped.agg(F.count("is_row").alias("row_count"))
        return counts_df.select("table_name", "currency", "row_count", "column_count")
