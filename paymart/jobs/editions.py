"""Write-audit-publish for the star schema, so that readers always see all ten tables from the same audited run.

Each run writes to its own directories, which become partitions of internal backing tables. Readers query views over
those tables, and every view gets the current run number from one shared pointer view. Replacing that view publishes
a new version atomically.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from paymart.functions.numbers import MONEY_TOTAL_TYPE
from paymart.jobs.refresh import CONTROL_COLUMNS
from paymart.jobs.warehouse import Warehouse
from paymart.operators.frames import union_by_name
from paymart.operators.star import STAR_TABLES, CuratedStar, Star
from paymart.session import SPARK_ERRORS, map_concurrently, summarize_error
from paymart.sources import catalog, files
from paymart.sources.partitioned import unescape_partition_exprs

log = logging.getLogger(__name__)

_CURRENT = "current_run"


class RunResult(NamedTuple):
    """The outcome of a run, with the table and reason if it failed."""

    run_no: int
    outcome: Literal["published", "write_failed", "audit_failed", "unfinished"]
    table: str | None = None
    reason: str | None = None


@dataclass(frozen=True)
class WarehouseVersion(Warehouse):
    """The tables written by a single run."""

    run_no: int

    def path(self, table: str) -> str:
        return f"{self.folder}/editions/{table}/run_no={self.run_no}"

    def read(self, table: str) -> DataFrame:
        """Read a table directly from its files, whether or not it is registered."""
        return catalog.read_curated(self.spark, self.path(table))


def compute_control_totals(reader: Callable[[str, list[str]], DataFrame]) -> DataFrame:
    """Return the `row_count` and `control_total` of each table, loading it with `reader(table, columns)`."""

    def compute_table_totals(table: str) -> DataFrame:
        column = CONTROL_COLUMNS.get(table)
        total_expr = f"CAST({f'sum({column})' if column else 'NULL'} AS {MONEY_TOTAL_TYPE}) AS control_total"
        df = reader(table, [column] if column else [])
        return df.selectExpr(
            f"'{table}' AS table_name", "count(*) AS row_count", total_expr
        )

    return union_by_name(map(compute_table_totals, STAR_TABLES))


@dataclass(frozen=True)
class PublishedWarehouse:
    """Table versions (``editions``) and a run log (``runs``) in `folder`; `database` exposes the latest published version.

    Supports one writer at a time. Version files are immutable, so in-flight queries can finish.
    """

    spark: SparkSession
    folder: str
    database: str

    @property
    def star(self) -> CuratedStar:
        """The published star schema that reports query."""
        return CuratedStar(self.spark, self.database)

    def runs(self) -> list[RunResult]:
        """Return all runs, oldest first. Interrupted and in-progress runs are ``unfinished``."""
        return [
            RunResult(**files.read_json(self.spark, path))
            for path in files.glob(self.spark, f"{self.folder}/runs/*")
        ]

    def visible_run(self) -> int | None:
        """Return the number of the run currently visible to readers, if any."""
        current_run_view = catalog.quoted(self._backstage, _CURRENT)
        return (
            self.spark.table(current_run_view).first()[0]
            if self.spark.catalog.tableExists(current_run_view)
            else None
        )

    def open(self) -> CuratedStar:
        """Register the latest published version. Required in sessions without a persistent catalog."""
        if not (
            published_runs := [
                run.run_no for run in self.runs() if run.outcome == "published"
            ]
        ):
            raise ValueError(f"no edition has been published in {self.folder}")
        if self.visible_run() != published_runs[-1]:
            self._show(self._edition(published_runs[-1]))
        return self.star

    def publish(self, source: Star) -> RunResult:
        """Write all ten tables from `source`, audit the files against it, and publish them atomically."""
        run_no = len(self.runs()) + 1
        self._record(RunResult(run_no, "unfinished"))
        version = self._edition(run_no)

        def try_write(table: str) -> RunResult | None:
            try:
                self.write(version, source, table)
            except (*SPARK_ERRORS, ValueError, OSError) as error:
                return RunResult(run_no, "write_failed", table, summarize_error(error))
            return None

        failure = next(
            filter(None, map_concurrently(self.spark, try_write, STAR_TABLES)), None
        )
        if failure := failure or self.audit(version, source):
            log.warning(
                "run %d is not published: %s: %s", run_no, failure.table, failure.reason
            )
            return self._record(failure)
        self._show(version)
        return self._record(RunResult(run_no, "published"))

    def write(self, version: WarehouseVersion, source: Star, table: str) -> None:
        """Write one table of a version."""
        version.write(source, table)

    def audit(self, version: WarehouseVersion, source: Star) -> RunResult | None:
        """Reconcile written row counts and control totals with `source`, and return the first failure, if any."""
        readers = [
            source.rows,
            lambda table, columns: version.read(table).select(columns),
        ]
        try:
            expected_totals, actual_totals = map_concurrently(
                self.spark,
                lambda reader: compute_control_totals(reader).collect(),
                readers,
            )
        except SPARK_ERRORS as error:
            return RunResult(
                version.run_no, "audit_failed", None, summarize_error(error)
            )
        for (table, *expected), (_, *actual) in zip(
            sorted(expected_totals), sorted(actual_totals), strict=True
        ):
            if actual != expected:
                reason = (
                    "{} rows with a total of {} were written, not {} with {}".format(
                        *actual, *expected
                    )
                )
                return RunResult(version.run_no, "audit_failed", table, reason)
        return None

    @property
    def _backstage(self) -> str:
        return f"{self.database}_editions"

    def _edition(self, run_no: int) -> WarehouseVersion:
        return WarehouseVersion(self.spark, self.folder, self._backstage, run_no)

    def _record(self, run: RunResult) -> RunResult:
        files.write_json(
            self.spark, f"{self.folder}/runs/{run.run_no:06d}.json", run._asdict()
        )
        return run

    def _show(self, version: WarehouseVersion) -> None:
        """Register a version's partitions without exposing them to readers, then switch all views to that version."""
        spark = self.spark
        current_run_view = catalog.quoted(self._backstage, _CURRENT)
        for database in (self.database, self._backstage):
            catalog.create_database(spark, database, f"{self.folder}/database")
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {current_run_view} AS SELECT int(NULL) AS run_no"
        )

        def register_table(table: str) -> None:
            path = version.path(table)
            backing_table = catalog.quoted(self._backstage, table)
            layout = catalog.read_layout(spark, path)
            public_view = catalog.quoted(self.database, table)
            partition_columns = layout["partition_by"]
            table_root = files.qualify_path(spark, path.rpartition("/")[0])
            if (
                registered_location := catalog.get_table_location(
                    spark, self._backstage, table
                )
            ) is None:
                if spark.catalog.tableExists(public_view):
                    raise ValueError(f"{public_view} belongs to another warehouse")
                catalog.create_table(
                    spark,
                    backing_table,
                    f"{layout['columns']}, run_no int",
                    table_root,
                    ["run_no", *partition_columns],
                )
            elif registered_location != table_root:
                raise ValueError(
                    f"{public_view} belongs to another warehouse, at {registered_location}"
                )
            elif set(version.read(table).dtypes) != set(
                spark.table(backing_table).drop("run_no").dtypes
            ):
                raise ValueError(
                    f"the columns of {table} have changed; publish under another database"
                )
            catalog.add_partitions(
                spark,
                backing_table,
                catalog.partition_folders(spark, path, partition_columns),
                ["run_no", *partition_columns],
            )
            select_list = ", ".join(
                unescape_partition_exprs(
                    spark.table(backing_table).drop("run_no").schema, partition_columns
                )
            )
            view_query = f"SELECT {select_list} FROM {backing_table} WHERE run_no = (SELECT run_no FROM {current_run_view})"
            spark.sql(f"CREATE VIEW IF NOT EXISTS {public_view} AS {view_query}")

        map_concurrently(spark, register_table, STAR_TABLES)
        spark.sql(f"ALTER VIEW {current_run_view} AS SELECT {version.run_no} AS run_no")
