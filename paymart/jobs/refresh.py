"""Run the full warehouse refresh as a single resumable job."""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from paymart.functions.numbers import MONEY_TOTAL_TYPE
from paymart.jobs.extract import snapshot
from paymart.jobs.warehouse import Warehouse
from paymart.operators.facts import ATTEMPTS, REFUNDS, SETTLEMENTS, TRANSACTIONS
from paymart.operators.frames import union_by_name
from paymart.operators.star import DIMENSIONS, STAR_TABLES, DerivedStar, Star
from paymart.rules import REPORTING_CALENDAR
from paymart.schema import OPERATIONAL_TABLES, PAYMENT_TABLES
from paymart.session import SPARK_ERRORS, map_concurrently, summarize_error
from paymart.sources import files
from paymart.sources.raw import RawZone, TableSource

log = logging.getLogger(__name__)

# Write stages in execution order, mapped to their output tables.
STAGES = {
    "snapshot": list(OPERATIONAL_TABLES),
    "dimensions": DIMENSIONS,
    "transactions": [TRANSACTIONS],
    "other_facts": [ATTEMPTS, REFUNDS, SETTLEMENTS],
}

# The column summed as each fact table's control total, to detect lost or changed values.
CONTROL_COLUMNS = {
    TRANSACTIONS: "amount",
    ATTEMPTS: "latency_ms",
    REFUNDS: "refund_amount",
    SETTLEMENTS: "net_settlement_amount",
}


class RefreshResult(NamedTuple):
    """The final status of a refresh and the reason for it."""

    status: Literal["succeeded", "stopped", "failed"]
    reason: str


class _CheckpointLog:
    """Track the current refresh's completed tables with one marker file each in ``<folder>/<run number>``."""

    def __init__(self, spark: SparkSession, folder: str, resume: bool):
        run_paths = files.glob(spark, f"{folder}/[0-9]*")
        last_run_number = int(run_paths[-1].rpartition("/")[2]) if run_paths else 0
        is_incomplete = bool(run_paths) and not files.exists(
            spark, f"{run_paths[-1]}/outcome.json"
        )
        self.spark = spark
        self.run = f"{folder}/{last_run_number if resume and is_incomplete else last_run_number + 1:06d}"

    def finish_each(
        self, tables: Sequence[str], write_table: Callable[[str], object]
    ) -> None:
        """Write each table that has no completion marker, then create its marker."""

        def write_if_pending(table: str) -> None:
            marker_path = f"{self.run}/{table}.done"
            if not files.exists(self.spark, marker_path):
                write_table(table)
                files.write_json(self.spark, marker_path, {})

        map_concurrently(self.spark, write_if_pending, tables)

    def close(self, result: RefreshResult) -> RefreshResult:
        """Record the run's final result so the next refresh starts from a new snapshot."""
        files.write_json(self.spark, f"{self.run}/outcome.json", result._asdict())
        return result


def refresh_warehouse(
    source: TableSource,
    warehouse: Warehouse,
    calendar: tuple[date, date] = REPORTING_CALENDAR,
    stop_after: str | None = None,
    resume: bool = True,
    file_rows: int | None = None,
) -> RefreshResult:
    """Snapshot `source` to the warehouse's raw zone, build and register the star schema, and verify row counts.

    A refresh interrupted by a failure or stopped after the `stop_after` stage resumes on the next call:
    completed tables are kept and the rest are rewritten from the same snapshot. If `resume` is false, the
    refresh restarts from scratch. Settlement lines are also copied if the source has them.
    A table is replaced only after its row count is checked. `file_rows` is passed to `Warehouse.write`.
    """
    if stop_after not in (None, *STAGES):
        raise ValueError(
            f"no stage is called {stop_after!r}; choose from {', '.join(STAGES)}"
        )
    raw_zone = RawZone(warehouse.spark, f"{warehouse.folder}/raw")
    derived_star = DerivedStar(raw_zone, calendar)
    checkpoint_log = _CheckpointLog(
        warehouse.spark, f"{warehouse.folder}/refreshes", resume
    )

    def write_table(table: str) -> None:
        if table not in OPERATIONAL_TABLES:
            warehouse.write(derived_star, table, file_rows, audited=True)
        elif (table_def := OPERATIONAL_TABLES[table]) in PAYMENT_TABLES or source.has(
            table_def
        ):
            snapshot(source, raw_zone, [table_def])

    try:
        for stage, tables in STAGES.items():
            checkpoint_log.finish_each(tables, write_table)
            if stage == stop_after:
                return RefreshResult(
                    "stopped", f"asked to stop after the stage {stage}"
                )
        warehouse.register()
        count_diffs = diff_row_counts(derived_star, warehouse.star)
    except (*SPARK_ERRORS, ValueError) as error:
        log.exception("the refresh failed")
        return RefreshResult("failed", summarize_error(error))
    if count_diffs:
        diff_summary = ", ".join(
            f"{table} {diff:+d}" for table, diff in sorted(count_diffs.items())
        )
        return checkpoint_log.close(
            RefreshResult(
                "failed", f"row counts differ from the raw zone: {diff_summary}"
            )
        )
    return checkpoint_log.close(
        RefreshResult("succeeded", "all row counts agree with the raw zone")
    )


def diff_row_counts(expected: Star, actual: Star) -> dict[str, int]:
    """Return the row count difference (`actual` minus `expected`) for each table whose counts do not match."""
    signed_df = union_by_name(
        star.rows(table, []).selectExpr(
            f"'{table}' AS table_name", f"{sign} AS surplus"
        )
        for star, sign in ((expected, -1), (actual, 1))
        for table in STAR_TABLES
    )
    return {
        table: diff
        for table, diff in signed_df.groupBy("table_name").sum("surplus").collect()
        if diff
    }


def compute_fact_totals(star: Star) -> DataFrame:
    """Return each fact table's row count, control total across all statuses and currencies, and date range."""
    return union_by_name(
        star.rows(fact, [column, "date_key"]).selectExpr(
            f"'{fact}' AS table_name",
            "count(*) AS row_count",
            f"CAST(sum({column}) AS {MONEY_TOTAL_TYPE}) AS control_total",
            "min(date_key) AS min_date_key",
            "max(date_key) AS max_date_key",
        )
        for fact, column in CONTROL_COLUMNS.items()
    )
