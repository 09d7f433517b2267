"""Smoke-test a built warehouse by querying its registered tables as a user would."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.operators.frames import union_by_name
from paymart.operators.joins import transaction_preview
from paymart.operators.star import STAR_TABLES, CuratedStar
from paymart.reports.gateways import gateway_latency_summary
from paymart.reports.merchants import top_merchants_by_refunds
from paymart.reports.methods import success_rate_by_method
from paymart.session import (
    SPARK_ERRORS,
    map_concurrently,
    summarize_error,
    create_local_dataframe,
)
from paymart.sources.catalog import list_tables
from paymart.sources.raw import save

log = logging.getLogger(__name__)

FAILED_SECTION = "failed_check"
_SUMMARY_SCHEMA = "section string, item string, value double"


def _to_summary_rows(
    report: DataFrame, section: str, item: str, value: str
) -> DataFrame:
    return report.selectExpr(
        f"'{section}' AS section",
        f"string({item}) AS item",
        f"double({value}) AS value",
    )


def _summarise_top_refund_counts(top_refunds: DataFrame) -> DataFrame:
    counts_df = top_refunds.agg(
        F.sort_array(F.collect_list("refund_count"), asc=False).alias("counts")
    )
    return _to_summary_rows(
        counts_df.select(F.posexplode("counts")), "top_refund_count", "pos + 1", "col"
    )


# Reports to save: name -> (report function, optional function that builds its summary rows).
_REPORTS = {
    "tables": (lambda star: list_tables(star.spark, star.database), None),
    "transaction_preview": (transaction_preview, None),
    "success_rate_by_method": (
        success_rate_by_method,
        partial(
            _to_summary_rows,
            section="method_success_pct",
            item="method_name",
            value="success_rate_pct",
        ),
    ),
    "gateway_latency": (
        gateway_latency_summary,
        partial(
            _to_summary_rows,
            section="gateway_avg_latency_ms",
            item="gateway_provider",
            value="avg_latency_ms",
        ),
    ),
    "top_merchants_by_refunds": (
        top_merchants_by_refunds,
        _summarise_top_refund_counts,
    ),
}


def verify_warehouse(star: CuratedStar, report_folder: str) -> DataFrame:
    """Count each table's rows, save the table list, a preview and three test reports, and return summary metrics.

    The result has the columns `section`, `item` and `value`. A failed check does not stop the others:
    it is reported in the ``failed_check`` section, with its name and error as the item.
    """

    def count_rows(table: str) -> DataFrame:
        return create_local_dataframe(
            star.spark,
            [("row_count", table, float(star.scan(table).count()))],
            _SUMMARY_SCHEMA,
        )

    def run_report(name: str) -> DataFrame:
        compute, summarize = _REPORTS[name]
        report_df = save(compute(star), f"{report_folder}/{name}")
        return (
            summarize(report_df)
            if summarize
            else create_local_dataframe(star.spark, [], _SUMMARY_SCHEMA)
        )

    def run_check(check: tuple[Callable[[str], DataFrame], str]) -> DataFrame:
        check_fn, name = check
        try:
            return check_fn(name)
        except (*SPARK_ERRORS, ValueError) as error:
            log.error("check of %s failed: %s", name, summarize_error(error))
            return create_local_dataframe(
                star.spark,
                [(FAILED_SECTION, f"{name}: {summarize_error(error)}", None)],
                _SUMMARY_SCHEMA,
            )

    checks = [
        *((run_report, name) for name in _REPORTS),
        *((count_rows, table) for table in STAR_TABLES),
    ]
    return union_by_name(map_concurrently(star.spark, run_check, checks))
