"""Tests for physical plan properties that affect scalability."""

import re
from datetime import date

import pytest

from paymart.jobs.settlement import run_settlement
from paymart.operators.catalogue import compute_metric
from paymart.operators.star import load_star
from paymart.plans import all_plans, quality, reports, retrieval, star
from paymart.schema import PAYMENT_TRANSACTIONS
from paymart.sources.partitioned import PartitionedTable
from paymart.sources.raw import RawZone
from tests.support import physical_plan

DECLARATIVE_PLANS = {
    name: plan
    for name, plan in all_plans().items()
    if plan.__module__ in (reports.__name__, star.__name__)
    or name in ("markdown_sections", "document_chunks")
}


@pytest.mark.parametrize("name", DECLARATIVE_PLANS)
def test_plan_has_no_python_udfs_cross_joins_or_global_windows(spark, sample_dir, name):
    plan = physical_plan(DECLARATIVE_PLANS[name](spark, sample_dir))
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan)
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


def test_report_prunes_columns_and_aggregates_before_join(spark, sample_dir):
    plan = physical_plan(reports.success_rate_by_method(spark, sample_dir))
    assert re.findall("ReadSchema: struct<(.*)>", plan) == [
        "payment_method_id:string,transaction_status:string",
        "payment_method_id:string,method_name:string",
    ]
    assert plan.index("Join") < plan.index("HashAggregate(keys=[payment_method_id")


def test_filters_are_pushed_down(spark, sample_dir):
    assert "EqualTo(transaction_status,SUCCESS)" in physical_plan(
        reports.gmv_by_currency(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "report", [reports.weekend_success_rate, reports.monthly_gmv_trend]
)
def test_calendar_date_range_is_pushed_down(spark, sample_dir, report):
    plan = physical_plan(report(spark, sample_dir))
    assert "GreaterThanOrEqual(transaction_timestamp,2024-06-01T00:00)" in plan
    assert "LessThanOrEqual(transaction_timestamp,2025-05-31T23:59:59.999999)" in plan


def test_settlement_month_filter_is_pushed_down(
    spark, sample_dir, tmp_path, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        PartitionedTable,
        "replace",
        lambda table, df, partitions: plans.append(physical_plan(df)),
    )
    run_settlement(
        RawZone(spark, sample_dir).read(PAYMENT_TRANSACTIONS),
        str(tmp_path),
        month=date(2025, 2, 9),
    )
    assert "GreaterThanOrEqual(completed_at,2025-02-01T00:00)" in plans[0]
    assert "LessThanOrEqual(completed_at,2025-02-28T23:59:59.999999)" in plans[0]


def test_foreign_key_checks_against_small_parents_share_one_scan(spark, sample_dir):
    plan = physical_plan(quality.check_foreign_keys(spark, sample_dir))
    scans = re.findall(r"payment_transactions.parquet.*ReadSchema: struct<(.*)>", plan)
    assert (
        len([columns for columns in scans if columns != "transaction_id:string"]) == 1
    )


def test_skewed_intent_to_merchant_join_is_salted(harsh, awkward_dir):
    assert "_salt" in physical_plan(
        compute_metric(load_star(harsh, awkward_dir), "dropoff_rate", ["risk_tier"])
    )


def test_dimension_above_broadcast_threshold_is_not_broadcast(harsh, sample_dir):
    assert "Broadcast" not in physical_plan(
        reports.merchant_health_scorecard(harsh, sample_dir)
    )


def test_chunking_and_single_vector_search_do_not_shuffle(spark, awkward_dir):
    assert "Exchange" not in physical_plan(
        retrieval.document_chunks(spark, awkward_dir)
    )
    assert "Exchange" not in physical_plan(retrieval.vector_search(spark, awkward_dir))
