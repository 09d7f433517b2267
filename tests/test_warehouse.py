import re
import shutil
import uuid
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest

from paymart import schema
from paymart.jobs.adhoc import StatementError, export_sql, run_sql
from paymart.jobs.incremental import Delivery, apply_delivery
from paymart.jobs.refresh import refresh_warehouse
from paymart.jobs.refund_merge import RefundFact
from paymart.jobs.verify import verify_warehouse
from paymart.jobs.warehouse import Warehouse
from paymart.operators import joins
from paymart.operators.star import STAR_TABLES, load_star
from paymart.plans import equivalent_sql
from paymart.reports import merchants, platform
from paymart.sources import partitioned, workspace
from paymart.sources.catalog import create_database
from paymart.sources.raw import RawZone
from tests.support import (
    assert_matches_sql,
    bag,
    data_files,
    physical_plan,
    read_table_rows,
    tuples,
)
from tests.tables import NOON, create_table_df, make_transaction, write_tables

SQL = equivalent_sql()


def new_warehouse(spark, base_dir: Path) -> Warehouse:
    return Warehouse(
        spark, str(base_dir / "the team's warehouse"), f"test_{uuid.uuid4().hex}"
    )


@pytest.fixture(scope="module")
def built(spark, awkward_dir, tmp_path_factory) -> Warehouse:
    warehouse = new_warehouse(spark, tmp_path_factory.mktemp("built"))
    assert warehouse.build(load_star(spark, awkward_dir))["fact_attempts"] == 401
    return warehouse


def test_registered_tables_match_source_star_schema(spark, built, awkward_dir):
    for table in STAR_TABLES:
        assert bag(built.star.table(table)) == bag(
            load_star(spark, awkward_dir).table(table)
        )


@pytest.mark.parametrize(
    "report",
    [
        merchants.merchant_health_scorecard,
        joins.attempts_with_dimensions,
        joins.refund_origins,
    ],
)
def test_reports_on_warehouse_tables_match_sql(built, awkward_dir, report):
    assert_matches_sql(report(built.star), awkward_dir, SQL[report.__name__])


def test_currency_filter_prunes_partitions_and_month_filter_is_pushed_down(built):
    trend_plan = physical_plan(platform.monthly_gmv_trend(built.star, "INR"))
    assert re.search(r"PartitionFilters: \[[^\]]* = INR\)", trend_plan)
    assert (
        "GreaterThanOrEqual(date_key,20240601), LessThanOrEqual(date_key,20250531)"
        in trend_plan
    )
    assert "GreaterThanOrEqual(date_key,20240701)" in physical_plan(
        joins.transactions_in_month(built.star, 2024, 7)
    )


def test_rebuild_removes_stale_rows_and_partitions(spark, tmp_path):
    warehouse = new_warehouse(spark, tmp_path)
    for currency in ("EUR", "", "JPY"):
        source = write_tables(
            tmp_path / f"in {currency}",
            payment_transactions=[make_transaction("1", currency=currency)],
        )
        warehouse.build(load_star(spark, source))
        assert tuples(warehouse.star.table("fact_transactions").select("currency")) == [
            (currency,)
        ]
    assert [
        path.name
        for path in Path(warehouse.path("fact_transactions")).glob("currency=*")
    ] == ["currency=JPY"]


def test_register_refuses_to_replace_managed_table(spark, built, tmp_path):
    warehouse = Warehouse(spark, built.folder, f"{built.database}_managed")
    create_database(spark, warehouse.database, str(tmp_path))
    spark.range(3).write.saveAsTable(f"{warehouse.database}.dim_bank")
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.register(["dim_bank"])
    assert spark.table(f"{warehouse.database}.dim_bank").count() == 3


def test_verification_saves_its_reports(spark, built, tmp_path):
    verify_warehouse(built.star, str(tmp_path))
    assert len(list(tmp_path.iterdir())) == 5
    assert sorted(tuples(spark.read.parquet(str(tmp_path / "tables")))) == [
        (table,) for table in sorted(STAR_TABLES)
    ]
    assert spark.read.parquet(str(tmp_path / "transaction_preview")).count() == 5


def test_verification_reports_missing_table_and_continues(spark, built, tmp_path):
    partial_warehouse = Warehouse(spark, built.folder, f"{built.database}_partial")
    partial_warehouse.register(
        table for table in STAR_TABLES if table != "fact_refunds"
    )
    summary = tuples(verify_warehouse(partial_warehouse.star, str(tmp_path)))
    failed_checks = sorted(
        item.partition(":")[0]
        for section, item, _ in summary
        if section == "failed_check"
    )
    assert failed_checks == ["fact_refunds", "top_merchants_by_refunds"]
    assert Counter(section for section, _, _ in summary)["row_count"] == 9


def test_stopped_refresh_resumes_from_snapshot(
    spark, built, awkward_dir, empty_dir, tmp_path
):
    warehouse = new_warehouse(spark, tmp_path)
    assert (
        refresh_warehouse(
            RawZone(spark, awkward_dir), warehouse, stop_after="transactions"
        ).status
        == "stopped"
    )
    files_before_resume = data_files(tmp_path)
    assert not Path(warehouse.path("fact_attempts")).exists()
    load_star(spark, awkward_dir).table("fact_attempts").limit(9).write.parquet(
        warehouse.path("fact_attempts")
    )

    assert refresh_warehouse(RawZone(spark, empty_dir), warehouse).status == "succeeded"
    assert files_before_resume < data_files(tmp_path)
    for table in STAR_TABLES:
        assert bag(warehouse.star.table(table)) == bag(built.star.table(table))

    assert refresh_warehouse(RawZone(spark, empty_dir), warehouse).status == "succeeded"
    assert warehouse.star.table("fact_transactions").isEmpty()


def test_failed_refresh_reports_reason(spark, awkward_dir, empty_dir, tmp_path):
    warehouse = new_warehouse(spark, tmp_path)
    missing_source_result = refresh_warehouse(
        RawZone(spark, str(tmp_path / "nowhere")), warehouse
    )
    assert (
        missing_source_result.status,
        "nowhere" in missing_source_result.reason,
    ) == ("failed", True)

    refresh_warehouse(RawZone(spark, awkward_dir), warehouse, stop_after="dimensions")
    warehouse.write(load_star(spark, empty_dir), "dim_bank")
    count_mismatch_result = refresh_warehouse(RawZone(spark, awkward_dir), warehouse)
    assert count_mismatch_result == (
        "failed",
        "row counts differ from the raw zone: dim_bank -6",
    )


def test_export_sql_round_trips_csv_and_drops_temp_view(built, tmp_path):
    result_df = export_sql(
        built.star, "SELECT * FROM DIM_MERCHANT", str(tmp_path), "csv"
    )
    assert bag(result_df) == bag(built.star.table("dim_merchant"))
    assert (
        next(tmp_path.glob("answer/*.csv"))
        .read_text()
        .startswith("merchant_id,merchant_name,")
    )
    assert not built.spark.catalog.tableExists("dim_merchant")


def test_run_sql_shadows_and_restores_existing_temp_view(spark, built):
    spark.range(2).createTempView("dim_bank")
    try:
        assert run_sql(built.star, "SELECT * FROM dim_bank").count() == 6
        assert tuples(spark.table("dim_bank")) == [(0,), (1,)]
    finally:
        spark.catalog.dropTempView("dim_bank")


@pytest.mark.parametrize(
    ("statement", "reason"),
    [
        ("SELEC 1", "PARSE_SYNTAX_ERROR"),
        ("SELECT tip FROM dim_bank", "UNRESOLVED_COLUMN"),
        ("SELECT 1 / amount FROM fact_transactions", "DIVIDE_BY_ZERO"),
    ],
)
def test_export_sql_raises_statement_error_with_reason(
    built, tmp_path, statement, reason
):
    with pytest.raises(StatementError, match=reason):
        export_sql(built.star, statement, str(tmp_path))


def test_out_of_order_refund_merges_match_full_rebuild(harsh, awkward_dir, tmp_path):
    refunds_df = RawZone(harsh, awkward_dir).read(schema.REFUNDS)
    fact = RefundFact(harsh, str(tmp_path))
    for delivery_no in range(3):
        fact.merge(
            refunds_df.where(f"pmod(hash(refund_id, updated_at), 3) = {delivery_no}"),
            delivery_no,
        )
    files_before = data_files(tmp_path)
    assert fact.merge(refunds_df, 3) == 0
    assert data_files(tmp_path) == files_before
    assert_matches_sql(
        fact.read().drop("updated_at", "delivery_no"), awkward_dir, SQL["fact_refunds"]
    )


def test_merge_replay_completes_interrupted_partition_move(spark, tmp_path):
    fact = RefundFact(spark, str(tmp_path / "fact"))
    updates_df = create_table_df(
        spark,
        schema.REFUNDS,
        [{"currency": "USD", "updated_at": NOON + timedelta(days=1)}],
    )
    fact.merge(create_table_df(spark, schema.REFUNDS, [{"currency": "EUR"}]), 1)
    RefundFact(spark, str(tmp_path / "new folder only")).merge(updates_df, 2)
    shutil.copytree(tmp_path / "new folder only", tmp_path / "fact", dirs_exist_ok=True)
    assert fact.read().count() == 2
    fact.merge(updates_df, 2)
    assert tuples(fact.read().select("currency", "delivery_no")) == [("USD", 2)]


def test_currency_change_moves_refund_without_rewriting_other_partitions(
    spark, tmp_path
):
    fact = RefundFact(spark, str(tmp_path))
    fact.merge(
        create_table_df(
            spark,
            schema.REFUNDS,
            [{"currency": "EUR"}, {"refund_id": "y", "currency": "JPY"}],
        ),
        1,
    )
    jpy_files_before = data_files(tmp_path / "currency=JPY")
    updated_row = {"currency": "USD", "updated_at": NOON + timedelta(days=1)}
    assert fact.merge(create_table_df(spark, schema.REFUNDS, [updated_row]), 2) == 2
    stored_df = fact.read().select("refund_id", "currency", "delivery_no")
    assert sorted(tuples(stored_df)) == [("x", "USD", 2), ("y", "JPY", 1)]
    assert spark.read.parquet(str(tmp_path / "currency=EUR")).isEmpty()
    assert data_files(tmp_path / "currency=JPY") == jpy_files_before


def test_facts_match_cumulative_input_after_each_delivery(harsh, awkward_dir, tmp_path):
    warehouse = new_warehouse(harsh, tmp_path)
    tables = ("payment_intents", "payment_transactions", "payment_attempts")
    source_rows, cumulative_rows = {
        name: read_table_rows(awkward_dir, name) for name in tables
    }, {name: [] for name in tables}
    for delivery_no in (1, 2):
        batch_rows = {
            name: rows[delivery_no - 1 :: 2] for name, rows in source_rows.items()
        }
        cumulative_rows = {
            name: cumulative_rows[name] + batch_rows[name] for name in tables
        }
        delivery = Delivery.read(
            RawZone(
                harsh, write_tables(tmp_path / f"delivery {delivery_no}", **batch_rows)
            )
        )
        apply_delivery(warehouse, delivery, delivery_no)
        cumulative_dir = write_tables(
            tmp_path / f"until {delivery_no}", **cumulative_rows
        )
        for fact in ("fact_transactions", "fact_attempts"):
            assert_matches_sql(warehouse.star.table(fact), cumulative_dir, SQL[fact])
        if delivery_no == 1:
            first_batch_files = {
                file for file in data_files(tmp_path) if file.parent.name == "batch=1"
            }
    files_before = data_files(tmp_path)
    apply_delivery(warehouse, delivery, 2)
    assert set() < first_batch_files < files_before == data_files(tmp_path)


def test_full_refresh_warehouse_rejects_incremental_delivery(spark, built, empty_dir):
    with pytest.raises(ValueError, match="full refresh"):
        apply_delivery(built, Delivery.read(RawZone(spark, empty_dir)), 1)


def test_large_delivery_materializes_each_table_once(
    harsh, awkward_dir, tmp_path, monkeypatch
):
    warehouse = new_warehouse(harsh, tmp_path)
    delivery = Delivery.read(RawZone(harsh, awkward_dir))
    materialized_key_cols = []
    original_written = workspace.written
    monkeypatch.setattr(partitioned, "MAX_GATHERED_BYTES", 0)
    monkeypatch.setattr(
        workspace,
        "written",
        lambda df, path: materialized_key_cols.append(df.columns[0])
        or original_written(df, path),
    )
    apply_delivery(
        warehouse,
        delivery._replace(
            transactions=delivery.transactions.where("crc32(transaction_id) % 2 = 0")
        ),
        1,
    )
    assert materialized_key_cols == [
        "payment_intent_id",
        "transaction_id",
        "attempt_id",
    ]
    apply_delivery(warehouse, delivery, 2)
    for fact in ("fact_transactions", "fact_attempts"):
        assert_matches_sql(warehouse.star.table(fact), awkward_dir, SQL[fact])
