from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paymart import schema
from paymart.jobs.load import (
    ValidatedStore,
    insert_if_absent,
    load_deliveries,
    load_untyped,
)
from paymart.jobs.refresh import refresh_warehouse
from paymart.jobs.warehouse import Warehouse
from paymart.operators import audits, constraints
from paymart.plans import equivalent_sql
from paymart.plans.warehouse import operational_load, settlement_transactions_load
from paymart.session import SPARK_ERRORS, create_local_dataframe
from paymart.sources.raw import RawZone
from tests.support import bag, data_files, query_records, read_table_rows, tuples
from tests.tables import (
    NOON,
    create_table_df,
    valid_parent_rows,
    make_transaction,
    write_tables,
)


def satisfies_constraints(field: schema.Field, value) -> bool:
    if value is None:
        return not field.required
    in_range = not field.bound or value > 0 or (value == 0 and field.bound == ">= 0")
    within_max_length = not field.max_length or len(value) <= field.max_length
    return (
        in_range and within_max_length and (not field.allowed or value in field.allowed)
    )


def load_row_by_row(folder: str) -> tuple[list[tuple], dict[str, list[dict]]]:
    """Simulate row-by-row inserts under the declared constraints and return load counts and loaded rows per table."""
    load_stats, rows_by_table = [], {}
    for table in schema.PAYMENT_TABLES:
        rows, key = read_table_rows(folder, table.name), table.key[0]
        latest_by_key = {
            row[key]: row
            for row in sorted(rows, key=lambda row: row.get("updated_at", NOON))
        }
        loaded = rows_by_table.setdefault(table.name, {})
        paid_intents = set()
        for row in sorted(
            latest_by_key.values(),
            key=lambda row: (row.get("transaction_timestamp", NOON), row[key]),
        ):
            is_orphan = any(
                row[fk.name] is not None
                and row[fk.name] not in rows_by_table[fk.parent]
                for fk in table.foreign_keys
            )
            paid_intent_id = (
                row["payment_intent_id"]
                if row.get("transaction_status") == "SUCCESS"
                else None
            )
            is_valid = all(
                satisfies_constraints(field, row[field.name]) for field in table.fields
            )
            if is_valid and not is_orphan and paid_intent_id not in paid_intents:
                loaded[row[key]] = row
                paid_intents |= {paid_intent_id} - {None}
        load_stats.append(
            (
                table.name,
                len(rows),
                len(rows) - len(latest_by_key),
                len(latest_by_key) - len(loaded),
                len(loaded),
            )
        )
    return load_stats, {
        name: list(rows.values()) for name, rows in rows_by_table.items()
    }


def test_load_matches_row_by_row_inserts(setting, tmp_path):
    spark, folder = setting
    expected_stats, expected_rows = load_row_by_row(folder)
    assert bag(operational_load(spark, folder, str(tmp_path))) == Counter(
        expected_stats
    )
    store = ValidatedStore(spark, str(tmp_path))
    for table in schema.PAYMENT_TABLES:
        assert bag(store.read(table)) == Counter(
            tuple(row.values()) for row in expected_rows[table.name]
        )


def test_rejections_cascade_and_corrected_rerun_clears_quarantine(spark, tmp_path):
    initial_transactions = [
        make_transaction(
            "free",
            amount=Decimal(0),
            bank_id="nowhere",
            transaction_timestamp=NOON - timedelta(hours=1),
        ),
        make_transaction("first"),
        make_transaction("second"),
    ]
    attempts = [
        {"attempt_id": txn_id, "transaction_id": txn_id}
        for txn_id in ("first", "second")
    ]
    store = ValidatedStore(spark, str(tmp_path / "store"))

    def run_load(transactions: list[dict]) -> None:
        rows_by_table = valid_parent_rows() | {
            "payment_transactions": transactions,
            "payment_attempts": attempts,
        }
        store.load(RawZone(spark, write_tables(tmp_path / "input", **rows_by_table)))

    def get_violations(table: schema.Table) -> dict[str, list[str]]:
        return dict(tuples(store.quarantine(table).select(*table.key, "broken_rules")))

    run_load(initial_transactions)
    assert get_violations(schema.PAYMENT_TRANSACTIONS) == {
        "free": ["amount:out_of_range", "bank_id:missing_parent"],
        "second": ["transaction_status:second_success"],
    }
    assert get_violations(schema.PAYMENT_ATTEMPTS) == {
        "second": ["transaction_id:missing_parent"]
    }
    assert constraints.check_foreign_keys(store).isEmpty()
    assert audits.check_single_success(
        store.read(schema.PAYMENT_TRANSACTIONS)
    ).isEmpty()

    run_load([make_transaction("first"), make_transaction("second", "CANCELLED")])
    assert (
        get_violations(schema.PAYMENT_TRANSACTIONS)
        == get_violations(schema.PAYMENT_ATTEMPTS)
        == {}
    )
    assert store.read(schema.PAYMENT_ATTEMPTS).count() == 2


def test_failed_load_leaves_table_unchanged(spark, tmp_path):
    store = ValidatedStore(spark, str(tmp_path / "store"))
    source_dir = write_tables(tmp_path / "input", banks=[{}])
    store.load(RawZone(spark, source_dir), [schema.BANKS])
    # Simulate a corrupt Parquet file.
    (tmp_path / "input" / "banks.parquet").write_text("cut off in transit")
    with pytest.raises(SPARK_ERRORS):
        store.load(RawZone(spark, source_dir), [schema.BANKS])
    assert tuples(store.read(schema.BANKS).select("bank_id")) == [("x",)]


def test_insert_if_absent_adds_new_keys_once_and_preserves_existing_rows(
    spark, tmp_path
):
    store = RawZone(spark, str(tmp_path))
    insert_if_absent(
        store,
        schema.BANKS,
        create_table_df(spark, schema.BANKS, [{"bank_id": "a", "bank_name": "Old"}]),
    )
    incoming_rows = [("a", "Renamed"), ("A", "Upper"), ("b", "Twin 2"), ("b", "Twin 1")]
    batch_df = create_table_df(
        spark,
        schema.BANKS,
        [{"bank_id": key, "bank_name": name} for key, name in incoming_rows],
    )
    stored_df = insert_if_absent(store, schema.BANKS, batch_df).select(
        "bank_id", "bank_name", "inserted"
    )
    assert sorted(tuples(stored_df)) == [
        ("A", "Upper", True),
        ("a", "Old", False),
        ("b", "Twin 1", True),
    ]
    files_before = data_files(tmp_path)
    assert insert_if_absent(store, schema.BANKS, batch_df).where("inserted").isEmpty()
    assert data_files(tmp_path) == files_before


def test_missing_columns_get_defaults_and_explicit_nulls_are_preserved(harsh, tmp_path):
    table = schema.PAYMENT_TRANSACTIONS
    load_time = datetime(2025, 3, 9, 2, 30)
    paths = {name: str(tmp_path / name) for name in ("old", "new")}
    create_table_df(harsh, table, [make_transaction("1")]).drop(
        "currency", "bank_id", "created_at"
    ).write.parquet(paths["old"])
    create_table_df(harsh, table, [make_transaction("2", currency=None)]).write.parquet(
        paths["new"]
    )
    load_deliveries(harsh, table, paths, str(tmp_path / "table"), load_time)
    loaded_df = load_deliveries(
        harsh, table, {"old": paths["old"]}, str(tmp_path / "table"), load_time
    )
    assert loaded_df.columns == [*table.columns, "delivery"]
    assert sorted(
        tuples(loaded_df.select("delivery", "currency", "bank_id", "created_at"))
    ) == [
        ("new", None, "x", NOON),
        ("old", "INR", None, load_time),
    ]


def test_detects_type_and_range_violations(spark):
    table = schema.PAYMENT_TRANSACTIONS
    valid_df = create_table_df(spark, table, [make_transaction("1")])
    input_df = valid_df.withColumn(
        "amount", F.explode(F.lit(["12.50", "10000000000", "twelve", "-1"]))
    )
    assert tuples(
        input_df.select(constraints.column_rule_violations(input_df, table))
    ) == [
        (None,),
        (["amount:wrong_type"],),
        (["amount:wrong_type"],),
        (["amount:out_of_range"],),
    ]


def test_settlement_lines_are_validated_by_composite_key(spark, tmp_path):
    table = schema.SETTLEMENT_TRANSACTIONS
    raw = RawZone(
        spark,
        write_tables(
            tmp_path, settlements=[{}], payment_transactions=[make_transaction("1")]
        ),
    )
    lines_df = create_local_dataframe(
        spark,
        [("x", "1"), ("x", "1"), ("x", "2")],
        "settlement_id string, transaction_id string",
    )
    raw.write(table, constraints.apply_defaults(lines_df, table, NOON))
    assert tuples(constraints.check_primary_keys(raw, [table])) == [
        (table.name, "x/1", 2, 1)
    ]
    assert tuples(constraints.check_foreign_keys(raw, [table])) == [
        (table.name, "x/2", "transaction_id", "2")
    ]


def test_parent_tables_are_ordered_before_child_tables():
    groups = schema.group_by_dependency_level(schema.OPERATIONAL_TABLES.values())
    level_by_table = {
        table.name: level for level, group in enumerate(groups) for table in group
    }
    dependencies = [
        (fk.parent, table.name)
        for table in schema.OPERATIONAL_TABLES.values()
        for fk in table.foreign_keys
    ]
    assert len(dependencies) == 14
    assert all(
        level_by_table[parent] < level_by_table[child] for parent, child in dependencies
    )


def test_settled_transactions_are_linked_to_latest_matching_settlement(
    setting, tmp_path
):
    spark, folder = setting
    loaded = load_row_by_row(folder)[1]
    valid_ids = {row["settlement_id"] for row in loaded["settlements"]}
    valid_ids |= {row["transaction_id"] for row in loaded["payment_transactions"]}
    completed_at_by_id = {
        row["transaction_id"]: row["completed_at"]
        for row in read_table_rows(folder, "payment_transactions")
    }
    settlements = read_table_rows(folder, "settlements")
    expected = Counter()
    for line in query_records(folder, equivalent_sql()["settlement_lines"]):
        transaction_id, merchant_id, _, *amounts = line.values()
        completion_date = completed_at_by_id[transaction_id].date()
        matching_settlements = [
            (row["created_at"], row["settlement_id"])
            for row in settlements
            if row["merchant_id"] == merchant_id
            and row["settlement_period_start"]
            <= completion_date
            <= row["settlement_period_end"]
        ]
        settlement_id = max(matching_settlements)[1] if matching_settlements else None
        outcomes = {
            "no_settlement": not matching_settlements,
            "settlement_rejected": settlement_id not in valid_ids,
            "transaction_rejected": transaction_id not in valid_ids,
            "loaded": True,
        }
        outcome = next(filter(outcomes.get, outcomes))
        expected[
            settlement_id, transaction_id, *amounts, datetime(2025, 7, 1), outcome
        ] += 1
    assert bag(settlement_transactions_load(spark, folder, str(tmp_path))) == expected

    row_counts = dict(
        tuples(
            spark.read.parquet(str(tmp_path / "profile")).select(
                "table_name", "row_count"
            )
        )
    )
    line_count = sum(row[-1] == "loaded" for row in expected)
    assert row_counts == {name: len(rows) for name, rows in loaded.items()} | {
        "settlement_transactions": line_count
    }
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "unregistered")
    refresh_warehouse(
        RawZone(spark, str(tmp_path / "raw")), warehouse, stop_after="snapshot"
    )
    assert (
        RawZone(spark, f"{warehouse.folder}/raw")
        .read(schema.SETTLEMENT_TRANSACTIONS)
        .count()
        == line_count
    )


def test_load_untyped_casts_strings_and_quarantines_invalid_rows_with_raw_values(
    spark, tmp_path
):
    # Synthetic rows with deliberately malformed values.
    rows = [
        ("rounded", "0.505", "2024-06-01 13:05:09.250000"),
        ("comma", "0,50", "2025-02-30 00:00:00.000000"),
        ("overflow", "9999999999.995", None),
        ("nothing", "0.004", None),
        ("missing", None, None),
    ]
    foreign_key_columns = dict.fromkeys(
        ["payment_intent_id", "merchant_id", "customer_id", "payment_method_id"],
        F.lit("x"),
    )
    raw_df = create_local_dataframe(
        spark, rows, "transaction_id string, amount string, completed_at string"
    )
    raw_df = raw_df.withColumns(
        foreign_key_columns | {"transaction_status": F.lit("SUCCESS")}
    )
    for _ in range(2):
        loaded_df, quarantined_df = load_untyped(
            raw_df, "payment_transactions", str(tmp_path), "monday", NOON
        )
    assert loaded_df.dtypes == [
        (field.name, field.type) for field in schema.PAYMENT_TRANSACTIONS.fields
    ]
    assert tuples(
        loaded_df.select("amount", "completed_at", "currency", "created_at")
    ) == [(Decimal("0.51"), datetime(2024, 6, 1, 13, 5, 9, 250_000), "INR", NOON)]
    assert sorted(
        tuples(quarantined_df.select("transaction_id", "amount", "broken_rules"))
    ) == [
        ("comma", "0,50", ["amount:wrong_type", "completed_at:wrong_type"]),
        ("missing", None, ["amount:required"]),
        ("nothing", "0.004", ["amount:out_of_range"]),
        ("overflow", "9999999999.995", ["amount:wrong_type"]),
    ]
