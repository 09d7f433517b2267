"""Check that a failed write or audit leaves published data unchanged."""

import re
import uuid
from pathlib import Path

import pytest

from paymart.jobs.editions import WarehouseVersion, PublishedWarehouse
from paymart.operators.star import STAR_TABLES, Star, load_star
from paymart.plans import equivalent_sql
from paymart.reports import platform
from paymart.session import SPARK_ERRORS
from paymart.sources import catalog, files, partitioned
from paymart.sources.raw import save
from paymart.sources.staging import BACKUP_NAME, AuditError
from paymart.sources.workspace import own_intermediates, written
from tests.support import assert_matches_sql, bag, data_files, physical_plan, tuples
from tests.tables import make_transaction, write_tables

WRITERS = {
    "plain": save,
    "partitioned": lambda df, path, expected_count=None: catalog.write_curated(
        df, path, ["kind"], (), expected_count
    ),
}


@pytest.mark.parametrize("write", WRITERS.values(), ids=WRITERS)
def test_failed_write_or_row_count_audit_leaves_table_unchanged(spark, tmp_path, write):
    path = str(tmp_path / "table")
    df = spark.range(100).selectExpr("id", "'k' || id % 3 AS kind")
    write(df, path)
    with pytest.raises(SPARK_ERRORS, match="made-up fault"):
        write(
            df.selectExpr(
                "IF(id = 99, raise_error('made-up fault'), id) AS id", "kind"
            ),
            path,
        )
    with pytest.raises(AuditError, match="10 rows were written for table, not 11"):
        write(df.where("id < 10"), path, 11)
    assert bag(spark.read.parquet(path)) == bag(df)
    assert [entry.name for entry in tmp_path.iterdir()] == ["table"]

    write(spark.read.parquet(path).where("id < 2"), path, 2)
    (backup_path,) = (tmp_path / BACKUP_NAME / "table").iterdir()
    assert (
        spark.read.parquet(path).count(),
        bag(spark.read.parquet(str(backup_path))),
    ) == (2, bag(df))


def test_previous_table_is_restored_when_staged_rename_fails(
    spark, tmp_path, monkeypatch
):
    def fail_staged_rename(
        session, src: str, dst: str, original_rename=files.rename
    ) -> None:
        if ".staged-" in src:
            raise OSError("made-up fault")
        original_rename(session, src, dst)

    save(spark.range(3), path := str(tmp_path / "table"))
    monkeypatch.setattr(files, "rename", fail_staged_rename)
    with pytest.raises(OSError, match="made-up fault"):
        save(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3


class FaultInjectingWarehouse(PublishedWarehouse):
    """Records the published transaction count during each run after the first, and drops a written row in run 3."""

    seen = []

    def write(self, version: WarehouseVersion, source: Star, table: str) -> None:
        super().write(version, source, table)
        if table == "fact_transactions" and version.run_no > 1:
            self.seen.append(self.star.scan(table).count())
        if table == "fact_transactions" and version.run_no == 3:
            remaining_df = version.read(table).where("transaction_id <> '1'")
            catalog.write_curated(remaining_df, version.path(table), ["currency"])


def test_readers_see_last_successfully_published_version(spark, awkward_dir, tmp_path):
    warehouse = FaultInjectingWarehouse(
        spark, str(tmp_path / "the team's editions"), f"test_{uuid.uuid4().hex}"
    )
    initial_star = load_star(spark, awkward_dir)
    transactions = [
        make_transaction("1", currency="a/b %41'"),
        make_transaction("2", currency="EUR"),
    ]
    updated_dir, corrupt_dir = (
        write_tables(tmp_path / name, payment_transactions=transactions)
        for name in ("second", "broken")
    )
    # Simulate a corrupt Parquet file.
    Path(corrupt_dir, "payment_attempts.parquet").write_text("damaged")

    assert (
        warehouse.visible_run() is None
        and warehouse.publish(initial_star).outcome == "published"
    )
    in_flight_df = warehouse.star.table("fact_transactions")
    published_files = data_files(Path(warehouse.folder))
    assert warehouse.publish(load_star(spark, corrupt_dir))[:3] == (
        2,
        "write_failed",
        "fact_attempts",
    )
    reason = "1 rows with a total of 100.00 were written, not 2 with 200.00"
    assert warehouse.publish(load_star(spark, updated_dir)) == (
        3,
        "audit_failed",
        "fact_transactions",
        reason,
    )
    assert warehouse.visible_run() == 1
    for table in STAR_TABLES:
        assert bag(warehouse.star.table(table)) == bag(initial_star.table(table))

    assert warehouse.publish(load_star(spark, updated_dir)).outcome == "published"
    assert [run.outcome for run in warehouse.runs()] == [
        "published",
        "write_failed",
        "audit_failed",
        "published",
    ]
    assert warehouse.seen == [
        in_flight_df.count()
    ] * 3 and published_files < data_files(Path(warehouse.folder))
    for star in (
        warehouse.star,
        PublishedWarehouse(
            spark, warehouse.folder, f"{warehouse.database}_reader"
        ).open(),
    ):
        assert bag(star.table("fact_transactions")) == bag(
            load_star(spark, updated_dir).table("fact_transactions")
        )
        assert all(
            "/run_no=4/" in file
            for table in STAR_TABLES
            for file in star.scan(table).inputFiles()
        )
    assert sorted(tuples(catalog.list_tables(spark, warehouse.database))) == sorted(
        zip(STAR_TABLES)
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]* = EUR\)",
        physical_plan(platform.monthly_gmv_trend(star, "EUR")),
    )


def test_open_fails_when_no_version_is_published(spark, tmp_path):
    warehouse = PublishedWarehouse(spark, str(tmp_path), f"test_{uuid.uuid4().hex}")
    assert (
        warehouse.publish(load_star(spark, str(tmp_path / "nowhere"))).outcome
        == "write_failed"
    )
    assert not spark.catalog.databaseExists(warehouse.database)
    with pytest.raises(ValueError, match="no edition"):
        warehouse.open()


def test_intermediate_tables_are_deleted_when_their_scope_exits(spark):
    outer_df = written(spark.range(2))
    with own_intermediates(spark):
        inner_df = written(outer_df)
        assert inner_df.count() == 2
    assert not any(files.exists(spark, path) for path in inner_df.inputFiles())
    assert written(outer_df).count() == 2


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_attempt_deduplication_reuses_transaction_join_shuffle(harsh, request, data):
    attempts_df = load_star(harsh, folder := request.getfixturevalue(data)).table(
        "fact_attempts"
    )
    assert (
        re.findall(r"Exchange hashpartitioning\((\w+)", physical_plan(attempts_df))
        == ["transaction_id"] * 2
    )
    assert_matches_sql(attempts_df, folder, equivalent_sql()["fact_attempts"])


def test_large_fact_table_is_written_without_extra_shuffle(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioned, "MAX_GATHERED_BYTES", 0)
    warehouse = PublishedWarehouse(spark, str(tmp_path), f"test_{uuid.uuid4().hex}")
    source = load_star(spark, awkward_dir)
    jvm_context = spark.sparkContext._jsc.sc()
    last_shuffle_id = jvm_context.newShuffleId()
    WarehouseVersion(spark, str(tmp_path / "alone"), "unused", 1).write(
        source, "fact_transactions"
    )
    # The only shuffle between the two IDs comes from counting the written rows.
    assert jvm_context.newShuffleId() == last_shuffle_id + 2
    assert warehouse.publish(source).outcome == "published"
    for fact in ("fact_transactions", "fact_attempts", "fact_refunds"):
        assert_matches_sql(
            warehouse.star.table(fact), awkward_dir, equivalent_sql()[fact]
        )
