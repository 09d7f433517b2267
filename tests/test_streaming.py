"""Tests that streaming jobs match their batch results despite out-of-order data and a crash."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.operators import lookups
from paymart.plans import equivalent_sql
from paymart.session import create_local_dataframe
from paymart.sources.raw import RawZone, save
from paymart.streaming.attempts import AttemptFactStream, GatewayHealthStream
from paymart.streaming.base import StreamJob, read_file_stream
from paymart.streaming.keyed import KeyedTable
from paymart.streaming.refunds import RefundTotalsStream
from paymart.streaming.transactions import IntentProgressStream, SettlementAccrualStream
from tests.support import (
    assert_matches_sql,
    bag,
    physical_plan,
    query_records,
    read_table_rows,
    tuples,
)
from tests.tables import NOON, build_arrow_table, make_transaction

SQL = equivalent_sql()


def deliver(job: StreamJob, *batches: list[dict]) -> None:
    """Write one file per batch to the job's input directory, then process pending files, one per micro-batch."""
    input_dir = Path(job.folder) / "inbox"
    input_dir.mkdir(exist_ok=True)
    for rows in batches:
        pq.write_table(
            build_arrow_table(job.table, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
    job.catch_up(
        read_file_stream(job.spark, job.table, str(input_dir), files_per_batch=1)
    )


def run_with_a_crash(job: StreamJob, data_dir: str) -> DataFrame:
    """Stream a table in random order, failing between the second batch's write and its commit, then restarting."""
    rows = read_table_rows(data_dir, job.table.name)
    random.Random(3).shuffle(rows)
    deliver(job, rows[0::3])

    def store_then_fail(batch_df: DataFrame, batch_id: int) -> None:
        type(job).store(job, batch_df, batch_id)
        raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(job, "store", store_then_fail)
        deliver(job, rows[1::3])
    deliver(job, [], rows[2::3])
    return job.read()


def test_attempt_fact(harsh, awkward_dir, tmp_path):
    job = AttemptFactStream(harsh, str(tmp_path), RawZone(harsh, awkward_dir))
    assert_matches_sql(
        run_with_a_crash(job, awkward_dir), awkward_dir, SQL["fact_attempts"]
    )


def test_gateway_health(harsh, awkward_dir, tmp_path):
    def round_ratio(total: int, count: int, precision: str) -> float | None:
        return (
            float((Decimal(total) / count).quantize(Decimal(precision), ROUND_HALF_UP))
            if count
            else None
        )

    hourly_attempts = defaultdict(list)
    for row in query_records(awkward_dir, SQL["fact_attempts"]):
        hourly_attempts[
            row["gateway_provider"],
            row["attempted_at"].replace(minute=0, second=0, microsecond=0),
        ].append(row)
    expected = []
    for group_key, rows in hourly_attempts.items():
        status_counts = Counter(row["attempt_status"] for row in rows)
        rates = [
            round_ratio(100 * status_counts[status], len(rows), "0.01")
            for status in ("SUCCESS", "TIMEOUT")
        ]
        latencies = [row["latency_ms"] for row in rows if row["latency_ms"] is not None]
        expected.append(
            (
                *group_key,
                len(rows),
                *rates,
                round_ratio(sum(latencies), len(latencies), "1"),
                max(latencies, default=None),
            )
        )
    assert bag(
        run_with_a_crash(GatewayHealthStream(harsh, str(tmp_path)), awkward_dir)
    ) == Counter(expected)
    seen_df = (
        harsh.read.parquet(str(tmp_path / "seen"))
        .select("attempt_id", "batch_id")
        .distinct()
    )
    assert seen_df.count() == sum(map(len, hourly_attempts.values()))


def test_intent_progress(harsh, awkward_dir, tmp_path):
    transactions_by_intent = defaultdict(list)
    sort_key = itemgetter("transaction_timestamp", "transaction_id")
    for row in sorted(
        read_table_rows(awkward_dir, "payment_transactions"), key=sort_key
    ):
        transactions_by_intent[row["payment_intent_id"]].append(row)
    assert bag(
        run_with_a_crash(IntentProgressStream(harsh, str(tmp_path)), awkward_dir)
    ) == Counter(
        (
            intent_id,
            len(transactions),
            len({row["payment_method_id"] for row in transactions}),
            transactions[0]["transaction_timestamp"],
            transactions[-1]["transaction_status"],
            next(
                (
                    row["transaction_id"]
                    for row in transactions
                    if row["transaction_status"] == "SUCCESS"
                ),
                None,
            ),
        )
        for intent_id, transactions in transactions_by_intent.items()
    )


def test_settlement_accrual(harsh, awkward_dir, tmp_path):
    balances_df = run_with_a_crash(
        SettlementAccrualStream(harsh, str(tmp_path)), awkward_dir
    )
    assert len(balances_df.columns) == 7
    assert any((tmp_path / "progress" / "state").rglob("*.changelog"))
    assert harsh.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    settlement_headers = query_records(awkward_dir, SQL["monthly_settlement_run"])
    assert bag(balances_df) == Counter(
        map(itemgetter(*balances_df.columns), settlement_headers)
    )


def test_refund_totals(harsh, awkward_dir, tmp_path):
    groups = defaultdict(list)
    for row in query_records(awkward_dir, SQL["fact_refunds"]):
        groups[row["currency"], row["refund_status"]].append(
            (1, row["refund_amount"], row["refund_reason"] == "FRAUD")
        )
    expected = Counter(
        (*group_key, *map(sum, zip(*refunds, strict=True)))
        for group_key, refunds in groups.items()
    )
    assert (
        bag(run_with_a_crash(RefundTotalsStream(harsh, str(tmp_path)), awkward_dir))
        == expected
    )


def test_refund_totals_update_each_batch_and_drop_empty_groups(spark, tmp_path):
    job = RefundTotalsStream(spark, str(tmp_path))
    pending_refund = {"refund_status": "PENDING", "refund_reason": "FRAUD"}
    assert job.read().isEmpty()
    deliver(job, [pending_refund])
    assert tuples(job.read()) == [("x", "PENDING", 1, 100, 1)]
    deliver(
        job,
        [{"refund_status": "PROCESSED", "updated_at": NOON + timedelta(days=1)}],
        [pending_refund],
    )
    assert tuples(job.read()) == [("x", "PROCESSED", 1, 100, 0)]


def test_running_job_processes_files_as_they_arrive(spark, tmp_path):
    job = SettlementAccrualStream(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = job.start(
        read_file_stream(spark, job.table, str(input_dir)), every="200 milliseconds"
    )
    try:
        for count, fee in enumerate(["0.20", "0.41", "0.61"], start=1):
            # Write to a staging path and rename atomically so the job never reads a partial file.
            payment = make_transaction(str(count), amount=Decimal("10.20"))
            pq.write_table(build_arrow_table(job.table, [payment]), tmp_path / "next")
            (tmp_path / "next").rename(input_dir / f"{count}.parquet")
            # Wait twice: the first call may return after a directory listing that began before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert tuples(job.read().select("transaction_count", "platform_fee")) == [
                (count, Decimal(fee))
            ]
    finally:
        query.stop()


COUNTS_SCHEMA = "key string, n bigint"


def test_keyed_table_is_idempotent_on_replay_and_ignores_uncommitted_batches(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"])
    for batch_id, key in [(0, "b"), (1, "a"), (1, "a"), (2, "b"), (2, "b")]:
        table.accumulate(
            create_local_dataframe(spark, [(key, 1)], COUNTS_SCHEMA), batch_id, n=F.sum
        )
    create_local_dataframe(spark, [("a", 99)], COUNTS_SCHEMA).write.parquet(
        str(tmp_path / f"{3:010d}")
    )
    assert dict(tuples(table.read())) == {"a": 1, "b": 2}


def test_keyed_table_update_reads_and_rewrites_only_affected_key_ranges(
    harsh, tmp_path
):
    table = KeyedTable(harsh, str(tmp_path / "a table"), COUNTS_SCHEMA, ["key"])
    files_read = []
    for batch_id in range(4):
        rows = [(f"K{n:04d}", 1) for n in range(150 * batch_id, 150 * batch_id + 150)]
        table.upsert(create_local_dataframe(harsh, rows, COUNTS_SCHEMA), batch_id)
    files_before = set(table.read().inputFiles())

    def merge_counts(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        files_read.extend(existing_df.inputFiles())
        return existing_df.union(updates_df).groupBy("key").agg(F.sum("n").alias("n"))

    table.update(
        create_local_dataframe(harsh, [("K0007", 5), ("K9999", 5)], COUNTS_SCHEMA),
        4,
        merge_counts,
    )
    assert len(files_before) > 15 and len(files_read) == 2
    assert files_before - set(table.read().inputFiles()) == set(files_read)
    assert dict(tuples(table.read())) == {f"K{n:04d}": 1 for n in range(600)} | {
        "K0007": 6,
        "K9999": 5,
    }


def test_prefilter_pushes_down_key_ranges_of_replayed_batch(
    harsh, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", 0)
    table_df = save(
        harsh.range(100_000).selectExpr("format_string('TXN_%010d', id) AS key", "id"),
        str(tmp_path),
    )
    batch_df = table_df.where("id BETWEEN 10000 AND 10999 OR id IN (3, 99999)")
    filtered_df = lookups.prefilter_for_join(table_df, batch_df, "key")
    assert filtered_df.count() == batch_df.count()
    assert "LessThanOrEqual(key,TXN_0000010999)" in physical_plan(filtered_df)
