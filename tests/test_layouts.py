"""Test that compacting, clustering and bucketing fact tables preserves rows while reducing scans and shuffles."""

import math
import re
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from paymart.jobs import compaction
from paymart.jobs.bucketing import BucketedStar, bucket_facts
from paymart.jobs.compaction import compact
from paymart.jobs.incremental import Delivery, apply_delivery
from paymart.jobs.warehouse import PARTITIONING, Warehouse
from paymart.operators import joins
from paymart.operators.facts import ATTEMPTS, REFUNDS, SETTLEMENTS, TRANSACTIONS
from paymart.operators.star import load_star
from paymart.plans import equivalent_sql
from paymart.sources import catalog
from paymart.sources.partitioned import escape_partition_values
from paymart.sources.raw import RawZone
from paymart.sources.staging import AuditError
from tests.support import assert_matches_sql, bag, data_files, physical_plan, tuples
from tests.test_warehouse import new_warehouse


def assert_range_partitioned(rows: list[tuple], max_file_rows: int) -> None:
    """Given (partition, date key, file) rows, assert each partition's files are bounded, non-overlapping and at least half full on average."""
    partitions = defaultdict(lambda: defaultdict(list))
    for partition, date_key, file in rows:
        partitions[partition][file].append(date_key or 0)
    assert sum(map(len, partitions.values())) == len({row[2] for row in rows})
    for files in partitions.values():
        row_counts = list(map(len, files.values()))
        assert max(row_counts) <= max_file_rows and len(row_counts) <= math.ceil(
            2 * sum(row_counts) / max_file_rows
        )
        date_ranges = sorted(
            (min(date_keys), max(date_keys)) for date_keys in files.values()
        )
        assert all(earlier[1] <= later[0] for earlier, later in pairwise(date_ranges))


def build_unclustered_warehouse(
    spark, data_dir: str, fact: str, warehouse_dir: Path
) -> Warehouse:
    warehouse = new_warehouse(spark, warehouse_dir)
    partition_cols = PARTITIONING.get(fact, ())
    fact_df = escape_partition_values(
        load_star(spark, data_dir).table(fact), partition_cols
    )
    fact_df.repartition(5).write.parquet(
        warehouse.path(fact), partitionBy=list(partition_cols)
    )
    catalog.write_layout(spark, warehouse.path(fact), fact_df.schema, partition_cols)
    warehouse.register([fact])
    return warehouse


def count_files_overlapping_july(warehouse: Warehouse) -> tuple[int, int]:
    """Return (files overlapping July 2024, total files) for the transaction fact, using only Parquet footer statistics."""
    overlapping_count = 0
    files = data_files(Path(warehouse.path(TRANSACTIONS)))
    for footer in map(pq.read_metadata, files):
        date_column = footer.row_group(0).column(footer.schema.names.index("date_key"))
        assert (footer.num_row_groups, date_column.compression) == (1, "SNAPPY")
        overlapping_count += (
            date_column.statistics.min <= 20240731
            and date_column.statistics.max >= 20240701
        )
    return overlapping_count, len(files)


def test_month_overlaps_under_20_percent_of_files_after_compaction(
    spark, sample_dir, tmp_path
):
    warehouse = build_unclustered_warehouse(spark, sample_dir, TRANSACTIONS, tmp_path)
    counts_before = count_files_overlapping_july(warehouse)
    report = compact(warehouse, TRANSACTIONS, 150).report
    overlapping_count, file_count = count_files_overlapping_july(warehouse)
    assert (
        counts_before[0] > 0.9 * counts_before[1] and overlapping_count < file_count / 5
    )
    assert ("2024-07", *counts_before, overlapping_count, file_count) in tuples(report)


def test_fact_table_can_be_clustered_during_build(spark, sample_dir, tmp_path):
    warehouse = new_warehouse(spark, tmp_path)
    warehouse.build(load_star(spark, sample_dir), [TRANSACTIONS], file_rows=150)
    overlapping_count, file_count = count_files_overlapping_july(warehouse)
    assert overlapping_count < file_count / 5


@pytest.mark.parametrize(("fact", "limit"), [(ATTEMPTS, 20), (SETTLEMENTS, 7)])
def test_compaction_preserves_rows_and_is_idempotent(
    harsh, awkward_dir, tmp_path, fact, limit
):
    warehouse = build_unclustered_warehouse(harsh, awkward_dir, fact, tmp_path)
    assert compact(warehouse, fact, limit).folders_rewritten > 0
    assert bag(warehouse.star.table(fact)) == bag(
        load_star(harsh, awkward_dir).table(fact)
    )
    partition_expr = "currency" if fact in PARTITIONING else "0"
    assert_range_partitioned(
        tuples(
            warehouse.star.scan(fact).selectExpr(
                partition_expr, "date_key", "input_file_name()"
            )
        ),
        limit,
    )
    files_before = data_files(tmp_path)
    assert (
        compact(warehouse, fact, limit).folders_rewritten == 0
        and data_files(tmp_path) == files_before
    )


def test_compaction_that_changes_values_fails_audit_and_keeps_original_files(
    spark, awkward_dir, tmp_path, monkeypatch
):
    warehouse = build_unclustered_warehouse(spark, awkward_dir, REFUNDS, tmp_path)
    original_rewrite = compaction._rewrite
    files_before = data_files(tmp_path)
    monkeypatch.setattr(
        compaction,
        "_rewrite",
        lambda df, *args: original_rewrite(df.replace("FRAUD", "OTHER"), *args),
    )
    with pytest.raises(AuditError, match="differ from the stored ones"):
        compact(warehouse, REFUNDS, 10)
    assert data_files(tmp_path) == files_before
    assert bag(warehouse.star.table(REFUNDS)) == bag(
        load_star(spark, awkward_dir).table(REFUNDS)
    )


def test_compaction_merges_batch_partitions_and_allows_further_incremental_loads(
    spark, awkward_dir, tmp_path
):
    warehouse = new_warehouse(spark, tmp_path)
    full_batch = Delivery.read(RawZone(spark, awkward_dir))
    for batch_id in (1, 2):
        subset_df = full_batch.transactions.where(
            f"crc32(transaction_id) % 3 = {batch_id}"
        )
        apply_delivery(warehouse, full_batch._replace(transactions=subset_df), batch_id)
    rows_before = bag(warehouse.star.scan(ATTEMPTS).drop("batch"))
    compact(warehouse, ATTEMPTS, 1_000)
    assert bag(warehouse.star.scan(ATTEMPTS).drop("batch")) == rows_before
    assert [
        path.name for path in Path(warehouse.path(ATTEMPTS), "currency=INR").iterdir()
    ] == ["batch=-1"]
    apply_delivery(warehouse, full_batch, 3)
    assert bag(warehouse.star.table(ATTEMPTS)) == bag(
        load_star(spark, awkward_dir).table(ATTEMPTS)
    )


def test_bucketed_fact_joins_avoid_shuffle_and_split_hot_key(
    harsh, awkward_dir, tmp_path
):
    warehouse = new_warehouse(harsh, tmp_path)
    source = load_star(harsh, awkward_dir)
    warehouse.build(source, [TRANSACTIONS, ATTEMPTS, REFUNDS, "dim_merchant"])
    bucket_facts(warehouse, buckets=4)
    bucketed_star = BucketedStar(warehouse)
    for join in (
        joins.transaction_attempts,
        joins.transactions_with_refunds,
        joins.refund_origins,
    ):
        assert_matches_sql(
            join(bucketed_star), awkward_dir, equivalent_sql()[join.__name__]
        )
        assert "hashpartitioning(transaction_id" in physical_plan(join(warehouse.star))
        shuffle_keys = set(
            re.findall(r"Exchange \w+\((\w+)#", physical_plan(join(bucketed_star)))
        )
        assert shuffle_keys <= {"merchant_id"}

    hot_key, attempt_count = (
        source.table(ATTEMPTS)
        .groupBy("transaction_id")
        .count()
        .orderBy("count")
        .tail(1)[0]
    )
    partition_ids_df = joins.transaction_attempts(bucketed_star).selectExpr(
        "transaction_id", "spark_partition_id()"
    )
    assert (
        max(
            count for (key, _), count in bag(partition_ids_df).items() if key == hot_key
        )
        < attempt_count / 2
    )

    warehouse.build(source, [REFUNDS])
    with pytest.raises(ValueError, match="changed since"):
        BucketedStar(warehouse)


@pytest.mark.parametrize(
    ("fact", "limit"), [(ATTEMPTS, 20), (SETTLEMENTS, 7), (SETTLEMENTS, 10_000)]
)
def test_compaction_sorts_at_most_one_large_file_per_task(
    spark, awkward_dir, tmp_path, monkeypatch, fact, limit
):
    monkeypatch.setattr(compaction, "MAX_SHARED_TASK_ROWS", 0)
    warehouse = build_unclustered_warehouse(spark, awkward_dir, fact, tmp_path)
    compact(warehouse, fact, limit)
    compacted_df = warehouse.star.scan(fact)
    partition_expr = "currency" if fact in PARTITIONING else "0"
    assert (
        max(
            bag(
                compacted_df.selectExpr(
                    "regexp_extract(input_file_name(), 'part-([0-9]+)')"
                )
            ).values()
        )
        <= limit
    )
    assert_range_partitioned(
        tuples(
            compacted_df.selectExpr(partition_expr, "date_key", "input_file_name()")
        ),
        limit,
    )
    assert bag(warehouse.star.table(fact)) == bag(
        load_star(spark, awkward_dir).table(fact)
    )
