import pyarrow.parquet as pq
import pytest

from paymart.cli import main
from paymart.jobs.warehouse import Warehouse
from paymart.operators.star import FACTS, load_star
from paymart.schema import REFUNDS
from tests.tables import (
    build_arrow_table,
    valid_parent_rows,
    make_transaction,
    write_tables,
)


@pytest.fixture
def call(spark, capsys):
    """Provide a CLI runner that asserts the exit status and returns stdout and stderr with spaces removed."""

    def run_cli(*args, status: int = 0) -> str:
        assert main(list(map(str, args))) == status
        return "".join(capsys.readouterr()).replace(" ", "")

    return run_cli


@pytest.fixture
def source(tmp_path) -> str:
    transactions = [
        make_transaction("1", currency="EUR"),
        make_transaction("2", "FAILED", currency="EUR"),
    ]
    return write_tables(
        tmp_path / "source",
        **valid_parent_rows(),
        payment_transactions=transactions,
        refunds=[{}],
    )


def test_lists_and_runs_plans(call, source, tmp_path):
    assert "gmv_by_currency:Gross" in call("list")
    assert "|EUR|1|100.00|100.00|" in call(
        "run", "gmv_by_currency", source, "--save", tmp_path / "gmv"
    )


def test_run_passes_and_validates_plan_parameters(call, source):
    assert "|UPI|2|1|50.0|100.00|" in call(
        "run", "method_comparison", source, "--set", "country=x", "names=UPI,WALLET"
    )
    assert "|Weekday|2|" in call(
        "run", "weekend_success_rate", source, "--set", "calendar=2024-07-10,2024-07-10"
    )
    assert "takesn,notsize" in call(
        "run", "worst_merchants", source, "--set", "size=3", status=1
    )


def test_refreshed_warehouse_is_queryable_from_another_database(call, source, tmp_path):
    warehouse_dir = "a relative path"
    reader_args = ("--database", "command_line_reader")
    assert "succeeded" in call(
        "refresh", source, warehouse_dir, "--database", "command_line_writer"
    )
    assert "|row_count|fact_transactions|2.0|" in call(
        "verify", warehouse_dir, tmp_path / "checks", *reader_args
    )
    query_args = ("--by", "method_name", "--where", "currency=EUR,USD", "year=2024")
    assert "|UPI|50.0|" in call(
        "metric", warehouse_dir, "payment_success_rate", *query_args, *reader_args
    )
    assert "|365|" in call(
        "sql",
        warehouse_dir,
        "SELECT count(*) AS n FROM dim_date",
        tmp_path / "answer",
        *reader_args,
    )
    assert "anotherwarehouse" in call(
        "verify", tmp_path / "elsewhere", tmp_path / "checks", *reader_args, status=1
    )


def test_failed_commands_print_error_and_exit_nonzero(call, source, tmp_path):
    assert "TABLE_OR_VIEW_NOT_FOUND" in call(
        "sql", source, "SELECT * FROM tips", tmp_path / "answer", status=1
    )
    assert "PATH_NOT_FOUND" in call(
        "refresh", tmp_path / "nowhere", tmp_path / "warehouse", status=1
    )


def test_settle_extract_merge_and_stream_commands(call, source, tmp_path):
    assert "|3.00|0.54|96.46|" in call(
        "settle", source, tmp_path / "books", "--month", "2024-07", "--fee-rate", "0.03"
    )
    assert "|refunds|1|1|0|100.00|" in call(
        "extract", source, tmp_path / "raw", "--tables", "refunds"
    )
    assert "1foldersrewritten" in call("merge-refunds", source, tmp_path / "fact", 1)
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        build_arrow_table(REFUNDS, [{}]), tmp_path / "inbox" / "first.parquet"
    )
    assert "|INITIATED|1|100.00|0|" in call(
        "stream", "refund-totals", tmp_path / "inbox", tmp_path / "totals"
    )


def test_text_and_incremental_load_commands(call, source, tmp_path):
    # Synthetic data with an invalid boolean in is_active.
    (tmp_path / "banks.csv").write_text(
        "bank_id,bank_name,bank_type,is_active\na,A,PUBLIC,true\nb,B,PUBLIC,perhaps\n"
    )
    output = call(
        "load-text", tmp_path / "banks.csv", tmp_path / "typed", "monday", "banks"
    )
    assert "|[is_active:wrong_type]|1|" in output
    warehouse_dir = tmp_path / "warehouse"
    database_args = ("--database", "command_line_deliveries")
    call("deliver", source, warehouse_dir, 1, *database_args)
    assert "|50.0|" in call(
        "metric", warehouse_dir, "payment_success_rate", *database_args
    )


def test_published_version_is_queryable_from_another_database(call, source, tmp_path):
    versions_dir = tmp_path / "editions"
    writer_args = ("--database", "command_line_releases")
    assert "run1published" in call("release", source, versions_dir, *writer_args)
    assert "write_failedatdim_merchant" in call(
        "release", tmp_path / "nowhere", versions_dir, *writer_args, status=1
    )
    assert "|50.0|" in call(
        "metric",
        versions_dir,
        "payment_success_rate",
        "--database",
        "command_line_subscriber",
    )


def test_warehouse_maintenance_commands(spark, call, source, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    database_args = ("--database", "command_line_upkeep")
    Warehouse(spark, str(warehouse_dir), database_args[1]).build(
        load_star(spark, source), FACTS
    )
    assert "|2024-07|1|1|2|2|" in call(
        "compact", warehouse_dir, "fact_transactions", "--file-rows", 1, *database_args
    )
    call("bucket", warehouse_dir, "--buckets", 2, *database_args)
    assert "|paid|1|" in call("journeys", source, warehouse_dir, *database_args)


def test_loads_summaries_and_vectors_incrementally(call, tmp_path):
    vectors = [{"vec_id": n, "embedding": [1.0, n]} for n in range(3)]
    batch_dir = write_tables(
        tmp_path / "new",
        payment_attempts=[{}],
        payment_transactions=[{}],
        embeddings=vectors,
    )
    assert "1summarieschanged" in call("summarise", batch_dir, tmp_path / "days", 1)
    assert "|1|100.0|100|100|100|100|1|" in call(
        "gateways", tmp_path / "days", "2024-01-01", "2024-12-31"
    )
    report = call(
        "add-vectors",
        f"{batch_dir}/embeddings.parquet",
        tmp_path / "vectors",
        1,
        "--dimension",
        2,
    )
    assert "|1|3|3|1|1.0|" in report


def test_indexes_and_queries_markdown_directory(call, tmp_path):
    docs_dir = tmp_path / "documents"
    store_dir = tmp_path / "store"
    docs_dir.mkdir()
    (docs_dir / "fees.md").write_text(
        "# Fees\n" + "the platform fee is two percent " * 5
    )
    assert "|policy|1|" in call(
        "index", docs_dir, store_dir, "--types", "fees.md=policy"
    )
    (docs_dir / "refunds.md").write_text(
        "# Refunds\n" + "a refund returns the whole amount " * 5
    )
    assert "|added|1|" in call(
        "index", docs_dir, store_dir, "--types", "fees.md=policy"
    )
    assert "|refunds.md|Refunds|" in call(
        "ask", store_dir, "how much does a refund return", "--hits", 1
    )
    assert "|2|1|1|" in call("purge", store_dir)
    assert "toofewquestions" in call(
        "tune", store_dir, write_tables(tmp_path / "cases")
    )
    assert "|fees.md|NULL|167|stored|1|" in call(
        "ingest", docs_dir, tmp_path / "unindexed"
    )
    assert "|fees.md|Fees|" in call(
        "ask", tmp_path / "unindexed", "the fee", "--hits", 1, "--exact"
    )
    assert "dimensionslearned" in call("learn-encoder", docs_dir, tmp_path / "encoder")
    assert "builtwithtoken-counts" in call(
        "ask", store_dir, "fee", "--learned", tmp_path / "encoder", status=1
    )
