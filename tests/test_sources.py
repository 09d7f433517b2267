import uuid
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from paymart import schema
from paymart.plans.warehouse import raw_zone_profile
from paymart.session import SPARK_ERRORS, create_local_dataframe
from paymart.sources import files, workspace
from paymart.sources.documents import read_documents
from paymart.sources.partitioned import PartitionedTable
from tests.support import tuples
from tests.tables import write_tables


def test_raw_zone_profile_reports_unreadable_tables_without_failing(spark, tmp_path):
    data_dir = write_tables(tmp_path / "raw", banks=[{}] * 3)
    # Simulate a corrupt table with a file that is not valid Parquet.
    (tmp_path / "raw" / "refunds.parquet").write_text("cut off in transit")
    profile = {
        row[0]: row[1:]
        for row in tuples(raw_zone_profile(spark, data_dir, str(tmp_path / "previews")))
    }
    assert list(profile) == list(schema.OPERATIONAL_TABLES)
    assert profile["banks"] == (
        True,
        3,
        5,
        "bank_id,bank_name,bank_type,country,is_active",
        None,
    )
    unreadable = {name: row for name, row in profile.items() if not row[0]}
    assert set(unreadable) == {"refunds", "settlement_transactions"}
    assert all(row[1:4] == (None, None, None) and row[4] for row in unreadable.values())
    assert spark.read.parquet(str(tmp_path / "previews" / "banks")).count() == 2


def test_read_documents_returns_full_text_and_document_type(spark, tmp_path):
    docs_dir = tmp_path / "hand book+é"
    texts = {
        "fees.md": "# Fees\r\n\r\n2% \U0001f4b3\n",
        "rules/a b+c%.md": "größe",
        "notes.txt": "not Markdown",
    }
    texts |= {
        "_index.md": "\ufeffmarked",
        "_posts/.drafts/b.md": "hidden",
        "empty.md": "",
    }
    for name, text in texts.items():
        (docs_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (docs_dir / name).write_bytes(text.encode())
    assert sorted(
        tuples(read_documents(spark, str(docs_dir), {"fees.md": "policy"}))
    ) == [
        ("_index.md", "document", "\ufeffmarked"),
        ("_posts/.drafts/b.md", "document", "hidden"),
        ("empty.md", "document", ""),
        ("fees.md", "policy", texts["fees.md"]),
        ("rules/a b+c%.md", "document", "größe"),
    ]


def test_partition_overwrite_clears_stale_partitions_and_preserves_others(
    spark, tmp_path
):
    schema_ddl = "part string, n int"
    table = PartitionedTable(spark, str(tmp_path / "a table"), schema_ddl, ["part"])
    assert table.read().isEmpty()
    table.replace(
        create_local_dataframe(
            spark, [("a/b%20 =", 1), (None, 2), ("007", 3)], schema_ddl
        )
    )
    source_partitions = table.partitions_of(table.read().where("n < 3"))
    table.replace(
        table.read(source_partitions).withColumn("part", F.lit("new")),
        source_partitions,
    )
    assert sorted(tuples(table.read())) == [("007", 3), ("new", 1), ("new", 2)]

    with pytest.raises(SPARK_ERRORS):
        table.replace(
            table.read().withColumn("n", F.expr("IF(n = 3, raise_error('lost'), 0)"))
        )
    assert sorted(tuples(table.read())) == [("007", 3), ("new", 1), ("new", 2)]


def test_work_dirs_are_unique_and_under_shared_dir(spark):
    shared_dir = workspace.shared_folder(spark)
    first_dir = workspace.new_folder(spark, "job")
    second_dir = workspace.new_folder(spark, "job")
    assert first_dir != second_dir
    assert shared_dir in first_dir
    assert shared_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize(
    ("master", "local_folder"), [("yarn", "/only/on/this/machine"), ("local[2]", "")]
)
def test_session_without_shared_dir_is_rejected(monkeypatch, master, local_folder):
    monkeypatch.setenv(workspace.WORK_DIR_ENV_VAR, local_folder)
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_only_scratch_tables_are_deleted_on_context_exit(spark):
    persistent_df = workspace.written(spark.range(3))
    with workspace.scratch_tables(spark) as write:
        scratch_df = write(spark.range(5))
        assert scratch_df.count() == 5
    assert not any(files.exists(spark, path) for path in scratch_df.inputFiles())
    assert persistent_df.count() == 3
