"""Test that reading a file in byte-range splits yields the same sections and chunks as a whole-file read."""

import random

import pytest

from paymart.retrieval.chunking import document_chunks, markdown_sections
from paymart.retrieval.encoders import token_count_encoder
from paymart.retrieval.knowledge import ingest_folder
from paymart.retrieval.store import VectorStore
from paymart.sources.documents import read_documents
from paymart.sources.workspace import written
from tests.support import bag, tuples


def generate_manual(num_lines: int, seed: int = 0) -> str:
    """Generate Markdown with all heading levels, heading-like lines and multibyte characters that can span splits."""
    rng = random.Random(seed)
    prefixes = [
        "# ",
        "## ",
        "###\t",
        "####　",
        "##\xa0",
        "##### ",
        "#",
        " # ",
        *[""] * 12,
    ]
    bodies = [
        "",
        " ",
        "---",
        "Größe 😀",
        "title\r",
        " # no line",
        "fee " * 40,
        "中文" * 90,
    ]
    return "\n".join(
        rng.choice(prefixes) + rng.choice(bodies) for _ in range(num_lines)
    )


@pytest.fixture
def folder(tmp_path):
    texts = {
        "manual.md": generate_manual(400),
        "late.md": "﻿# no heading\n" + "words " * 30_000 + "\n## At last\n# ",
        "headings.md": "# a\n### b\n## c\n#  \n#### d",
        "tiny.md": "# t\nbody",
        "empty.md": "",
    }
    (tmp_path / "files").mkdir()
    for name, text in texts.items():
        (tmp_path / "files" / name).write_bytes(text.encode())
    return tmp_path / "files"


@pytest.mark.parametrize("range_bytes", [9, 1_500])
def test_split_read_matches_whole_file_sections_and_chunks(harsh, folder, range_bytes):
    whole_df = read_documents(harsh, str(folder))
    splits_df = read_documents(harsh, str(folder), range_bytes=range_bytes)
    splits_df = written(splits_df.selectExpr("*", "spark_partition_id() AS task"))
    manual_splits = sorted(
        tuples(
            splits_df.where("source = 'manual.md'").select("piece_no", "text", "task")
        )
    )
    assert (
        "".join(text for _, text, _ in manual_splits).encode()
        == (folder / "manual.md").read_bytes()
    )
    assert len({partition_id for _, text, partition_id in manual_splits if text}) > 1
    assert bag(markdown_sections(splits_df)) == bag(markdown_sections(whole_df))
    assert bag(document_chunks(splits_df, 50, 300)) == bag(
        document_chunks(whole_df, 50, 300)
    )


def test_vector_store_is_built_and_refreshed_from_splits(spark, folder, tmp_path):
    # Synthetic file with invalid UTF-8 in its last byte range only.
    (folder / "late.md").write_bytes(generate_manual(300, seed=1).encode() + b"\xff")
    whole_store, split_store = (
        VectorStore(spark, str(tmp_path / name), token_count_encoder(8))
        for name in ("whole", "cut")
    )
    ingest_results = bag(
        ingest_folder(str(folder), None, split_store, range_bytes=2_000)
    )
    assert ingest_results == bag(ingest_folder(str(folder), None, whole_store))
    assert [row[3] for row in ingest_results if row[0] == "late.md"] == ["unreadable"]

    (folder / "late.md").write_bytes(generate_manual(300, seed=1).encode())
    split_store.refresh(read_documents(spark, str(folder), range_bytes=2_000))
    whole_store.refresh(read_documents(spark, str(folder)))
    assert sorted(tuples(split_store.read())) == sorted(tuples(whole_store.read()))
