import pytest
import tiktoken

from paymart.llm import bpe, plans
from paymart.llm.copies import replicate_rows, with_group_row_numbers
from paymart.llm.corpus import read_documents
from paymart.llm.statements import (
    NEAR_DUPLICATE_CLASSES_SQL,
    NEAR_DUPLICATE_LINKS_SQL,
    REPEATED_PASSAGES_SQL,
)
from paymart.llm.vocabularies import ByteRanks, vocabulary_path
from paymart.session import create_local_dataframe
from tests.llm.corpora import document, generate_words, write_corpus
from tests.support import assert_matches_sql, session_settings, tuples

# Two groups of duplicate rows, one with a null ID. Each exceeds the block size of the `cramped` session.
DUPLICATE_ROWS = [
    *(document(n, generate_words(n, 70)) for n in range(30)),
    *[document(20, [*generate_words(3, 70), "more"])] * 150,
    *[document(None, generate_words(4, 70))] * 150,
]


@pytest.fixture(scope="module")
def repeated_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("repeated"), DUPLICATE_ROWS, [])


def test_replicate_rows_assigns_sequential_indices(spark):
    counts = [1, 2, 3, 4, 99, 100, 101]
    replicated_df = replicate_rows(
        create_local_dataframe(spark, enumerate(counts), "key int, count bigint"), "key"
    )
    assert sorted(tuples(replicated_df)) == [
        (key, index) for key, count in enumerate(counts) for index in range(count)
    ]


def test_group_row_numbers_are_consecutive_across_partitions_and_ties(spark):
    groups = {"a": [n % 17 for n in range(300)], "b": [5] * 40, "c": [0]}
    df = create_local_dataframe(
        spark,
        [(name, value) for name, values in groups.items() for value in values],
        "name string, v int",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_rows = sorted(
            tuples(
                with_group_row_numbers(df, "name", ["v"]).select("name", "place", "v")
            )
        )
    assert numbered_rows == [
        (name, *pair)
        for name, values in groups.items()
        for pair in enumerate(sorted(values))
    ]


def test_duplicate_rows_keep_all_links(cramped, repeated_dir):
    assert_matches_sql(
        plans.near_duplicate_classes(cramped, repeated_dir),
        repeated_dir,
        NEAR_DUPLICATE_CLASSES_SQL,
    )
    assert_matches_sql(
        plans.near_duplicate_links(cramped, repeated_dir),
        repeated_dir,
        NEAR_DUPLICATE_LINKS_SQL,
    )


def test_removes_repeated_passages_from_all_duplicate_rows(cramped, repeated_dir):
    assert_matches_sql(
        plans.repeated_passages(cramped, repeated_dir),
        repeated_dir,
        REPEATED_PASSAGES_SQL,
    )


def test_encodes_all_duplicate_rows(cramped, repeated_dir):
    path = vocabulary_path(plans.BYTE_RANKS)
    ranks = ByteRanks.read(path).ranks
    reference = tiktoken.Encoding(
        "whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded = tuples(bpe.encode(read_documents(cramped, repeated_dir), path))
    assert sorted(encoded, key=str) == sorted(
        ((row[0], reference.encode(row[1])) for row in DUPLICATE_ROWS), key=str
    )
