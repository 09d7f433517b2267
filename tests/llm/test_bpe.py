import hashlib
from collections import Counter

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from paymart.llm import bpe, plans
from paymart.llm.distinct_words import encode_distinct_words, explode_words
from paymart.llm.vocabularies import ByteRanks, vocabulary_path
from paymart.session import create_local_dataframe
from tests.llm.corpora import (
    document,
    create_documents_df,
    edge_case_documents,
    with_clashing_columns,
    words_of,
)
from tests.llm.relays import assert_task_memory_bounded
from tests.support import bag, physical_plan, tuples


@pytest.fixture(scope="module")
def ranks_path() -> str:
    return vocabulary_path(plans.BYTE_RANKS)


@pytest.fixture(scope="module")
def library(ranks_path) -> tiktoken.Encoding:
    ranks = ByteRanks.read(ranks_path).ranks
    return tiktoken.Encoding(
        "whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_token_ids_match_tiktoken_and_round_trip(corpus, library):
    spark, folder, docs = corpus
    expected = Counter()
    for doc in docs:
        ids = library.encode_ordinary(doc["text"] or "")
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), doc["text"] or "")
        )
        expected[doc["doc_id"], len(ids), *digests] += 1
    assert bag(plans.bpe_round_trip(spark, folder)) == expected


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text(" \n\t\x1c\x85\xa0   　a's1.é䀀😀", max_size=12), min_size=1, max_size=4
    )
)
def test_pre_tokens_match_split_pattern(texts):
    words, indices = bpe.explode_pre_tokens(pa.chunked_array([texts]))
    pre_tokens = [
        [words[index].as_py() for index in doc_indices]
        for doc_indices in indices.to_pylist()
    ]
    assert pre_tokens == [regex.findall(bpe.SPLIT_PATTERN, text) for text in texts]


def test_each_distinct_word_is_encoded_once(cramped):
    rows = edge_case_documents()
    num_encoded = cramped.sparkContext.accumulator(0)

    def encode(words):
        num_encoded.add(len(words))
        return [[len(word)] for word in words]

    docs_df = create_documents_df(cramped, rows)
    lengths_df = encode_distinct_words(
        docs_df,
        explode_words,
        encode,
        lambda _, ids: pa.table({"n": ids}),
        "n array<int>",
    )
    assert sorted(tuples(lengths_df)) == sorted(
        (list(map(len, words_of(row[1]))),) for row in rows
    )
    assert num_encoded.value == len({word for row in rows for word in words_of(row[1])})


def test_unknown_and_null_ids_decode_to_null(spark, ranks_path):
    id_lists = [[15496], [], None, [15496, 10**6], [-1], [None]]
    encoded_df = create_local_dataframe(
        spark, enumerate(id_lists), "doc_id bigint, token_ids array<int>"
    )
    assert [row[2] for row in sorted(tuples(bpe.decode(encoded_df, ranks_path)))] == [
        b"Hello",
        b"",
        *[None] * 4,
    ]


def test_clashing_columns_are_ignored_or_replaced(spark, ranks_path):
    encoded_df = bpe.encode(
        with_clashing_columns(create_documents_df(spark, [document(1, "Hello")])),
        ranks_path,
    )
    assert tuples(
        bpe.decode(encoded_df.selectExpr("*", "0 AS decoded"), ranks_path)
    ) == [(1, [15496], b"Hello")]


def test_null_and_empty_texts_encode_to_empty_arrays(spark, ranks_path):
    docs_df = create_documents_df(spark, [document(1, None), document(2, "")])
    assert sorted(tuples(bpe.encode(docs_df, ranks_path))) == [(1, []), (2, [])]


def test_task_memory_is_bounded_regardless_of_block_count(spark):
    ranks_path = vocabulary_path(plans.BYTE_RANKS)
    columns = ("doc_id", "string(token_ids)")
    assert_task_memory_bounded(
        spark,
        lambda docs_df: bpe.encode(docs_df, ranks_path).selectExpr(*columns),
        scale=2,
    )


def test_decodes_all_tokens_without_python_worker(spark, ranks_path, library):
    encoded_df = spark.range(library.n_vocab).selectExpr(
        "array(id, id % 256) AS token_ids"
    )
    decoded_df = bpe.decode(encoded_df, ranks_path)
    assert not regex.search("Python|InArrow|InPandas", physical_plan(decoded_df))
    id_lists = [[token_id, token_id % 256] for token_id in range(library.n_vocab)]
    assert sorted(tuples(decoded_df)) == [
        (ids, library.decode_bytes(ids)) for ids in id_lists
    ]
