from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from paymart.llm.blocks import Blocks
from paymart.llm.corpus import DOCUMENTS_SCHEMA, select_text_columns
from paymart.llm.words import Words
from tests.llm.corpora import (
    document,
    create_documents_df,
    edge_case_documents,
    generate_words,
    words_of,
)
from tests.support import physical_plan, tuples


def word_counts(docs_df, fail_first_attempts: bool = False):
    """Return one row per word occurrence, with that word's corpus-wide count."""

    def extract_keys(block_docs):
        if fail_first_attempts and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")
        words = Words(block_docs["text"])
        return words.hashes, words

    def build_result(block, hashes, words, counts):
        return pa.table({"word": words.strings(), "count": counts})

    return Blocks(select_text_columns(docs_df)).with_counts(
        extract_keys, build_result, "word string, count bigint"
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("ab \n\x0b\x00é\xa0", max_size=40), min_size=1, max_size=5
    ),
    st.integers(1, 3),
)
def test_window_hashes_match_iff_words_match(texts, length):
    words = Words(pa.array(texts, pa.string()))
    expected = list(map(words_of, texts))
    assert words.strings().to_pylist() == [
        word for doc_words in expected for word in doc_words
    ]
    windows = [
        tuple(doc_words[start : start + length])
        for doc_words in expected
        for start in range(len(doc_words) - length + 1)
    ]
    hashes = words.window_hashes(words.window_starts(length), length).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_counts_are_correct_after_task_retries(cramped):
    rows = edge_case_documents()
    expected = Counter(word for row in rows for word in words_of(row[1]))
    counts_df = word_counts(
        create_documents_df(cramped, rows), fail_first_attempts=True
    )
    assert Counter(tuples(counts_df)) == {
        (word, count): count for word, count in expected.items()
    }


def test_counts_are_unchanged_after_shuffle_recomputation(cramped):
    counts_df = word_counts(create_documents_df(cramped, edge_case_documents()))
    jvm_sc = cramped.sparkContext._jsc.sc()
    first_shuffle_id = jvm_sc.newShuffleId()
    expected = Counter(counts_df.collect())
    tracker = jvm_sc.env().mapOutputTracker()
    shuffle_ids = list(
        filter(tracker.containsShuffle, range(first_shuffle_id, jvm_sc.newShuffleId()))
    )
    assert len(shuffle_ids) >= 3
    for lost_ids in (shuffle_ids[:1], shuffle_ids[1:], shuffle_ids[::2]):
        for shuffle_id in lost_ids:
            tracker.unregisterAllMapAndMergeOutput(shuffle_id)
        assert Counter(counts_df.collect()) == expected


def test_documents_are_shuffled_once(spark):
    counts_df = word_counts(create_documents_df(spark, edge_case_documents()))
    counts_df.collect()
    assert "ReusedExchange" in physical_plan(counts_df)


def test_duplicate_texts_do_not_skew_blocks(cramped):
    blocks = Blocks(
        select_text_columns(
            create_documents_df(
                cramped, [document(n, generate_words(0, 20)) for n in range(2000)]
            )
        )
    )
    sizes = np.array(
        tuples(
            blocks.apply(lambda block: pa.table({"n": [len(block.docs)]}), "n bigint")
        )
    )
    assert len(sizes) == blocks.shards.count > 10 and sizes.max() < 1.5 * sizes.mean()


@pytest.mark.parametrize("listed_keys", [1, 1000])
def test_hot_keys_are_balanced_across_blocks_without_row_loss(
    cramped, monkeypatch, listed_keys
):
    monkeypatch.setattr("paymart.llm.blocks.MAX_HOT_KEYS", listed_keys)
    rows = [document(n, generate_words(n, 20)) for n in range(500)] + [
        document(None, None, None, None)
    ] * 1500
    rows += [
        document(7, generate_words(0, 20), source=f"s{n % 2}") for n in range(1001)
    ]
    blocks = Blocks(create_documents_df(cramped, rows))
    sizes = np.array(
        tuples(
            blocks.apply(lambda block: pa.table({"n": [len(block.docs)]}), "n bigint")
        )
    )
    assert len(sizes) == blocks.shards.count > 10 and sizes.max() < 1.5 * sizes.mean()
    assert Counter(
        tuples(blocks.apply(lambda block: block.docs, DOCUMENTS_SCHEMA))
    ) == Counter(rows)


def test_counts_include_all_duplicate_rows(cramped):
    rows = [document(None, "one two")] * 700 + [document(1, "two three")]
    counts_df = word_counts(
        create_documents_df(cramped, rows), fail_first_attempts=True
    )
    assert Counter(tuples(counts_df)) == {
        ("one", 700): 700,
        ("two", 701): 701,
        ("three", 1): 1,
    }
