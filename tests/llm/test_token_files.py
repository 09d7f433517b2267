import os
import uuid
import zlib
from collections import Counter
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from paymart.llm import plans
from paymart.llm.blocks import BLOCK_BYTES_SETTING
from paymart.llm.huffman import HuffmanCode, limited_code_lengths
from paymart.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
    write_token_ids,
)
from paymart.llm.vocabularies import TokenizerFile, vocabulary_path
from paymart.session import create_local_dataframe
from tests.llm.corpora import (
    document,
    create_documents_df,
    generate_words,
    with_clashing_columns,
)
from tests.llm.relays import assert_task_memory_bounded
from tests.support import session_settings, tuples

ENCODED_SCHEMA = "doc_id bigint, token_ids array<int>"


def test_token_files_match_tokenizer_output_in_doc_id_order(corpus):
    spark, folder, docs = corpus
    tokenizer = Tokenizer.from_file(vocabulary_path(plans.WORD_TOKENIZER))
    expected = Counter()
    for doc in docs:
        ids = [
            *tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids,
            plans.END_ID,
        ]
        expected[
            doc["doc_id"], len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        ] += 1
    rows = sorted(
        tuples(plans.huffman_token_files(spark, folder)), key=lambda row: row[1]
    )
    assert (
        Counter((doc_id, length, checksum) for doc_id, _, length, checksum in rows)
        == expected
    )
    assert [row[1] for row in rows] == list(
        accumulate((row[2] for row in rows), initial=0)
    )[:-1]
    assert [row[0] for row in rows] == sorted(
        (doc["doc_id"] for doc in docs), key=lambda key: (key is None, key or 0)
    )


def test_batch_encoding_matches_per_word_encoding():
    path = vocabulary_path(plans.WORD_TOKENIZER)
    batch_tokenizer = TokenizerFile.read(path)
    reference = Tokenizer.from_file(path)
    fragments = [*"a1.Ị̇́̈́하\xa0 ", "'s", "<|endoftext|>"]

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(fragments), min_size=1, max_size=4).map("".join),
            max_size=6,
        )
    )
    def assert_encodings_match(words):
        assert batch_tokenizer.encode(words) == [
            reference.encode(word).ids for word in words
        ]

    assert_encodings_match()


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.integers(1, 200), min_size=1, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    lengths = limited_code_lengths(np.array(counts), max_bits).astype(int)
    candidates = (
        candidate
        for candidate in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(2.0**-n for n in candidate) <= 1
    )
    assert lengths.max() <= max_bits and (2.0**-lengths).sum() <= 1
    assert lengths @ counts == min(
        np.dot(candidate, counts) for candidate in candidates
    )


def test_codes_are_canonical():
    code = HuffmanCode(np.array([3, 0, 1, 3, 2], np.uint8))
    assert [f"{code.codes[n]:064b}"[: code.lengths[n]] for n in range(5)] == [
        "110",
        "",
        "0",
        "111",
        "10",
    ]


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 40), min_size=1, max_size=300),
    st.integers(1, 20),
    st.integers(6, 20),
)
def test_blocks_decode_independently_from_checkpoints(ids, block_size, max_bits):
    code = HuffmanCode(limited_code_lengths(2 ** np.arange(41), max_bits), block_size)
    bits, checkpoints = code.encode(np.array(ids))
    assert code.decode(bits, checkpoints, len(ids)).tolist() == ids
    last_block = ids[(len(checkpoints) - 1) * block_size :]
    assert code.decode(bits, checkpoints[-1:], len(last_block)).tolist() == last_block


def test_rejects_infeasible_code_lengths_and_missing_codes():
    with pytest.raises(ValueError, match="cannot have codes"):
        limited_code_lengths(np.ones(9, int), 3)
    with pytest.raises(ValueError, match="no code"):
        HuffmanCode(np.array([1, 0], np.uint8)).encode(np.array([1]))


def test_round_trip_with_small_frames_and_clashing_columns(spark, tmp_path):
    docs = with_clashing_columns(
        create_documents_df(
            spark, [document(n, generate_words(n, 5 * n)) for n in range(20)]
        )
    )
    path = vocabulary_path(plans.WORD_TOKENIZER)
    write_token_files(
        docs,
        str(tmp_path / "tokens"),
        path,
        end_id=70_000,
        max_bits=9,
        block_ids=7,
        frame_ids=50,
    )
    rows = read_token_files(spark, str(tmp_path / "tokens")).collect()
    actual = {row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in rows}
    tokenizer = Tokenizer.from_file(path)
    assert actual == {
        n: [*tokenizer.encode(" ".join(generate_words(n, 5 * n))).ids, 70_000]
        for n in range(20)
    }


def test_rejects_tokenizer_that_encodes_whitespace(spark, tmp_path):
    with pytest.raises(ValueError, match="white space"):
        write_token_files(
            create_documents_df(spark, []),
            str(tmp_path),
            vocabulary_path("byte_bpe_50k.json"),
            0,
        )


def test_token_ids_round_trip_by_document_and_by_range(spark, tmp_path):
    rows = [(n, [n * pos % 300 for pos in range(3 * n)]) for n in range(30)] + [
        (30, None),
        (None, [299]),
    ]
    encoded_df = create_local_dataframe(spark, rows[::-1], ENCODED_SCHEMA).selectExpr(
        "*", "'clash' AS ids"
    )
    folder = str(tmp_path / "ids")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_ids(
            encoded_df,
            folder,
            vocabulary_size=300,
            end_id=300,
            block_ids=7,
            frame_ids=50,
        )
    expected = {doc_id: [*(ids or []), 300] for doc_id, ids in rows}
    documents = read_token_files(spark, folder).collect()
    assert {
        row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in documents
    } == expected

    stream = list(enumerate(token for ids in expected.values() for token in ids))
    frame_starts = sorted(
        row.start for row in read_token_range(spark, folder, 0, len(stream)).collect()
    )
    for start, end in [
        (-5, 10_000),
        (0, 1),
        (13, 14),
        (40, 900),
        frame_starts[3:8:4],
        (9, 9),
        (len(stream), 10_000),
    ]:
        chunks = sorted(tuples(read_token_range(spark, folder, start, end)))
        actual = [
            pair
            for offset, ids in chunks
            for pair in enumerate(np.frombuffer(ids, "<u4").tolist(), offset)
        ]
        assert actual == stream[max(start, 0) : end] and all(ids for _, ids in chunks)


def test_empty_input_round_trips(spark, tmp_path):
    folder = str(tmp_path / "ids")
    write_token_ids(
        create_local_dataframe(spark, [], ENCODED_SCHEMA),
        folder,
        vocabulary_size=10,
        end_id=0,
    )
    assert (
        read_token_files(spark, folder).isEmpty()
        and read_token_range(spark, folder, 0, 10).isEmpty()
    )


@pytest.mark.parametrize("token", [None, -1, 256])
def test_rejects_out_of_vocabulary_id(spark, tmp_path, token):
    with pytest.raises(PythonException, match="outside the vocabulary"):
        write_token_ids(
            create_local_dataframe(spark, [(1, [3, token])], ENCODED_SCHEMA),
            str(tmp_path / "ids"),
            256,
            end_id=0,
        )
    assert not (tmp_path / "ids").exists()


def test_task_memory_is_bounded_by_block_size(spark, tmp_path_factory):
    def round_trip(docs):
        folder = str(tmp_path_factory.mktemp("tokens"))
        write_token_files(
            docs, folder, vocabulary_path(plans.WORD_TOKENIZER), plans.END_ID
        )
        return read_token_files(spark, folder)

    assert_task_memory_bounded(spark, round_trip, scale=2)


def test_worker_reuses_tokenizer_across_tasks(spark, tmp_path, monkeypatch):
    calls = spark.sparkContext.accumulator((), AddingAccumulatorParam(()))
    original_encode = TokenizerFile.encode

    def spy_encode(self, words):
        calls.add(
            ((os.getpid(), vars(self._tokenizer).setdefault("mark", uuid.uuid4())),)
        )
        return original_encode(self, words)

    monkeypatch.setattr(TokenizerFile, "encode", spy_encode)
    n_tasks = 4 * spark.sparkContext.defaultParallelism
    docs = create_documents_df(
        spark,
        [document(doc_id, generate_words(doc_id, 200)) for doc_id in range(n_tasks)],
    )
    with session_settings(
        spark,
        {BLOCK_BYTES_SETTING: "1000", "spark.sql.shuffle.partitions": str(n_tasks)},
    ):
        write_token_files(
            docs,
            str(tmp_path / "tokens"),
            vocabulary_path(plans.WORD_TOKENIZER),
            plans.END_ID,
        )
    assert set(Counter(worker_pid for worker_pid, _ in set(calls.value)).values()) == {
        1
    }
