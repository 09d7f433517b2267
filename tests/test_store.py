import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from paymart.plans.retrieval import knowledge_base_build
from paymart.retrieval.encoders import Encoder, token_count_encoder
from paymart.retrieval.index import VectorIndex
from paymart.retrieval.knowledge import KnowledgeBase, ingest_folder
from paymart.retrieval.questions import (
    compute_accuracy,
    index_chunks,
    retrieve,
    retrieve_from_index,
)
from paymart.retrieval.store import VectorStore
from paymart.schema import KNOWLEDGE_DOCS, RETRIEVAL_CASES
from paymart.session import SPARK_ERRORS, create_local_dataframe
from paymart.sources.documents import read_documents
from paymart.sources.raw import RawZone
from tests import brute_force
from tests.support import data_files, tuples
from tests.tables import create_table_df


def document(source: str, *topics: str, document_type: str = "guide") -> dict:
    text = "".join(f"# {topic}\n{f'{topic} ' * 60}\n" for topic in topics)
    return {"source": source, "document_type": document_type, "text": text}


def constant_encoder(value: float) -> Encoder:
    return Encoder("constant", lambda texts, mode: [[value]] * len(texts), dimension=1)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_store_contains_every_chunk_with_token_count_embedding(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = tuples(knowledge_base_build(spark, data_dir))
    assert len({row[0] for row in rows} - {None}) == len(rows)
    assert sorted(row[1:] for row in rows) == [
        (
            *key,
            chunk["text"],
            brute_force.metadata(chunk),
            list(brute_force.token_counts(chunk["text"])),
        )
        for key, chunk in sorted(brute_force.chunks(data_dir).items())
    ]


def test_encoder_receives_bounded_batches_and_mode(spark, tmp_path):
    def encode_call_info(texts, mode):
        return [[len(texts), 0] if mode == "document" else [-1, 0]] * len(texts)

    store = VectorStore(
        spark, str(tmp_path), Encoder("calls", encode_call_info, dimension=2)
    )
    store.build(
        create_table_df(spark, KNOWLEDGE_DOCS, [document("a", *map(str, range(45)))]),
        buckets=1,
    )
    assert (
        sorted(vector[0] for (vector,) in tuples(store.read().select("embedding")))
        == [5] * 5 + [20] * 40
    )
    hits_df = retrieve(
        store.read(), create_table_df(spark, RETRIEVAL_CASES, [{}]), store.encoder, k=2
    )
    assert sorted(tuples(hits_df.select("rank", "chunk_no", "similarity"))) == [
        (1, 1, -1),
        (2, 2, -1),
    ]


def test_rebuild_overwrites_store_unless_vectors_fail_validation(spark, tmp_path):
    store = VectorStore(spark, str(tmp_path), constant_encoder(1))
    store.build(
        create_table_df(
            spark, KNOWLEDGE_DOCS, [document(name, "fees") for name in "abcdef"]
        )
    )
    store.build(create_table_df(spark, KNOWLEDGE_DOCS, [document("z", "tax")]))
    wrong_dim_store = VectorStore(
        spark,
        str(tmp_path),
        Encoder("short", lambda texts, mode: [[1.0] * 1_023] * len(texts)),
    )
    with pytest.raises(SPARK_ERRORS, match="1024 numbers"):
        wrong_dim_store.build(
            create_table_df(spark, KNOWLEDGE_DOCS, [document("y", "tax")])
        )
    assert tuples(store.read().select("source")) == [("z",)]
    with pytest.raises(ValueError, match="was built with constant"):
        wrong_dim_store.read()


def test_refresh_encodes_only_new_or_changed_text(harsh, tmp_path):
    unchanged = [document("kept", "fees"), document("blank")]
    old = [
        document("shorter", "a", "b"),
        document("gone", "c"),
        document("filled"),
        document("relabelled", "d"),
    ]
    new = [document("shorter", "b"), document("new", "e"), document("filled", "f")]
    new.append(document("relabelled", "d", document_type="policy"))
    VectorStore(harsh, str(tmp_path), constant_encoder(1)).build(
        create_table_df(harsh, KNOWLEDGE_DOCS, unchanged + old), buckets=3
    )

    store = VectorStore(harsh, str(tmp_path), constant_encoder(2))
    updated_df = create_table_df(harsh, KNOWLEDGE_DOCS, unchanged + new)
    assert dict(tuples(store.refresh(updated_df))) == {
        **dict.fromkeys(["kept", "blank"], "kept"),
        **dict.fromkeys(["shorter", "filled", "relabelled"], "changed"),
        "new": "added",
        "gone": "removed",
    }
    assert sorted(
        tuples(
            store.read().select(
                "source", "metadata.heading", "metadata.document_type", "embedding"
            )
        )
    ) == [
        ("filled", "f", "guide", [2]),
        ("kept", "fees", "guide", [1]),
        ("new", "e", "guide", [2]),
        ("relabelled", "d", "policy", [1]),
        ("shorter", "b", "guide", [1]),
    ]
    files_before = data_files(tmp_path)
    assert [state for _, state in tuples(store.refresh(updated_df))] == ["kept"] * 6
    assert data_files(tmp_path) == files_before

    store.refresh(create_table_df(harsh, KNOWLEDGE_DOCS, []))
    assert store.read().isEmpty()


def test_incremental_refresh_writes_only_new_vectors_and_matches_full_build(
    spark, sample_dir, tmp_path
):
    original_df = RawZone(spark, sample_dir).read(KNOWLEDGE_DOCS)
    updated_df = original_df.where("document_type <> 'join_guide'").selectExpr(
        "IF(document_type = 'policy', 'moved/' || source, source) AS source",
        "document_type",
        "IF(document_type = 'glossary', overlay(text, '!', 300), text) AS text",
    )
    encoded_count = spark.sparkContext.accumulator(0)
    base_encoder = token_count_encoder()
    spy_encoder = Encoder(
        "counted",
        lambda texts, mode: encoded_count.add(len(texts))
        or base_encoder.encode(texts, mode),
    )
    store = VectorStore(spark, str(tmp_path / "a"), spy_encoder)
    fresh_store = VectorStore(spark, str(tmp_path / "b"), base_encoder)
    store.build(original_df)
    original_texts = {row.chunks for row in store.read().collect()}
    files_before = data_files(tmp_path / "a" / "vectors")
    store.refresh(updated_df)
    fresh_store.build(updated_df)

    rows = sorted(tuples(store.read("encoded_in")))
    assert rows == [
        (*row, 1 if row[3] in original_texts else 2)
        for row in sorted(tuples(fresh_store.read()))
    ]
    new_text_count = len({row[3] for row in rows} - original_texts)
    files_after = data_files(tmp_path / "a" / "vectors")
    assert (
        0 < new_text_count < len(original_texts) / 10
        and encoded_count.value == len(original_texts) + new_text_count
    )
    assert files_before < files_after
    assert (
        sum(pq.read_metadata(file).num_rows for file in files_after - files_before)
        == new_text_count
    )
    assert tuples(store.history()) == [
        (1, len(original_texts), len(original_texts)),
        (2, new_text_count, new_text_count),
    ]

    assert store.vectors().count() == fresh_store.vectors().count()
    assert store.purge() == len(original_texts - {row[3] for row in rows}) > 0
    assert store.purge() == 0 and sorted(tuples(store.read("encoded_in"))) == rows


def test_refresh_reuses_vectors_from_interrupted_run(harsh, tmp_path, monkeypatch):
    duplicate_docs = [document(f"copy {n}", "boilerplate") for n in range(40)]
    VectorStore(harsh, str(tmp_path), constant_encoder(1)).build(
        create_table_df(harsh, KNOWLEDGE_DOCS, duplicate_docs), buckets=2
    )
    updated_df = create_table_df(
        harsh, KNOWLEDGE_DOCS, [*duplicate_docs, document("new", "fees", "boilerplate")]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VectorStore, "_swap_chunks", lambda *args: 1 / 0)
        VectorStore(harsh, str(tmp_path), constant_encoder(2)).refresh(updated_df)
    store = VectorStore(harsh, str(tmp_path), constant_encoder(3))
    assert store.read().count() == 40
    store.refresh(updated_df)
    assert sorted(tuples(store.read().select("embedding"))) == [([1],)] * 41 + [([2],)]


def test_long_document_is_distributed_and_replaced_across_all_buckets(spark, tmp_path):
    store = VectorStore(spark, str(tmp_path), constant_encoder(1))
    store.build(
        create_table_df(
            spark, KNOWLEDGE_DOCS, [document("manual", *map(str, range(500)))]
        ),
        buckets=4,
    )
    assert [len(data_files(tmp_path / table)) for table in ("chunks", "vectors")] == [
        4,
        4,
    ]
    store.refresh(
        create_table_df(spark, KNOWLEDGE_DOCS, [document("manual", "abridged")])
    )
    assert tuples(store.read().select("chunk_no", "metadata.heading")) == [
        (1, "abridged")
    ]


def test_task_retry_does_not_drop_or_duplicate_chunks(harsh, tmp_path):
    def flaky_encode(texts, mode):
        if TaskContext.get().attemptNumber() == 0 and any(
            text.startswith("99\n") for text in texts
        ):
            raise ConnectionError("executor lost")
        return [[TaskContext.get().attemptNumber()]] * len(texts)

    store = VectorStore(
        harsh, str(tmp_path), Encoder("flaky", flaky_encode, dimension=1)
    )
    store.build(
        create_table_df(
            harsh, KNOWLEDGE_DOCS, [document("manual", *map(str, range(120)))]
        ),
        buckets=1,
    )
    assert sorted(tuples(store.read().select("chunk_no", "embedding"))) == [
        (n, [1]) for n in range(1, 121)
    ]


def test_index_retrieval_requires_matching_encoder(spark, tmp_path):
    store = VectorStore(spark, str(tmp_path / "store"), token_count_encoder())
    store.build(
        create_table_df(
            spark, KNOWLEDGE_DOCS, [document("a", "fees", "tax", "refunds", "payouts")]
        ),
        buckets=1,
    )
    index = index_chunks(store.read(), str(tmp_path / "index"), store.encoder)
    question_df = create_table_df(spark, RETRIEVAL_CASES, [{"question": "TAX"}])
    assert tuples(retrieve_from_index(index, question_df, store.encoder, k=1)) == [
        (1, 1, "a", 2, "tax", 1.0)
    ]
    with pytest.raises(ValueError, match="was built with token-counts"):
        retrieve_from_index(index, question_df, constant_encoder(1))


def test_index_stays_in_sync_with_store_and_queries_do_not_encode_documents(
    harsh, tmp_path
):
    encoded_count = harsh.sparkContext.accumulator(0)
    base_encoder = token_count_encoder()

    def encode(texts, mode):
        encoded_count.add(len(texts) * (mode == "document"))
        return base_encoder.encode(texts, mode)

    def get_top_hits(*topics: str) -> list[tuple]:
        cases_df = create_table_df(
            harsh,
            RETRIEVAL_CASES,
            [{"case_id": n, "question": topic} for n, topic in enumerate(topics)],
        )
        hits_df = kb.ask(cases_df, k=1).where("similarity > 0.9")
        return sorted(tuples(hits_df.select("source", "metadata.heading", "text")))

    def create_docs_df(*documents: dict):
        return create_table_df(
            harsh,
            KNOWLEDGE_DOCS,
            [document("manual", *(f"topic{n}" for n in range(80))), *documents],
        )

    kb = KnowledgeBase(harsh, str(tmp_path), Encoder("counted", encode))
    kb.build(create_docs_df(document("gone", "fees"), document("changed", "tax")))
    assert [hit[:2] for hit in get_top_hits("fees", "tax", "refunds")] == [
        ("changed", "tax"),
        ("gone", "fees"),
    ]
    updated_df = create_docs_df(
        document("new", "refunds"), document("changed", "payouts")
    )
    kb.refresh(updated_df)
    files_before = data_files(tmp_path)
    kb.refresh(updated_df)
    assert data_files(tmp_path) == files_before
    assert get_top_hits("fees", "tax", "refunds", "payouts") == [
        (source, topic, f"{topic}\n\n{' '.join([topic] * 60)}")
        for source, topic in [("changed", "payouts"), ("new", "refunds")]
    ]
    assert encoded_count.value == 84
    assert VectorIndex(harsh, str(tmp_path / "index")).members.count() == 82


def test_duplicate_chunks_are_indexed_once_and_returned_in_order(spark, tmp_path):
    kb = KnowledgeBase(spark, str(tmp_path), token_count_encoder())
    kb.build(
        create_table_df(
            spark, KNOWLEDGE_DOCS, [document(name, "tax", "fees") for name in "ba"]
        )
    )
    hits_df = kb.ask(
        create_table_df(spark, RETRIEVAL_CASES, [{"question": "fees"}]), k=3
    ).select("rank", "source", "chunk_no")
    assert sorted(tuples(hits_df)) == [(1, "a", 2), (2, "b", 2), (3, "a", 1)]
    assert len(VectorIndex(spark, str(tmp_path / "index"))) == 2


def test_refresh_rebuilds_undersized_or_stale_index(spark, tmp_path):
    kb = KnowledgeBase(spark, str(tmp_path), token_count_encoder())
    question_df = create_table_df(spark, RETRIEVAL_CASES, [{}])
    kb.build(create_table_df(spark, KNOWLEDGE_DOCS, []))
    kb.refresh(create_table_df(spark, KNOWLEDGE_DOCS, [document("first", "fees")]))
    assert tuples(kb.ask(question_df).select("source")) == [("first",)]
    updated_df = create_table_df(spark, KNOWLEDGE_DOCS, [document("second", "fees")])
    kb.store.refresh(updated_df)
    with pytest.raises(ValueError, match="no current index"):
        kb.ask(question_df)
    kb.refresh(updated_df)
    assert tuples(kb.ask(question_df).select("source")) == [("second",)]


def test_ingest_folder_reports_status_of_every_markdown_file(spark, tmp_path):
    text = document("", "fees")["text"].encode()
    # The last file (x.md) is deliberately invalid UTF-8.
    contents = dict.fromkeys(["a.md", "_index.md", "_posts/b.md", "notes.txt"], text)
    contents |= {"empty.md": b"", "x.md": b"\xff"}
    for name, content in contents.items():
        (tmp_path / "files" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "files" / name).write_bytes(content)
    store = VectorStore(spark, str(tmp_path / "store"), token_count_encoder())
    assert sorted(
        tuples(ingest_folder(str(tmp_path / "files"), {"a.md": "policy"}, store))
    ) == [
        ("_index.md", None, len(text), "stored", 1, 305, 61),
        ("_posts/b.md", None, len(text), "stored", 1, 305, 61),
        ("a.md", "policy", len(text), "stored", 1, 305, 61),
        ("empty.md", None, 0, "no_chunks", 0, 0, 0),
        ("x.md", None, 1, "unreadable", 0, 0, 0),
    ]
    with pytest.raises(SPARK_ERRORS, match="x.md is not valid UTF-8"):
        read_documents(spark, str(tmp_path / "files")).collect()


def test_token_count_encoder_ignores_case_and_extra_whitespace():
    vectors = token_count_encoder().encode_all(
        ["Größe fee", " größe\xa0\n FEE ", "größe fee,"], "query"
    )
    assert (vectors[0] == vectors[1]).all()
    assert (vectors[0] != vectors[2]).any()


@pytest.mark.parametrize(
    ("passed", "failed", "percent"), [(1, 7, 12), (3, 5, 38), (0, 0, None)]
)
def test_accuracy_rounds_half_to_even(spark, passed, failed, percent):
    results_df = create_local_dataframe(
        spark, [(True,)] * passed + [(False,)] * failed, "passed boolean"
    )
    assert tuples(compute_accuracy(results_df)) == [(passed, passed + failed, percent)]
