import pytest

import corpus_pipeline
from paymart.llm import bpe, plans
from paymart.llm.corpus import DOCUMENTS_SCHEMA
from paymart.llm.language import TrainingConfig, train_language_model
from paymart.llm.vocabularies import vocabulary_path
from paymart.sources.workspace import written
from tests.llm.corpora import (
    document,
    create_documents_df,
    generate_words,
    with_clashing_columns,
)
from tests.llm.relays import assert_task_memory_bounded
from tests.support import tuples


def test_each_stage_produces_expected_output(spark):
    clean_rows = [
        document(n, generate_words(n, 150, lang), lang, f"s{n % 3}")
        for n, lang in enumerate(["en", "de"] * 20)
    ]
    first_doc_words = clean_rows[0][1].split()
    rows = [
        *clean_rows,
        document(100, "123 456"),
        document(101, [*first_doc_words[:-1], "other"]),
        document(102, [*generate_words(50, 60), *first_doc_words[:70]]),
        document(103, first_doc_words[20:90]),
        document(104, generate_words(51, 100, "de"), None),
    ]
    docs_df, stage_outputs = create_documents_df(spark, rows), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = written(stage(spark, with_clashing_columns(docs_df), ""))
        assert ", ".join(map(" ".join, docs_df.dtypes)) == DOCUMENTS_SCHEMA
        stage_outputs.append({row[0]: row for row in tuples(docs_df)})
    identified, deduplicated, trimmed, sampled = stage_outputs
    assert (
        identified.keys() == {*range(40), 101, 102, 103, 104}
        and identified[104][2] == "de"
    )
    assert deduplicated.keys() == identified.keys() - {101}
    assert trimmed == {
        row[0]: row
        for row in [
            *clean_rows,
            document(102, " ".join(generate_words(50, 60)) + " "),
            identified[104],
        ]
    }
    assert sampled.items() < trimmed.items() and len(sampled) > len(trimmed) / 3
    encoded_df = corpus_pipeline.encode_tokens(
        spark, with_clashing_columns(docs_df), ""
    )
    decoded_df = bpe.decode(encoded_df, vocabulary_path(plans.BYTE_RANKS)).selectExpr(
        "doc_id", "string(decoded)"
    )
    assert dict(tuples(decoded_df)) == {
        doc_id: row[1] for doc_id, row in sampled.items()
    }


def test_unlabelled_corpus_is_filtered_only_when_model_is_provided(spark):
    rows = [
        document(n, generate_words(n, 80, lang), None)
        for n, lang in enumerate(["en", "de", "ru"])
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    with pytest.warns(UserWarning, match="no document has a language"):
        assert (
            sorted(tuples(corpus_pipeline.drop_unidentified(spark, docs_df, "")))
            == rows
        )
    train_rows = [
        document(n, generate_words(9 + n, 80, lang), lang)
        for n, lang in enumerate(["en", "de"] * 9)
    ]
    model = train_language_model(
        create_documents_df(spark, train_rows), TrainingConfig(steps=2_000)
    )
    filtered_df = corpus_pipeline.drop_unidentified(spark, docs_df, "", model)
    assert sorted(tuples(filtered_df.select("doc_id", "lang"))) == [
        (0, "en"),
        (1, "de"),
    ]


@pytest.mark.filterwarnings("ignore:no document has a language")
def test_pipeline_end_to_end(corpus):
    spark, corpus_dir, docs = corpus
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    ids = [row.doc_id for row in rows]
    assert len(set(ids)) == len(ids) >= len(docs) / 4 and set(ids) <= {
        doc["doc_id"] for doc in docs
    }
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in rows)


def test_drop_near_duplicates_task_memory_is_bounded_by_block_size(spark):
    assert_task_memory_bounded(
        spark, lambda docs_df: corpus_pipeline.drop_near_duplicates(spark, docs_df, "")
    )
