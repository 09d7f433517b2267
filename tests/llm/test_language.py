import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from paymart.llm import plans
from paymart.llm.corpus import read_documents
from paymart.llm.language import (
    LanguageModel,
    TrainingConfig,
    apply_sgd_step,
    identify_languages,
    pack_bucket_counts,
    train_language_model,
    unpacked_counts,
)
from tests.llm.corpora import (
    document,
    create_documents_df,
    generate_words,
    with_clashing_columns,
)
from tests.support import read_table_rows, tuples


def test_predicts_language_of_held_out_documents(corpus):
    spark, corpus_dir, docs = corpus
    rows = plans.language_predictions(spark, corpus_dir).collect()
    assert Counter(
        (row.doc_id, row.held_out, row.lang_pred == "und") for row in rows
    ) == Counter(
        (
            doc["doc_id"],
            doc["doc_id"] is not None
            and zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2,
            not regex.search(r"\p{L}", doc["text"] or ""),
        )
        for doc in docs
    )
    assert all(0 <= row.score <= 1 for row in rows)
    labels = {doc["doc_id"]: doc["lang"] for doc in docs}
    eval_rows = [
        row for row in rows if row.held_out and not row.rejected and labels[row.doc_id]
    ]
    is_correct = [row.lang_pred == labels[row.doc_id] for row in eval_rows]
    assert sum(is_correct) >= 0.95 * len(is_correct) and len(is_correct) >= 0.75 * sum(
        row.held_out for row in rows
    )


def test_scores_of_short_unseen_passages_are_calibrated(spark, sample_dir):
    model = train_language_model(
        read_documents(spark, sample_dir).where("doc_id % 2 = 0")
    )
    unseen = [
        doc
        for doc in read_table_rows(sample_dir, "documents")
        if doc["doc_id"] % 2 and len(doc["text"]) > 200
    ]
    passages = [
        (doc["text"][start : start + 8], doc["lang"])
        for doc in unseen
        for start in (20, 80, 150)
    ]
    predicted, scores = model.predict(pa.array([text for text, _ in passages]))
    is_correct = predicted == [lang for _, lang in passages]
    assert abs(scores.mean() - is_correct.mean()) < 0.1
    assert is_correct[scores >= 0.6].mean() > is_correct[scores < 0.6].mean() + 0.2


def test_rejects_unknown_script_and_predicts_from_text_only(spark):
    rows = [
        document(n, generate_words(n, 50, lang), lang)
        for n, lang in enumerate(["en", "de"] * 15)
    ]
    train_df = with_clashing_columns(create_documents_df(spark, rows))
    model = train_language_model(train_df, TrainingConfig(max_documents=20, steps=2000))
    texts = [
        generate_words(99, 30, "de"),
        generate_words(99, 30, "ru"),
        "1 2 3",
        None,
        [*generate_words(1, 3000), *generate_words(2, 30_000, "de")],
    ]
    docs_df = with_clashing_columns(
        create_documents_df(
            spark, [document(n, text, "en") for n, text in enumerate(texts)]
        )
    )
    predictions_df = identify_languages(docs_df, model)
    assert predictions_df.columns == docs_df.columns
    predicted_lang = F.when(
        ~F.col("rejected") | (F.col("score") == 0), F.col("lang_pred")
    )
    assert tuples(predictions_df.orderBy("doc_id").select(predicted_lang)) == [
        ("de",),
        (None,),
        ("und",),
        ("und",),
        ("de",),
    ]


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = create_documents_df(spark, [document(1, "some words", None)])
    predictions_df = identify_languages(docs_df, train_language_model(docs_df))
    assert tuples(predictions_df.select("lang_pred", "score", "rejected")) == [
        ("und", 0.0, True)
    ]


def test_learns_discriminative_features_from_any_position_in_long_text(spark):
    markers = {"x": ["жук", "quiz", "λόγω"], "y": ["щит", "jazz", "ψυχή"]}
    rows = []
    for doc_id, lang in enumerate("xy" * 6):
        filler, (first, middle, last) = (
            generate_words(doc_id // 2, 1_000),
            markers[lang],
        )
        rows.append(document(doc_id, [first, *filler, middle, *filler, last], lang))
    model = train_language_model(
        create_documents_df(spark, rows), TrainingConfig(steps=3_000)
    )
    assert model.predict(pa.array([*markers["x"], *markers["y"]]))[0].tolist() == list(
        "xxxyyy"
    )


def test_single_language_model_rejects_other_scripts(spark):
    docs_df = create_documents_df(
        spark, [document(n, generate_words(n, 50)) for n in range(20)]
    )
    model = train_language_model(docs_df, TrainingConfig(max_bytes=3_000, steps=10))
    _, scores = model.predict(
        pa.array(
            [
                " ".join(generate_words(99, 30)),
                " ".join(generate_words(99, 30, "ru")),
                "中文字符",
            ]
        )
    )
    assert scores[0] == 1 and max(scores[1:]) < 0.1


def reference_buckets(text: str) -> list[int]:
    padded = [
        b" " + word + b" "
        for word in regex.findall(rb"[a-z\x80-\xff]+", text.lower().encode())
    ]
    subwords = [
        word[pos : pos + size]
        for word in padded
        for size in (2, 3, 4)
        for pos in range(len(word) - size + 1)
    ]
    return [
        max((int.from_bytes(subword, "little") * 0x9E3779B1 % 2**32) >> 14, 1)
        for subword in subwords
    ]


def test_hashing_logits_and_sgd_step_match_reference():
    text = "It's a Größe, a 3rd  größe\nслово"
    rng = np.random.default_rng(0)
    _, (buckets, counts), null_features = map(
        unpacked_counts, pack_bucket_counts(pa.array(["before", text, None]))
    )
    assert not len(null_features[0]) and dict(
        zip(buckets, counts, strict=True)
    ) == Counter(reference_buckets(text))

    embeddings = rng.normal(size=(2**18, 2))
    weights = rng.normal(size=(2, 3))
    embeddings[0] = 0
    model = LanguageModel(
        ("a", "b", "c"), embeddings.copy(), weights.copy(), np.ones(2**18, bool)
    )

    def compute_logits() -> np.ndarray:
        return embeddings[reference_buckets(text)].mean(axis=0) @ weights

    def estimate_gradient(params: np.ndarray, index: tuple) -> float:
        losses = []
        for step in (1e-6, -1e-6):
            params[index] += step
            losses.append(np.log(np.exp(compute_logits()).sum()) - compute_logits()[1])
        return (losses[0] - losses[1]) / 1e-6

    assert model.logits(pa.array([text]))[0][0] == pytest.approx(compute_logits())
    apply_sgd_step(model, buckets, counts / counts.sum(), 1, rate=0.5)
    for before, after, index in (
        (embeddings, model.embeddings, (buckets[3], 1)),
        (weights, model.weights, (0, 2)),
    ):
        assert after[index] == pytest.approx(
            before[index] - 0.5 * estimate_gradient(before, index), abs=1e-6
        )
