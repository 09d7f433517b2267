import base64
import math
import random
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pytest
import sentencepiece
import tiktoken

from paymart.llm import plans
from paymart.llm.distinct_words import split_document_batches
from paymart.llm.quality import BASE_COUNTS, evaluate_quality, measure_texts
from paymart.llm.vocabularies import ByteRanks, SentencePieces, vocabulary_path
from tests.llm.corpora import (
    document,
    create_documents_df,
    generate_words,
    with_clashing_columns,
    words_of,
)
from tests.llm.relays import assert_task_memory_bounded
from tests.support import bag, read_table_rows, tuples


@pytest.fixture(scope="module")
def vocabularies() -> dict:
    return {"piece": SentencePieces.read(vocabulary_path(plans.SENTENCE_PIECES))}


def reference_quality_counts(text: str) -> tuple:
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 50 or 100 * repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def test_base_counts_match_reference_and_prose_is_kept(corpus):
    spark, folder, docs = corpus
    results = plans.fertility_verdicts(spark, folder).toArrow()
    expected = Counter(
        (doc["doc_id"], *reference_quality_counts(doc["text"] or "")) for doc in docs
    )
    assert bag(results.select(["doc_id", *BASE_COUNTS, "base_failed"])) == expected
    outcomes = bag(results.select(["base_failed", "kept"]))
    assert outcomes.keys() <= {(True, False), (False, True), (False, False)}
    assert outcomes[False, False] <= 0.05 * outcomes[False, True]


def test_metrics_match_full_text_tokenization(spark, vocabularies):
    model = sentencepiece.SentencePieceProcessor(
        model_proto=vocabularies["piece"].content
    )
    texts = [" ".join(generate_words(1, 80, "de")), "𓀀𓀁 rare  signs\n𓀂 and and and"]
    docs = create_documents_df(
        spark, [document(*row) for row in enumerate([*texts, None])]
    )
    metric_rows = sorted(tuples(measure_texts(docs, vocabularies)))
    for text, row in zip(texts, metric_rows, strict=False):
        ids = model.encode(" ".join(words_of(text)))
        entropy = -sum(
            count / len(ids) * math.log2(count / len(ids))
            for count in Counter(ids).values()
        )
        expected = (
            len("".join(words_of(text))) / len(ids),
            sum(map(model.is_byte, ids)) / len(ids),
            entropy,
        )
        assert row[-3:] == pytest.approx(expected)
    assert metric_rows[-1][-3:] == (None, None, None)


def test_thresholds_are_computed_per_language_or_script(cramped, vocabularies):
    rng = random.Random(0)

    def generate_glyphs() -> list[str]:
        return [
            "".join(chr(0x13000 + rng.randrange(400)) for _ in range(4))
            for _ in range(80)
        ]

    rows = [document(n, generate_words(n, 100)) for n in range(30)] + [
        document(30 + n, generate_glyphs(), None) for n in range(10)
    ]
    # Synthetic junk that passes the base rules: base64 data, characters from another script, and filler.
    junk = {
        100: (
            [base64.b64encode(rng.randbytes(12)).decode() for _ in range(80)],
            "piece_chars_per_token",
        ),
        101: (generate_glyphs(), "piece_byte_share"),
        102: (["the" * n for n in range(1, 80)], "piece_entropy"),
    }
    docs = create_documents_df(
        cramped, rows + [document(doc_id, words) for doc_id, (words, _) in junk.items()]
    )
    results = {
        row.doc_id: row
        for row in evaluate_quality(with_clashing_columns(docs), vocabularies).collect()
    }
    assert {doc_id for doc_id, row in results.items() if not row.kept} == junk.keys()
    assert all(
        metric in results[doc_id].outside for doc_id, (_, metric) in junk.items()
    )
    assert {row.band_group for row in results.values()} == {
        "lang:en",
        "script:EGYPTIAN",
    }


def test_rejects_junk_only_groups_and_keeps_rare_languages(spark, vocabularies):
    rng = random.Random(0)
    # Synthetic base64 junk: a language's only document, one with no language, and all 50 documents of a language.
    junk = [
        [base64.b64encode(rng.randbytes(12)).decode() for _ in range(80)]
        for _ in range(52)
    ]
    rows = [
        document(100 + n, words, lang)
        for n, (words, lang) in enumerate(zip(junk, ["sw", None, *["yo"] * 50]))
    ]
    rows += [document(n, generate_words(n, 100)) for n in range(30)]
    rows += [
        document(30, generate_words(30, 100, "de"), "de"),
        document(31, generate_words(31, 100, "ru"), None),
    ]
    quality_df = evaluate_quality(create_documents_df(spark, rows), vocabularies)
    assert sorted(tuples(quality_df.where("kept").select("doc_id"))) == list(
        zip(range(32))
    )


def test_filtering_with_both_vocabularies_matches_python_reference(spark, sample_dir):
    sp_model = sentencepiece.SentencePieceProcessor(
        model_file=vocabulary_path(plans.SENTENCE_PIECES)
    )
    ranks = ByteRanks.read(vocabulary_path(plans.MULTILINGUAL_RANKS)).ranks
    bpe = tiktoken.Encoding(
        "words", pat_str=" [^ ]+", mergeable_ranks=ranks, special_tokens={}
    )
    byte_ids = {
        rank for token, rank in ranks.items() if len(token) == 1 and token[0] > 127
    }

    def compute_metrics(words: list[str]) -> Iterator[float]:
        text = " ".join(words)
        for ids, is_byte in (
            (sp_model.encode(text), sp_model.is_byte),
            (bpe.encode(f" {text}"), byte_ids.__contains__),
        ):
            probs = np.array(list(Counter(ids).values())) / len(ids)
            yield from (
                len("".join(words)) / len(ids),
                sum(map(is_byte, ids)) / len(ids),
                -probs @ np.log2(probs),
            )

    valid_docs = [
        doc
        for doc in read_table_rows(sample_dir, "documents")
        if not reference_quality_counts(doc["text"])[-1]
    ]
    expected_ids = set()
    for lang in {doc["lang"] for doc in valid_docs}:
        words_by_doc = {
            doc["doc_id"]: words_of(doc["text"])
            for doc in valid_docs
            if doc["lang"] == lang
        }
        metrics = np.array(
            [list(compute_metrics(words)) for words in words_by_doc.values()]
        )
        q1, median, q3 = np.percentile(metrics.round(3), [25, 50, 75], axis=0)
        low = np.minimum(median * ([1 / 1.15, 0, 0.8] * 2), median - 4 * (q3 - q1))
        high = np.maximum(
            median * ([1.15, 1, np.inf] * 2) + [0, 0.05, 0] * 2, median + 4 * (q3 - q1)
        )
        for (doc_id, words), doc_metrics in zip(
            words_by_doc.items(), metrics, strict=True
        ):
            floors = [
                1.5 * len("".join(words)) / len("".join(words).encode()),
                0,
                2.5,
            ] * 2
            if (np.maximum(low, floors) <= doc_metrics).all() and (
                doc_metrics <= high
            ).all():
                expected_ids.add(doc_id)
    assert {
        row.doc_id
        for row in plans.fertility_verdicts(spark, sample_dir).where("kept").collect()
    } == expected_ids


def test_task_memory_is_bounded_by_block_size(spark, vocabularies):
    def evaluate_documents(docs):
        return evaluate_quality(docs, vocabularies).selectExpr(
            "* EXCEPT (outside)", "string(outside)"
        )

    assert_task_memory_bounded(spark, evaluate_documents, scale=2)


def test_each_row_of_a_large_corpus_is_in_exactly_one_batch(cramped):
    rows = [document(n % 300, generate_words(n % 350, 80)) for n in range(400)] + [
        document(None, None)
    ] * 3
    batches = [
        bag(batch)
        for batch in split_document_batches(create_documents_df(cramped, rows))
    ]
    assert (
        len(batches) > 1 and all(batches) and sum(batches, Counter()) == Counter(rows)
    )
