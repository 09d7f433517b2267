import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from paymart.llm import plans, suffix_model, symbols
from paymart.llm.blocks import BLOCK_BYTES_SETTING
from paymart.llm.suffix_model import train_suffix_model
from tests.llm.corpora import (
    document,
    create_documents_df,
    with_clashing_columns,
    words_of,
)
from tests.llm.relays import assert_task_memory_bounded
from tests.support import session_settings, tuples


def tokenize_text(text: str | None) -> list[str | None]:
    return [*words_of(text, lower=True), None]


class ReferenceSuffixTree:
    """Reference implementation of the suffix model, using dictionaries keyed by words."""

    def __init__(
        self, texts: list[str], depth: int, min_share: float, min_divergence: float
    ):
        self.depth, counts = depth, defaultdict(Counter)
        for history, token in (event for text in texts for event in self.events(text)):
            for start in range(depth + 1):
                counts[history[start:]][token] += 1
        min_count = max(2, math.ceil(min_share * counts[()].total()))
        self.counts = {
            context: token_counts
            for context, token_counts in counts.items()
            if token_counts.total() >= min_count or not context
        }
        count_of_counts = Counter(
            (len(context), count)
            for context, token_counts in self.counts.items()
            for count in token_counts.values()
        )
        self.discounts = [
            (count_of_counts[n, 1] + 1)
            / (count_of_counts[n, 1] + 2 * count_of_counts[n, 2] + 3)
            for n in range(depth + 1)
        ]
        significant_contexts = [
            context
            for context in self.counts
            if context and self.divergence(context) >= min_divergence
        ]
        self.retained = {
            (),
            *(
                context[start:]
                for context in significant_contexts
                for start in range(depth)
            ),
        }

    def events(self, text: str) -> list[tuple]:
        padded = (None,) * self.depth + tuple(tokenize_text(text))
        return [
            (padded[n - self.depth : n], padded[n])
            for n in range(self.depth, len(padded))
        ]

    def chance(self, context: tuple, token: str | None, leave_out: int = 0) -> float:
        token_counts = self.counts[context]
        discount = self.discounts[len(context)]
        backoff_prob = (
            self.chance(context[1:], token, leave_out)
            if context
            else 1 / (len(token_counts) + 1)
        )
        count = token_counts[token] - leave_out
        n_successors = len(token_counts) - (leave_out and token_counts[token] == 1)
        return (max(count - discount, 0) + discount * n_successors * backoff_prob) / (
            token_counts.total() - leave_out
        )

    def divergence(self, context: tuple) -> float:
        return sum(
            count
            * math.log(
                self.chance(context, token, 1) / self.chance(context[1:], token, 1)
            )
            for token, count in self.counts[context].items()
        )

    def score(self, text: str) -> float:
        log_prob = 0.0
        for history, token in self.events(text):
            context = next(
                history[start:]
                for start in range(self.depth + 1)
                if history[start:] in self.retained
            )
            log_prob += math.log10(self.chance(context, token))
        return log_prob


def phrases(seed: int) -> str:
    """Generate text in which some words depend on the previous one, two or three words."""
    rng = random.Random(seed)
    common_phrases = ["a b c d", "x b c e", "y c f", "A", "b", "q"]
    return " ".join(
        rng.choice([*common_phrases, f"rare{rng.randrange(300)}"])
        for _ in range(rng.randrange(60))
    )


def test_counts_and_base_scores(corpus):
    spark, folder, docs = corpus
    held_out = [
        doc["doc_id"] is not None and zlib.crc32(str(doc["doc_id"]).encode()) % 10 == 0
        for doc in docs
    ]
    train_texts = [
        doc["text"]
        for doc, is_held_out in zip(docs, held_out, strict=True)
        if not is_held_out
    ]
    counts = Counter(token for text in train_texts for token in tokenize_text(text))
    total, expected = counts.total(), []
    for doc, is_held_out in zip(docs, held_out, strict=True):
        token_counts = [counts[token] for token in tokenize_text(doc["text"])]
        base_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        expected.append(
            (
                doc["doc_id"],
                is_held_out,
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                base_score,
            )
        )
    actual = tuples(plans.suffix_tree_scores(spark, folder))
    for rows in (actual, expected):
        rows.sort(key=lambda row: (str(row[:5]), row[5]))
    assert [row[:6] for row in actual] == [
        (*row[:5], pytest.approx(row[5], rel=1e-12)) for row in expected
    ]
    assert all(-math.inf < row[6] < 0 for row in actual)
    assert sum(row[6] - row[5] for row in actual if row[1]) >= 0


@pytest.mark.parametrize(("depth", "min_share"), [(3, 1e-5), (2, 0.01), (0, 0.01)])
def test_scores_match_reference_suffix_tree(cramped, depth, min_share):
    texts = [*map(phrases, range(100)), None, "never seen"]
    reference = ReferenceSuffixTree(texts[:80], depth, min_share, 2.0)
    assert max(map(len, reference.retained)) == depth and (
        not depth or len(reference.retained) < len(reference.counts)
    )
    for context in reference.retained:
        assert sum(
            reference.chance(context, token)
            for token in [*reference.counts[()], "unknown"]
        ) == pytest.approx(1)
    docs = with_clashing_columns(
        create_documents_df(cramped, [document(*row) for row in enumerate(texts)])
    )
    scores = train_suffix_model(docs.where("doc_id < 80"), depth, min_share).score(docs)
    assert [row.score for row in sorted(scores.collect())] == pytest.approx(
        list(map(reference.score, texts))
    )


def test_rare_context_is_retained_in_large_corpus(spark):
    # Synthetic data: a phrase that occurs three times among half a million tokens.
    filler = "a b c d " * 250
    phrase = "seldom seen phrase"
    texts = [filler] * 500 + [phrase] * 3
    reference = ReferenceSuffixTree(texts, 3, 0, 2.0)
    assert ("seldom",) in reference.retained
    model = train_suffix_model(
        create_documents_df(spark, [document(*row) for row in enumerate(texts)])
    )
    eval_texts = [filler, phrase, "a seldom seen b"]
    scores = model.score(
        create_documents_df(spark, [document(*row) for row in enumerate(eval_texts)])
    )
    assert [row.score for row in sorted(scores.collect())] == pytest.approx(
        list(map(reference.score, eval_texts))
    )


@pytest.mark.parametrize(("block_bytes", "trunk_depth"), [(1_000, 3), (8 << 20, 0)])
def test_scores_are_independent_of_trunk_depth(spark, block_bytes, trunk_depth):
    texts = [*map(phrases, range(100)), None, "never seen"]
    reference = ReferenceSuffixTree(texts[:80], 3, 0, 2.0)
    docs = create_documents_df(spark, [document(*row) for row in enumerate(texts)])
    with session_settings(spark, {BLOCK_BYTES_SETTING: str(block_bytes)}):
        model = train_suffix_model(docs.where("doc_id < 80"))
        scores = sorted(model.score(docs).collect())
    assert model.tree.depth == trunk_depth and len(model.tree) < len(reference.counts)
    assert model.n_contexts == len(reference.retained)
    assert [row.score for row in scores] == pytest.approx(
        list(map(reference.score, texts))
    )


def test_model_is_independent_of_sample_and_lexicon_size(spark, monkeypatch):
    monkeypatch.setattr(suffix_model, "SAMPLED_OCCURRENCES", 12)
    monkeypatch.setattr(symbols, "MAX_LEXICON_WORDS", 8)
    texts = [*map(phrases, range(400)), None, "", "never seen"]
    reference = ReferenceSuffixTree(texts[:300], 3, 0, 2.0)
    docs = create_documents_df(spark, [document(*row) for row in enumerate(texts)])
    with session_settings(spark, {BLOCK_BYTES_SETTING: "4000"}):
        model = train_suffix_model(docs.where("doc_id < 300"))
        scores = sorted(model.score(docs).collect())
    assert model.tree.depth > 1 and 0 < len(model.lexicon.value) <= 8
    assert (
        model.n_contexts == len(reference.retained)
        and scores[0].train_tokens == reference.counts[()].total()
    )
    assert [row.score for row in scores] == pytest.approx(
        list(map(reference.score, texts)), rel=1e-12
    )


@pytest.mark.parametrize("count", [60, 400])
def test_trunk_size_stays_bounded_as_corpus_grows(spark, monkeypatch, count):
    monkeypatch.setattr(suffix_model, "MAX_TRUNK_CONTEXTS", 40)
    texts = list(map(phrases, range(count)))
    docs = create_documents_df(spark, [document(*row) for row in enumerate(texts)])
    with session_settings(spark, {BLOCK_BYTES_SETTING: "2000"}):
        model = train_suffix_model(docs)
        scores = sorted(model.score(docs.where("doc_id < 20")).collect())
    assert 1 < len(model.tree) <= 41
    reference = ReferenceSuffixTree(texts, 3, 0, 2.0)
    assert [row.score for row in scores] == pytest.approx(
        list(map(reference.score, texts[:20]))
    )


def test_model_trained_on_empty_input_scores_zero(spark):
    docs = create_documents_df(spark, [document(1, "some words")])
    assert tuples(train_suffix_model(docs.limit(0)).score(docs)) == [
        (1, 3, 0, 0, 0.0, 0.0)
    ]


def test_task_memory_is_bounded_by_block_size(spark):
    def train_and_score(docs):
        return (
            train_suffix_model(docs)
            .score(docs)
            .selectExpr("doc_id", "n_known", "train_tokens", "round(score, 6)")
        )

    assert_task_memory_bounded(spark, train_and_score)
