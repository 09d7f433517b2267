from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paymart.llm import plans
from paymart.llm.corpus import read_documents, deterministic_uniform
from paymart.llm.mixing import (
    Temperature,
    compute_marginals,
    sample_mixture,
    rake,
    word_count,
)
from paymart.llm.topics import learn_topics, text_key
from paymart.session import create_local_dataframe
from tests.llm.corpora import (
    document,
    create_documents_df,
    with_clashing_columns,
    words_of,
)
from tests.support import bag, physical_plan, tuples

TARGETS = {
    "topic": {"news": 1, "code": 1},
    "lang": {"en": 3, None: 2},
    "source": {"hot": 0.4, "a": 0.35, "b": 0.25},
}


@pytest.fixture
def described(spark):
    """Return a corpus skewed toward one source, with correlated source, language and topic columns."""
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "IF(id % 10 < 6, 'hot', IF(id % 10 < 8, 'a', IF(id % 20 < 19, 'b', 'unwanted'))) AS source",
        "IF(id % 7 < IF(id % 10 < 6, 5, 3), 'en', NULL) AS lang",
        "IF(id % 11 < IF(id % 7 < 3, 8, 4), 'news', 'code') AS topic",
        "10 + id % 13 AS n",
    )


def reference_probabilities(tokens: np.ndarray, labels: dict[str, list]) -> np.ndarray:
    """Compute sampling probabilities for the default mixture by raking at the document level."""
    budget = plans.MIX_FRACTION * tokens.sum()
    weights = np.full(len(tokens), plans.MIX_FRACTION)
    while True:
        previous_rates = np.minimum(weights, 1)
        for name, target in plans.MIX_TARGETS.items():
            label_ids = np.unique(list(map(repr, labels[name])), return_inverse=True)[1]
            shares = np.bincount(label_ids, tokens) ** (1 / target.value)
            expected = np.bincount(label_ids, tokens * np.minimum(weights, 1))
            weights *= (budget * shares / shares.sum() / np.maximum(expected, 1e-9))[
                label_ids
            ]
        if np.abs(np.minimum(weights, 1) - previous_rates) @ tokens <= 1e-3 * budget:
            return np.minimum(weights, 1)


def test_mixture_sample_matches_reference_raking(corpus, monkeypatch):
    def learn_topics_spy(df):
        topics_df = learn_topics(df)
        topics.update(tuples(topics_df))
        return topics_df

    (spark, corpus_dir, docs), topics = corpus, {}
    monkeypatch.setattr(plans, "learn_topics", learn_topics_spy)
    mixture_df = plans.raked_mixture(spark, corpus_dir)
    rows = mixture_df.collect()
    word_counts = [(doc["doc_id"], len(words_of(doc["text"]))) for doc in docs]
    assert {(row.doc_id, row.n_tokens) for row in rows} <= set(word_counts)
    assert all(0 < row.probability <= 1 for row in rows)
    assert len(rows) >= 0.4 * len(docs)
    assert "Python" not in physical_plan(mixture_df) and "Arrow" not in physical_plan(
        mixture_df
    )

    all_docs = (
        read_documents(spark, corpus_dir)
        .select("*", text_key(), deterministic_uniform("doc_id", seed=0).alias("draw"))
        .collect()
    )
    cells = [(topics.get(doc.text_key), doc.lang, doc.source) for doc in all_docs]
    tokens = np.array([len(words_of(doc.text)) for doc in all_docs], float)
    rates = reference_probabilities(
        tokens,
        {name: [cell[n] for cell in cells] for n, name in enumerate(plans.MIX_TARGETS)},
    )
    cell_rates = {
        cell: rate
        for cell, rate, count in zip(cells, rates, tokens, strict=True)
        if count
    }
    expected = [
        (doc.doc_id, *cell)
        for doc, cell in zip(all_docs, cells, strict=True)
        if doc.draw < cell_rates.get(cell, 0)
    ]
    assert Counter(
        (row.doc_id, row.topic, row.lang, row.source) for row in rows
    ) == Counter(expected)
    assert [row.probability for row in rows] == pytest.approx(
        [cell_rates[r.topic, r.lang, r.source] for r in rows]
    )


def test_weights_match_iterative_proportional_fitting(described):
    cells = rake(described, TARGETS, "n", 0.2, tolerance=1e-6).collect()
    tokens = np.array([cell.tokens for cell in cells], float)
    fitted = tokens.copy()
    for name, shares in list(TARGETS.items()) * 100:
        for value in {cell.cell[name] for cell in cells}:
            mask = np.array([cell.cell[name] == value for cell in cells])
            target_tokens = (
                0.2 * tokens.sum() * shares.get(value, 0) / sum(shares.values())
            )
            fitted[mask] *= target_tokens / max(fitted[mask].sum(), 1e-9)
    assert [cell.probability for cell in cells] == pytest.approx(
        fitted / tokens, abs=1e-5
    )


def test_sample_meets_target_marginals_regardless_of_partitioning(described):
    sample_df = sample_mixture(described, TARGETS, "n", 0.2)
    budget = 0.2 * described.agg(F.sum("n")).first()[0]
    for name, shares in TARGETS.items():
        target_tokens = {
            value: budget * share / sum(shares.values())
            for value, share in shares.items()
        }
        assert dict(tuples(sample_df.groupBy(name).sum("n"))) == pytest.approx(
            target_tokens, rel=0.05
        )
    assert bag(
        sample_mixture(described.repartition(3), TARGETS, "n", 0.2).select("doc_id")
    ) == bag(sample_df.select("doc_id"))


def test_undersized_source_is_fully_sampled_and_shortfall_is_logged(harsh, caplog):
    rows = [(1, "small", 10), (2, "large", 990), (3, "empty", 0), (4, "unknown", None)]
    docs_df = create_local_dataframe(harsh, rows, "doc_id int, source string, n int")
    cells_df = rake(docs_df, {"source": Temperature(1e9)}, "n", 0.5)
    assert dict(tuples(cells_df.select("cell.source", "probability"))) == pytest.approx(
        {"small": 1, "large": 250 / 990}
    )
    marginals = {
        value: (target, expected)
        for _, value, target, expected in tuples(compute_marginals(cells_df))
    }
    assert marginals == {
        "small": pytest.approx((250, 10)),
        "large": pytest.approx((250, 250)),
    }
    assert "cannot meet the targets for source" in caplog.text


def test_rake_raises_on_non_convergence(described):
    with pytest.raises(RuntimeError, match="did not settle in 1 sweeps"):
        rake(described, TARGETS, "n", 0.2, max_sweeps=1)


def test_preserves_nulls_duplicates_and_clashing_columns(spark):
    rows = [
        document(1, "a b"),
        document(1, "a b"),
        document(None, "Copyright c", None, None),
        document(2, None),
    ]
    topic = F.when(F.col("text").contains("Copyright"), "legal").otherwise("general")
    docs_df = with_clashing_columns(create_documents_df(spark, rows)).withColumn(
        "topic", topic
    )
    sample_df = sample_mixture(
        docs_df,
        dict.fromkeys(["topic", "source"], Temperature(1)),
        word_count("text"),
        1.0,
    )
    assert bag(sample_df.drop("probability")) == bag(docs_df.drop("probability"))
    assert bag(sample_df.select("topic", "probability")) == {
        ("general", 1.0): 3,
        ("legal", 1.0): 1,
    }
