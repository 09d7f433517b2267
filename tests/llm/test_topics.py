import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from paymart.llm.topics import TERM_BUCKETS, learn_topics, text_key, with_topics
from paymart.session import create_local_dataframe
from tests.llm.corpora import document, create_documents_df, with_clashing_columns
from tests.support import tuples


def article(number: int) -> tuple:
    """Generate a synthetic document with words from one of two languages and terms from one of three subjects."""
    rng = random.Random(number)
    lang = ["en", None][number % 2]
    subject = "xyz"[number % 3]
    words = [
        f"{lang or 'other'}{letter}"
        for letter in rng.sample("abcdefghijklmnopqrst", 16)
    ]
    return document(
        number,
        words + [subject + letter for letter in rng.sample("abcdefghijkl", 9)],
        lang,
    )


def reference_topics(
    rows: list[tuple], terms: dict[str, list[int]], iterations: int
) -> list[int]:
    """Assign topics using spherical k-means on dense vectors.

    `terms` maps each word to its hash, followed by its sign in each initial centroid.
    """
    signs = {term: term_signs for term, *term_signs in terms.values()}
    has_term = np.array(
        [
            [term in {terms[word][0] for word in row[1].split()} for term in signs]
            for row in rows
        ]
    )
    idf = np.log((len(rows) + 1) / has_term.sum(axis=0))
    vectors = has_term * idf / np.linalg.norm(has_term * idf, axis=1, keepdims=True)
    for lang in {row[2] for row in rows}:
        lang_mask = np.array([row[2] == lang for row in rows])
        vectors[lang_mask] -= vectors[lang_mask].mean(axis=0)
    centroids = np.array(list(signs.values())) * idf[:, None]
    for _ in range(iterations + 1):
        topics = (
            vectors @ centroids / np.maximum(np.linalg.norm(centroids, axis=0), 1e-9)
        ).argmax(axis=1)
        centroids = vectors.T @ np.eye(centroids.shape[1])[topics]
    return topics.tolist()


def test_topics_match_dense_k_means_and_cluster_by_subject_not_language(harsh):
    rows = list(map(article, range(120)))
    edge_cases = [
        *[rows[0]] * 30,
        document(None, rows[1][1], None),
        document(200, None),
        document(201, "12 !"),
    ]
    docs = with_clashing_columns(create_documents_df(harsh, rows + edge_cases))
    labelled_df = with_topics(
        docs.withColumn("text_key", text_key()), learn_topics(docs, passes=2)
    )
    assignments = tuples(labelled_df.select("doc_id", "topic"))
    topics = dict(assignments)
    assert len(assignments) == len(rows + edge_cases) and len(set(assignments)) == len(
        topics
    )
    assert (topics[None], topics[200], topics[201]) == (topics[1], None, None)

    words_df = create_local_dataframe(
        harsh, {(word,) for row in rows for word in row[1].split()}, "word string"
    )
    hashed_df = words_df.withColumn("term", F.hash("word").bitwiseAND(TERM_BUCKETS - 1))
    signs_df = hashed_df.selectExpr(
        "*", *(f"(hash(term, 0, 'topic{n}') & 2) - 1 AS sign{n}" for n in range(6))
    )
    assert [topics[n] for n in range(120)] == reference_topics(
        rows, {word: hash_and_signs for word, *hash_and_signs in tuples(signs_df)}, 2
    )

    contingency = Counter((topics[n], n % 3) for n in range(120))
    assert sum(
        max(contingency[topic, subject] for subject in range(3)) for topic in range(6)
    ) >= 0.9 * len(rows)
