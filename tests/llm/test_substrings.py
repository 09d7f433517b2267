import hashlib
import math
import random
from collections import Counter

import pytest

from paymart.llm import plans
from paymart.llm.statements import REPEATED_PASSAGES_SQL
from paymart.llm.substrings import remove_repeats
from tests.llm.corpora import (
    document,
    create_documents_df,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_matches_sql, bag, tuples


def reference_substring_dedup(rows: list[tuple], min_words: int) -> list[tuple]:
    """Return each document's ID, original word count and the words left after substring deduplication."""
    ranked = [
        (math.inf if row[0] is None else row[0], words_of(row[1])) for row in rows
    ]
    first_rank = {}
    for rank, words in sorted(ranked):
        for start in range(len(words) - min_words + 1):
            first_rank.setdefault(" ".join(words[start : start + min_words]), rank)
    results = []
    for row, (rank, words) in zip(rows, ranked, strict=True):
        starts = [
            n
            for n in range(len(words) - min_words + 1)
            if first_rank[" ".join(words[n : n + min_words])] < rank
        ]
        removed_positions = {start + n for start in starts for n in range(min_words)}
        results.append(
            (
                row[0],
                len(words),
                [word for n, word in enumerate(words) if n not in removed_positions],
            )
        )
    return results


def test_substring_dedup_matches_brute_force(corpus):
    spark, folder, docs = corpus
    digests = plans.repeated_passages(spark, folder).toArrow()
    assert_matches_sql(digests, folder, REPEATED_PASSAGES_SQL)
    assert bag(digests) == Counter(
        (
            doc_id,
            count,
            count - len(retained_words),
            hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, count, retained_words in reference_substring_dedup(
            [tuple(doc.values()) for doc in docs], 50
        )
    )


@pytest.mark.parametrize(
    ("min_words", "anchor_words", "seeds_per_group"),
    [(12, 3, 5), (12, 6, 10_000), (9, 9, 2), (13, 1, 40)],
)
def test_frequent_anchors_with_many_partial_matches(
    cramped, min_words, anchor_words, seeds_per_group
):
    rng = random.Random(anchor_words)
    rows = [
        document(rng.randrange(60), rng.choices("ab", k=rng.randrange(90)))
        for _ in range(80)
    ]
    deduped_df = remove_repeats(
        create_documents_df(cramped, rows),
        min_words,
        anchor_words,
        seeds_per_group=seeds_per_group,
    )
    actual = [
        (doc_id, count, words_of(text))
        for doc_id, count, text in tuples(
            deduped_df.select("doc_id", "n_words", "text")
        )
    ]
    assert sorted(actual) == sorted(reference_substring_dedup(rows, min_words))


def test_removes_maximal_repeats_and_preserves_remaining_whitespace(spark):
    passage = " ".join(f"w{n}" for n in range(60))
    short_passage = " ".join(f"w{n}" for n in range(49))
    texts = [
        f"{passage}\n{passage}",
        f" Title\n\n{passage}  é\tend\n{passage}\n",
        f"  {short_passage}\n",
        None,
    ]
    docs = with_clashing_columns(
        create_documents_df(spark, [document(n, text) for n, text in enumerate(texts)])
    )
    deduped_df = remove_repeats(docs, carry=["lang", "block", "target", "n_words"])
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "lang",
        "block",
        "target",
        "n_words",
        "n_removed",
        "repeats",
    ]
    rows = sorted(deduped_df.collect())
    assert [row.text for row in rows] == [
        texts[0],
        " Title\n\né\tend\n",
        texts[2],
        None,
    ]
    assert [row.repeats for row in rows] == [[], [(1, 61), (63, 123)], [], []]
