import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from paymart.llm import spelling
from paymart.llm.corpus import read_documents
from paymart.llm.frequency_trie import (
    NUM_LETTER_GROUPS,
    SearchFrontier,
    EncodedWords,
    traverse_trie,
    assign_letter_groups,
)
from paymart.llm.spelling import LETTERS, group_variants, extract_words
from paymart.session import create_local_dataframe
from tests.llm import corpora
from tests.support import bag, tuples


def extract_letter_runs(text: str | None) -> list[str]:
    return re.findall(f"[{LETTERS}]+", " ".join(corpora.words_of(text, lower=True)))


def find_similar_words(words: set[str]) -> dict[str, set[str]]:
    """Map each word to its neighbors at edit distance 1.

    Try every deletion, then find substitutions by comparing equal-length words that share either half.
    """
    neighbors = defaultdict(set)
    by_half = defaultdict(list)
    for word in words:
        for shorter in {
            word[:pos] + word[pos + 1 :] for pos in range(len(word))
        } & words:
            neighbors[word].add(shorter)
            neighbors[shorter].add(word)
        by_half[len(word), word[: len(word) // 2], ""].append(word)
        by_half[len(word), "", word[len(word) // 2 :]].append(word)
    for group in by_half.values():
        code_points = np.array([list(map(ord, word)) for word in group])
        for word, row in zip(group, code_points, strict=True):
            neighbors[word].update(
                group[i] for i in np.flatnonzero((code_points != row).sum(axis=1) == 1)
            )
    return neighbors


def expected_variants(
    counts: Counter, min_length: int = 7, min_count: int = 2, ratio: int = 10
) -> Counter:
    words = {
        word for word, n in counts.items() if len(word) >= min_length and n >= min_count
    }
    neighbors = find_similar_words(words)
    top_neighbors = {
        word: min(neighbors[word], key=lambda other: (-counts[other], other))
        for word in words
        if neighbors[word]
    }
    corrections = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    rows = (
        (
            word,
            corrections.get(word),
            find_root(word),
            counts[word],
            len(neighbors[word]),
        )
        for word in words
    )
    return Counter((*row, counts.get(row[1])) for row in rows)


def create_occurrences_df(spark, counts: Counter):
    counts_df = create_local_dataframe(spark, counts.items(), "word string, n int")
    return corpora.with_clashing_columns(
        counts_df.selectExpr("explode(array_repeat(word, n)) AS word", "n")
    )


def test_variant_groups_match_brute_force(corpus):
    spark, folder, docs = corpus
    counts = Counter(word for doc in docs for word in extract_letter_runs(doc["text"]))
    words_df = extract_words(
        corpora.with_clashing_columns(read_documents(spark, folder))
    )
    assert bag(group_variants(words_df)) == expected_variants(counts)


def test_groups_dense_short_words_with_ties_and_mixed_scripts(cramped):
    rng = random.Random(0)
    words = {
        "".join(rng.choices("aab1é中😀\n\U00010061", k=rng.randint(1, 5)))
        for _ in range(4_000)
    }
    counts = Counter({word: rng.choice([1, 1, 2, 4, 9]) for word in sorted(words)})
    variants_df = group_variants(
        create_occurrences_df(cramped, counts + Counter([None, ""])),
        min_length=0,
        min_count=1,
        ratio=2,
    )
    assert bag(variants_df) == expected_variants(counts, 1, 1, 2)


def test_large_anagram_group_is_sharded_without_losing_pairs(cramped):
    anagrams = sorted(set(map("".join, itertools.permutations("aabcdef"))))
    variants = [
        *(word[1:] for word in anagrams),
        *(word.replace("a", "g", 1) for word in anagrams[::9]),
    ]
    counts = Counter(
        [
            *anagrams,
            *variants,
            *variants[::5] * 3,
            *(f"{word}b" for word in anagrams[::7]),
        ]
    )
    layout = spelling._ShardLayout.plan(
        create_local_dataframe(cramped, counts.items(), "word string, n bigint")
    )
    assert len(layout.trunk[NUM_LETTER_GROUPS]) > 0
    assert bag(
        group_variants(create_occurrences_df(cramped, counts), 1, 1, 2)
    ) == expected_variants(counts, 1, 1, 2)


def test_resolves_variants_to_root_and_handles_very_long_words(spark):
    long_word = "ab" * 10_000
    counts = Counter(
        {"a" * (9 - step): 2**step for step in range(7)}
        | {long_word: 1, long_word[1:]: 5, f"{long_word[:-1]}c": 1}
    )
    rows = {
        row[0]: row[1:]
        for row in tuples(group_variants(create_occurrences_df(spark, counts), 1, 1, 2))
    }
    assert rows["a" * 9] == ("a" * 8, "aaa", 1, 1, 2)
    assert rows["aaa"] == (None, "aaa", 64, 1, None)
    assert rows[long_word] == (long_word[1:], long_word[1:], 1, 2, 5)
    with pytest.raises(ValueError, match="above 1"):
        group_variants(create_occurrences_df(spark, counts), ratio=1)


def test_trie_search_reaches_exactly_the_leaves_within_edit_budget():
    words = EncodedWords(
        pa.array(sorted(set(corpora.generate_words(0, 600)))),
        assign_letter_groups([("e", 9), ("n", 5), ("h", 4)]),
    )
    frontiers = traverse_trie(
        [np.unique(nodes) for nodes in words.paths],
        words,
        0,
        SearchFrontier.start(words),
    )
    reached = [
        pair
        for _, at_leaf, frontier in frontiers
        if at_leaf
        for pair in zip(frontier.word, frontier.node, strict=True)
    ]
    deltas = words.vectors[None] - words.vectors[:, None]
    within_budget = np.argwhere(
        (deltas.clip(min=0).sum(axis=2) <= 1) & (deltas.clip(max=0).sum(axis=2) >= -1)
    )
    ordered_pairs = [
        (i, j)
        for i, j in within_budget
        if tuple(words.vectors[j]) <= tuple(words.vectors[i])
    ]
    assert sorted(reached) == sorted(
        {(i, words.paths[NUM_LETTER_GROUPS][j]) for i, j in ordered_pairs}
    )
