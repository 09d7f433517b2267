import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from paymart.llm import jaccard, plans
from paymart.llm.blocks import Blocks
from paymart.llm.components import connected_components
from paymart.llm.jaccard import cluster_by_jaccard, deduplicate_by_cluster
from paymart.llm.set_index import probe_posting_lists
from paymart.llm.shingle_sets import build_ordered_sets
from paymart.llm.statements import NEAR_DUPLICATE_CLASSES_SQL, NEAR_DUPLICATE_LINKS_SQL
from paymart.session import create_local_dataframe
from paymart.sources.workspace import scratch_tables
from tests.llm.corpora import (
    document,
    create_documents_df,
    generate_words,
    with_clashing_columns,
    words_of,
)
from tests.llm.relays import assert_task_memory_bounded
from tests.support import assert_matches_sql, bag, session_settings, tuples


def all_pairs_classes(rows: list[tuple], width: int = 5, percent: int = 80) -> Counter:
    sets = []
    for _, text, *_ in rows:
        words = words_of(text, lower=True)
        sets.append(
            {
                tuple(words[n : n + width])
                for n in range(max(len(words) - width + 1, bool(words)))
            }
        )
    ids = [row[0] for row in rows]
    link_counts = Counter()
    components = {doc_id: {doc_id} for doc_id in ids}
    for left, right in combinations(
        [n for n, shingles in enumerate(sets) if shingles and ids[n] is not None], 2
    ):
        smaller, larger = sorted([sets[left], sets[right]], key=len)
        overlap = (
            len(smaller & larger) if 100 * len(smaller) >= percent * len(larger) else 0
        )
        if 100 * overlap >= percent * (len(sets[left]) + len(sets[right]) - overlap):
            link_counts.update([left, right])
            merged = components[ids[left]] | components[ids[right]]
            components |= dict.fromkeys(merged, merged)
    return Counter(
        (doc_id, len(sets[n]), min(components[doc_id]), link_counts[n])
        for n, doc_id in enumerate(ids)
    )


def all_pairs_components(rows: list[tuple]) -> Counter:
    """Compute (ID, set size, cluster) per document from a pairwise overlap matrix. Texts need at least five words."""
    sets = [
        {tuple(words[n : n + 5]) for n in range(len(words) - 4)}
        for words in (row[1].split() for row in rows)
    ]
    shared = [
        shingle
        for shingle, count in Counter(s for shingles in sets for s in shingles).items()
        if count > 1
    ]
    incidence = np.array(
        [[shingle in shingles for shingle in shared] for shingles in sets], np.float32
    )
    ids = np.array([row[0] for row in rows])
    sizes = np.array(list(map(len, sets)))
    overlaps = incidence @ incidence.T
    adjacency = (100 * overlaps >= 80 * (sizes[:, None] + sizes - overlaps)) | (
        ids[:, None] == ids
    )
    roots = ids
    while not np.array_equal(
        next_roots := np.where(adjacency, roots, ids.max()).min(axis=1), roots
    ):
        roots = next_roots
    return Counter(zip(ids.tolist(), sizes.tolist(), roots.tolist(), strict=True))


def make_near_duplicates(
    seed: int, num_copies: int, length: int, num_edits: int
) -> list[tuple]:
    """Generate copies of one document, each with `num_edits` words replaced by words unique to that copy."""
    rng = random.Random(seed)
    original = generate_words(seed, length)
    rows = []
    for doc_id in range(10_000 * seed, 10_000 * seed + num_copies):
        replacements = {
            pos: f"{doc_id}-{pos}" for pos in rng.sample(range(length), num_edits)
        }
        rows.append(
            document(
                doc_id,
                [replacements.get(pos, word) for pos, word in enumerate(original)],
            )
        )
    return rows


def make_near_duplicate_clusters(seed: int) -> list[tuple]:
    """Derive documents from a few originals by small edits, so many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    texts = [
        generate_words(seed * 10 + n, length)
        for n, length in enumerate([7, 30, 62, 130])
    ]
    for _ in range(250):
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                "abc", k=rng.randint(0, 3)
            )
        texts.append(words)
    return [
        document(doc_id, text)
        for doc_id, text in zip(rng.sample(range(1000), len(texts)), texts, strict=True)
    ]


def test_clusters_and_links_match_all_pairs_reference(corpus):
    spark, corpus_dir, docs = corpus
    clusters = plans.near_duplicate_links(spark, corpus_dir).toArrow()
    assert bag(clusters) == all_pairs_classes([tuple(doc.values()) for doc in docs])
    assert_matches_sql(clusters, corpus_dir, NEAR_DUPLICATE_LINKS_SQL)


def test_clusters_without_link_counts_match_sql(corpus):
    spark, corpus_dir, _ = corpus
    assert_matches_sql(
        plans.near_duplicate_classes(spark, corpus_dir),
        corpus_dir,
        NEAR_DUPLICATE_CLASSES_SQL,
    )


def test_clusters_heavily_edited_copies_with_few_comparisons(spark, monkeypatch):
    def find_links_spy(candidates_df, percent):
        pair_counts.append(
            candidates_df.selectExpr(
                "sum(size(guest_sets.members) * size(host_sets.members))"
            ).first()[0]
            or 0
        )
        return find_links(candidates_df, percent)

    pair_counts, find_links = [], jaccard._links
    monkeypatch.setattr(jaccard, "_links", find_links_spy)
    connected = make_near_duplicates(1, 1_200, 200, 3)
    dissimilar = make_near_duplicates(2, 150, 200, 5)
    rows = [*connected, *dissimilar, *connected[:5]]
    clusters_df = cluster_by_jaccard(
        create_documents_df(spark, rows), group_shingles=2_000, count_links=False
    )
    assert bag(clusters_df) == all_pairs_components(rows)
    assert len(pair_counts) > 1 and sum(pair_counts) < len(connected) ** 2 / 2 / 5


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 55)])
def test_splitting_groups_and_posting_lists_preserves_links(cramped, width, percent):
    rows = make_near_duplicate_clusters(percent)
    clusters_df = cluster_by_jaccard(
        create_documents_df(cramped, rows),
        width,
        percent,
        group_shingles=400,
        list_entries=4,
    )
    assert bag(clusters_df) == all_pairs_classes(rows, width, percent)


def test_component_expansion_across_split_groups_preserves_clusters(harsh):
    rows = make_near_duplicate_clusters(80)
    clusters_df = cluster_by_jaccard(
        create_documents_df(harsh, rows), group_shingles=400, count_links=False
    )
    assert bag(clusters_df) == Counter(
        row[:-1] for row in all_pairs_classes(rows).elements()
    )


def test_templated_pages_link_only_when_overlap_meets_threshold(spark):
    def make_page(doc_id: int, template_seed: int, num_unique: int) -> tuple:
        return document(
            doc_id,
            [
                *generate_words(template_seed, 100),
                *(f"{doc_id}-{n}" for n in range(num_unique)),
            ],
        )

    rows = [make_page(n, n % 3, [3, 20, 20][n % 3]) for n in range(30)] + [
        make_page(30, 2, 0)
    ]
    clusters_df = cluster_by_jaccard(create_documents_df(spark, rows))
    assert bag(clusters_df) == all_pairs_classes(rows)
    assert bag(clusters_df.select("n_links")) == {
        (9,): 10,
        (0,): 10,
        (1,): 10,
        (10,): 1,
    }


def test_links_large_near_duplicate_cluster_without_full_self_join(harsh, monkeypatch):
    def apply_random_edits(original: list[str], num_edits: int) -> list[str]:
        replacements = {
            rng.randrange(len(original)): rng.choice("ab") for _ in range(num_edits)
        }
        return [replacements.get(pos, word) for pos, word in enumerate(original)]

    def find_links_spy(candidates_df, percent):
        candidate_counts.append(candidates_df.count())
        return find_links(candidates_df, percent)

    rng = random.Random(1)
    candidate_counts = []
    find_links = jaccard._links
    monkeypatch.setattr(jaccard, "_links", find_links_spy)
    rows = [
        document(n, apply_random_edits(generate_words(0, 200), 1 if n < 600 else 4))
        for n in range(603)
    ]
    assert bag(
        cluster_by_jaccard(create_documents_df(harsh, rows), group_shingles=2000)
    ) == all_pairs_classes(rows)
    num_groups = len({row[1] for row in rows}) * 196 // 2000
    assert candidate_counts[0] < num_groups**2 / 4


def test_threshold_is_inclusive_and_deduplication_keeps_one_row_per_cluster(spark):
    words = [f"w{n}" for n in range(104)]
    rows = [
        document(3, words),
        *[document(2, words[:84])] * 2,
        document(1, words[21:]),
        document(None, words),
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    clusters_df = cluster_by_jaccard(docs_df)
    assert bag(clusters_df) == {
        (3, 100, 2, 2): 1,
        (2, 80, 2, 2): 2,
        (1, 79, 1, 0): 1,
        (None, 100, None, 0): 1,
    }
    deduplicated_df = deduplicate_by_cluster(docs_df, clusters_df)
    assert deduplicated_df.columns == docs_df.columns
    assert bag(deduplicated_df.select("doc_id")) == {(1,): 1, (2,): 1, (None,): 1}


def test_posting_list_probe_matches_brute_force_position_filter():
    rng = np.random.default_rng(0)
    list_ids = rng.integers(4, size=200)
    sizes = rng.integers(10, 20, 200)
    size_bounds = rng.integers(8, 25, 200)
    is_indexed, is_probe = rng.random((2, 200)) < 0.8
    batches = probe_posting_lists(list_ids, sizes, size_bounds, is_indexed, is_probe)
    actual_pairs = Counter(
        pair for batch in batches for pair in zip(*batch, strict=True)
    )
    assert actual_pairs == Counter(
        (probe, entry)
        for probe in np.flatnonzero(is_probe)
        for entry in np.flatnonzero(is_indexed & (list_ids == list_ids[probe]))
        if sizes[entry] <= min(sizes[probe], size_bounds[probe])
        and sizes[probe] <= size_bounds[entry]
    )


def test_connected_components_of_long_chain_and_large_star(cramped):
    chain = random.Random(0).sample(range(3000), 3000)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((9999, leaf) for leaf in range(5000, 5500)),
    ]
    with scratch_tables(cramped) as materialize:
        roots = dict(
            tuples(
                connected_components(
                    create_local_dataframe(cramped, edges, "a bigint, b bigint"),
                    materialize,
                )
            )
        )
    assert roots == dict.fromkeys(range(1, 3000), 0) | dict.fromkeys(
        [*range(5001, 5500), 9999], 5000
    )


def test_shingle_counting_task_memory_is_bounded_by_block_size(spark):
    assert_task_memory_bounded(
        spark, lambda docs_df: build_ordered_sets(Blocks(docs_df), 5, 80).drop("shared")
    )


def test_large_sets_are_verified_in_bounded_batches(spark, monkeypatch):
    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 6 << 20:
                raise MemoryError(
                    f"a task was handed {batch.nbytes} bytes of sets at once"
                )
            yield batch

    find_links = jaccard._links
    monkeypatch.setattr(
        jaccard,
        "_links",
        lambda df, percent: find_links(
            df.mapInArrow(check_batch_sizes, df.schema), percent
        ),
    )
    rows = [
        document(n, [f"{n // 2}x{pos}" for pos in range(1_500 + n % 2)])
        for n in range(800)
    ]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        clusters_df = cluster_by_jaccard(
            create_documents_df(spark, rows), count_links=False
        )
    assert sorted(tuples(clusters_df)) == [
        (n, 1_496 + n % 2, n - n % 2) for n in range(800)
    ]
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
