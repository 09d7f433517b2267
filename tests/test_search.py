from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from paymart.plans import retrieval as plans
from paymart.retrieval import index, matrices, scoring, search, tiles
from paymart.retrieval.index import VectorIndex
from paymart.retrieval.matrices import to_packed_column
from paymart.retrieval.neighbours import build_neighbour_graph
from paymart.schema import EMBEDDINGS
from paymart.sources.raw import RawZone
from tests import brute_force
from tests.support import physical_plan, session_settings, read_table_rows, tuples
from tests.tables import create_table_df, write_tables


def approx_similarity(similarity: float):
    return pytest.approx(similarity, abs=0.0000501)


def recall(hits: list[tuple], ground_truth: dict[object, dict], k: int = 5) -> float:
    """Validate (query, rank, key, similarity) rows and return recall@k against the ground truth."""
    hits_by_query, is_relevant = defaultdict(list), []
    for query, *hit in sorted(hits):
        hits_by_query[query].append(hit)
    assert hits_by_query.keys() == {
        query for query, ranked in ground_truth.items() if ranked
    }
    for query, query_hits in hits_by_query.items():
        ranks, keys, similarities = zip(*query_hits, strict=True)
        top_k_scores = list(ground_truth[query].values())[:k]
        assert ranks == tuple(range(1, len(top_k_scores) + 1))
        assert len(set(keys)) == len(keys)
        assert sorted(similarities, reverse=True) == [
            approx_similarity(ground_truth[query][key]) for key in keys
        ]
        is_relevant += [
            ground_truth[query][key] >= top_k_scores[-1] - 1e-6 for key in keys
        ]
    return np.mean(is_relevant) if is_relevant else 1.0


def rank_excluding_self(data_dir: str) -> dict[int, dict]:
    vectors = brute_force.load_valid_vectors(data_dir)
    ranked = brute_force.rank_all(vectors, vectors)
    return {
        query: {key: score for key, score in hits.items() if key != query}
        for query, hits in ranked.items()
    }


def test_exact_indexed_retrieval_matches_brute_force(setting):
    spark, data_dir = setting
    assert sorted(tuples(plans.exact_indexed_retrieval(spark, data_dir))) == [
        (
            case_id,
            rank,
            *key,
            brute_force.chunks(data_dir)[key]["heading_path"],
            approx_similarity(similarity),
        )
        for case_id, ranked in sorted(brute_force.ranked_chunks(data_dir).items())
        for rank, (key, similarity) in enumerate(list(ranked.items())[:5], start=1)
    ]


def test_question_retrieval_matches_brute_force(setting):
    spark, data_dir = setting
    chunks = brute_force.chunks(data_dir)
    assert sorted(
        tuples(plans.question_retrieval(spark, data_dir)), key=lambda hit: hit[:2]
    ) == [
        (
            case_id,
            rank,
            *key,
            chunks[key]["text"],
            brute_force.metadata(chunks[key]),
            approx_similarity(similarity),
        )
        for case_id, ranked in sorted(brute_force.ranked_chunks(data_dir).items())
        for rank, (key, similarity) in enumerate(list(ranked.items())[:5], start=1)
    ]


def test_evaluation_checks_top_hit_against_expected_topic(setting):
    spark, data_dir = setting
    case_results = []
    for case in sorted(
        read_table_rows(data_dir, "retrieval_cases"), key=lambda case: case["case_id"]
    ):
        key, similarity = next(
            iter(
                brute_force.ranked_chunks(data_dir)
                .get(case["case_id"], {None: None})
                .items()
            )
        )
        heading = key and brute_force.chunks(data_dir)[key]["heading_path"]
        passed = bool(key) and case["expected_topic"].lower() in heading.lower()
        case_results.append(
            (
                case["case_id"],
                case["question"],
                heading,
                key and approx_similarity(similarity),
                passed,
            )
        )
    pass_count = sum(row[-1] for row in case_results)
    expected = [
        (
            *row,
            pass_count,
            len(case_results),
            round(100 * pass_count / len(case_results)),
        )
        for row in case_results
    ]
    assert sorted(tuples(plans.retrieval_evaluation(spark, data_dir))) == expected


def test_vector_search_finds_nearest_neighbours_regardless_of_query_magnitude(setting):
    spark, data_dir = setting
    ranked = brute_force.rank_all(
        {0: np.ones(64)}, brute_force.load_valid_vectors(data_dir)
    ).get(0, {})
    labels = {
        row["vec_id"]: row["label"] for row in read_table_rows(data_dir, "embeddings")
    }
    expected = [
        (rank, key, labels[key], approx_similarity(ranked[key]))
        for rank, key in enumerate(list(ranked)[:5], start=1)
    ]
    assert tuples(plans.vector_search(spark, data_dir)) == expected
    assert tuples(plans.vector_search(spark, data_dir, [250.0] * 64)) == expected


def test_vector_search_rejects_zero_query_vector(spark, awkward_dir):
    with pytest.raises(ValueError, match="not all zero"):
        plans.vector_search(spark, awkward_dir, [0.0] * 64)


@pytest.mark.parametrize("max_broadcast_queries", [10, 1_000])
def test_broadcast_and_tiled_exact_search_match_brute_force(
    harsh, awkward_dir, monkeypatch, max_broadcast_queries
):
    monkeypatch.setattr(tiles, "TILE_NUMBERS", 64 * 20)
    corpus_df = RawZone(harsh, awkward_dir).read(EMBEDDINGS).drop("label")
    queries_df = corpus_df.withColumnRenamed("vec_id", "query_id")
    hits_df = search.nearest(
        corpus_df, queries_df, ["vec_id"], 64, 3, max_broadcast_queries
    )
    assert ("CoGroups" in physical_plan(hits_df)) == (max_broadcast_queries == 10)
    vectors = brute_force.load_valid_vectors(awkward_dir)
    assert sorted(tuples(hits_df)) == [
        (query, rank, key, approx_similarity(ranked[key]))
        for query, ranked in brute_force.rank_all(vectors, vectors).items()
        for rank, key in enumerate(list(ranked)[:3], start=1)
    ]


def test_approximate_vector_search_meets_recall_threshold(setting):
    spark, data_dir = setting
    assert (
        recall(
            tuples(plans.approximate_vector_search(spark, data_dir)),
            rank_excluding_self(data_dir),
        )
        >= 0.9
    )


def test_approximate_question_retrieval_meets_recall_threshold(setting):
    spark, data_dir = setting
    hits = tuples(plans.approximate_question_retrieval(spark, data_dir))
    assert all(
        brute_force.chunks(data_dir)[hit[2:4]]["heading_path"] == hit[4] for hit in hits
    )
    assert (
        recall(
            [(*hit[:2], hit[2:4], hit[5]) for hit in hits],
            brute_force.ranked_chunks(data_dir),
        )
        >= 0.9
    )


@pytest.mark.parametrize("signs", [[1], [1, -1], [1, -1, 1, -1, 1, 1, -1, -1, 1]])
def test_approximate_vector_search_has_full_recall_on_small_corpus(
    spark, tmp_path, signs
):
    rows = [
        {"vec_id": n, "embedding": [float(sign)] * 64} for n, sign in enumerate(signs)
    ]
    data_dir = write_tables(tmp_path, embeddings=rows)
    assert (
        recall(
            tuples(plans.approximate_vector_search(spark, data_dir)),
            rank_excluding_self(data_dir),
        )
        == 1
    )


def test_reloaded_index_prunes_partitions_to_probed_lists(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(20, 8)), 20, axis=0) + rng.normal(
        scale=0.01, size=(400, 8)
    )
    corpus_df = create_table_df(
        spark,
        EMBEDDINGS,
        [{"vec_id": n, "embedding": list(row)} for n, row in enumerate(vectors)],
    )
    VectorIndex.build(corpus_df, str(tmp_path), ["vec_id"], 8)

    query_df = corpus_df.selectExpr("vec_id AS query_id", "embedding").where(
        "query_id = 45"
    )
    hits_df = VectorIndex(spark, str(tmp_path)).search(query_df, k=1, probes=1)
    assert "PartitionFilters: [list_no" in physical_plan(hits_df).replace(
        "[isnotnull(list_no", "[list_no"
    )
    assert tuples(hits_df) == [(45, 1, 45, 100, 1.0)]


def test_neighbour_graph_meets_recall_threshold_for_uniform_vectors_in_split_lists(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(index, "_PART_NUMBERS", 64 * 500)
    vectors = brute_force.normalize(
        np.random.default_rng(0).normal(size=(20_000, 64))
    ).astype(np.float32)
    corpus_df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(20_000), "embedding": to_packed_column(vectors)})
    )
    hits = build_neighbour_graph(
        VectorIndex.build(corpus_df, str(tmp_path), ["vec_id"], 64)
    ).hits.toArrow()
    assert len(hits) == 5 * len(vectors)
    true_neighbours = np.argsort(-(vectors[:500] @ vectors.T))[:, 1:6]
    assert (
        np.mean(
            [
                key in true_neighbours[query]
                for query, _, key, _ in tuples(hits)
                if query < 500
            ]
        )
        >= 0.9
    )


def test_index_search_is_independent_of_batch_size_and_broadcast_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(index, "_PART_NUMBERS", 16 * 300)
    vectors = np.random.default_rng(0).normal(size=(2_000, 16))
    vectors[1_500:] = np.repeat(vectors[:10], 50, axis=0)
    corpus_df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(2_000), "embedding": to_packed_column(vectors)})
    )
    vector_index = VectorIndex.build(corpus_df, str(tmp_path), ["vec_id"], 16, lists=3)
    queries_df = corpus_df.selectExpr("vec_id AS query_id", "embedding").where(
        "query_id < 200"
    )

    def run_search(max_broadcast_queries: int) -> list[tuple]:
        return sorted(
            tuples(vector_index.search(queries_df, 2, None, 2, max_broadcast_queries))
        )

    broadcast_hits = run_search(200)
    assert len(broadcast_hits) == 400 and run_search(199) == broadcast_hits
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        assert run_search(200) == broadcast_hits


def test_index_rejects_too_many_lists(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(index, "MAX_CENTRE_NUMBERS", 64 * 2)
    with pytest.raises(ValueError, match="from 1 to 2 lists"):
        plans.approximate_vector_search(spark, sample_dir)


def assert_converged(
    rows: list[tuple], vectors: dict[int, np.ndarray], lists: int
) -> None:
    assert sorted(row[0] for row in rows) == sorted(vectors)
    points = brute_force.normalize([vectors[row[0]] for row in rows])
    assignments = np.array([row[1] for row in rows])
    assert set(assignments) == set(range(lists))
    similarities = (
        points
        @ brute_force.normalize(
            [points[assignments == n].mean(axis=0) for n in range(lists)]
        ).T
    )
    assigned_similarities = similarities[np.arange(len(rows)), assignments]
    assert [row[2] for row in rows] == pytest.approx(assigned_similarities, abs=1e-6)
    assert np.mean(similarities.max(axis=1) <= assigned_similarities + 1e-6) >= 0.98


def test_index_training_converges_without_empty_lists(setting):
    spark, data_dir = setting
    rows = tuples(plans.vector_index_training(spark, data_dir))
    vectors = brute_force.load_valid_vectors(data_dir)
    if vectors:
        assert_converged(rows, vectors, lists=16)
    else:
        assert rows == []


@pytest.mark.parametrize("direction_count", [3, 6])
def test_index_training_fills_one_list_per_distinct_direction_despite_duplicates(
    spark, tmp_path, direction_count
):
    axes = np.eye(64)[[*[0] * 200, *range(direction_count)]]
    scaled_rows = [
        {"vec_id": n, "embedding": list(axis * (n + 1))} for n, axis in enumerate(axes)
    ]
    data_dir = write_tables(tmp_path, embeddings=scaled_rows)
    rows = tuples(plans.vector_index_training(spark, data_dir, lists=6))
    assert_converged(rows, brute_force.load_valid_vectors(data_dir), direction_count)


def test_top_k_and_tie_breaking_are_preserved_across_scoring_blocks(spark, monkeypatch):
    def normalize_with_row_limit(matrix):
        if len(matrix) > 16:
            raise MemoryError("more than a block of vectors was scaled at once")
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    monkeypatch.setattr(matrices, "MAX_SCORE_CELLS", 32)
    for module in (matrices, scoring):
        monkeypatch.setattr(module, "unit_rows", normalize_with_row_limit)
    corpus_df = spark.range(99, -1, -1, 1).selectExpr(
        "id", "array(1f, float(id % 30)) AS embedding"
    )
    queries_df = spark.range(1).selectExpr(
        "id AS query_id", "array(1f, 0f) AS embedding"
    )
    hits_df = search.nearest(corpus_df, queries_df, ["id"], 2).select("rank", "id")
    assert sorted(tuples(hits_df)) == list(enumerate([0, 30, 60, 90, 1], start=1))


def test_exact_search_limits_batch_bytes_and_breaks_ties_across_batches(
    spark, monkeypatch
):
    original_matrix_view = scoring.matrix_view

    def view_with_byte_limit(vectors, dimension):
        if vectors.nbytes > 6 << 20:
            raise MemoryError(
                f"a task was handed {vectors.nbytes} bytes of vectors at once"
            )
        return original_matrix_view(vectors, dimension)

    monkeypatch.setattr(scoring, "matrix_view", view_with_byte_limit)
    embedding_expr = (
        "array(1f, float(id % 1500)) || array_repeat(0f, 1022) AS embedding"
    )
    corpus_df = spark.range(3_999, -1, -1, 1).selectExpr("id", embedding_expr)
    hits_df = search.nearest(
        corpus_df,
        spark.range(1).selectExpr("id AS query_id", embedding_expr),
        ["id"],
        1_024,
    )
    assert sorted(tuples(hits_df.select("rank", "id"))) == list(
        enumerate([0, 1_500, 3_000, 1, 1_501], start=1)
    )
