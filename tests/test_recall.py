"""Check that the vector index meets its recall target at different sizes and after updates."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from paymart.retrieval.growth import VectorCollection
from paymart.retrieval.index import VectorIndex
from paymart.retrieval.matrices import to_packed_column
from paymart.retrieval.neighbours import build_neighbour_graph, refine_graph
from paymart.retrieval.tuning import SearchParams, RecallEvaluator
from paymart.sources.workspace import written
from tests import brute_force
from tests.support import data_files, tuples


def generate_vectors(count: int, groups: int = 0, dimension: int = 32) -> np.ndarray:
    rng = np.random.default_rng(count)
    vectors = rng.normal(size=(count, dimension))
    if groups:
        vectors = (
            0.5 * vectors
            + rng.normal(size=(groups, dimension))[rng.integers(groups, size=count)]
        )
    return vectors.astype(np.float32).astype(float)


def create_vectors_df(
    spark, vectors: np.ndarray, key_column: str = "vec_id"
) -> DataFrame:
    return spark.createDataFrame(
        pa.table(
            {
                key_column: np.arange(len(vectors)),
                "embedding": to_packed_column(vectors),
            }
        )
    )


def cosine_similarities(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return (brute_force.normalize(queries) @ brute_force.normalize(vectors).T).round(9)


def similarities_excluding_self(vectors: np.ndarray) -> np.ndarray:
    return cosine_similarities(vectors, vectors) - 3 * np.eye(len(vectors))


def exact_hits(scores: np.ndarray, k: int = 5) -> list[tuple]:
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return [(query, rank + 1, key) for (query, rank), key in np.ndenumerate(top_k)]


def compute_recall(hits_df: DataFrame, scores: np.ndarray, k: int = 5) -> float:
    pairs = np.array(
        sorted({(query, key) for query, rank, key, _ in tuples(hits_df) if rank <= k})
    )
    assert len(pairs) == k * len(scores)
    return np.mean(scores[*pairs.T] >= np.partition(scores, -k)[pairs[:, 0], -k] - 1e-6)


@pytest.fixture(scope="module")
def spread(spark, tmp_path_factory) -> tuple[VectorIndex, np.ndarray]:
    vectors = generate_vectors(4_000)
    return (
        VectorIndex.build(
            create_vectors_df(spark, vectors),
            str(tmp_path_factory.mktemp("spread")),
            ["vec_id"],
            32,
        ),
        vectors,
    )


def test_search_cost_increases_with_recall_target(spark, spread):
    (index, vectors), queries, pairs_per_query = spread, generate_vectors(1_500), []
    for target in (0.6, 0.95):
        pairs_before = index.pairs.value
        hits_df = index.search(
            create_vectors_df(spark, queries, "query_id"), recall=target
        )
        assert (
            target
            <= compute_recall(hits_df, cosine_similarities(queries, vectors))
            < target + 0.1
        )
        pairs_per_query.append((index.pairs.value - pairs_before) / len(queries))
    assert 2 * pairs_per_query[0] < pairs_per_query[1] < 0.6 * len(vectors)
    with pytest.raises(ValueError, match="above 0"):
        index.tune(create_vectors_df(spark, queries, "query_id"), recall=90)


def test_saved_search_params_are_reused_for_small_batches_until_index_changes(
    spark, tmp_path
):
    vectors = generate_vectors(3_001)
    queries = generate_vectors(90)
    vectors_df = create_vectors_df(spark, vectors)
    tuning_queries_df = create_vectors_df(spark, generate_vectors(400), "query_id")
    search_params = VectorIndex.build(vectors_df, str(tmp_path), ["vec_id"], 32).tune(
        tuning_queries_df, remember=True
    )
    index = VectorIndex(spark, str(tmp_path))
    assert (
        compute_recall(
            index.search(create_vectors_df(spark, queries, "query_id")),
            cosine_similarities(queries, vectors),
        )
        >= 0.9
    )
    assert index.pairs.value < 0.6 * len(queries) * len(vectors)
    assert (index.remembered_effort(), index.remembered_effort(k=6)) == (
        search_params,
        None,
    )
    index.update(vectors_df.limit(0), leaving=vectors_df.where("vec_id < 100"))
    assert index.remembered_effort() is None


def test_predicted_recall_matches_measured_recall(spark, spread):
    (index, _), queries_df = spread, create_vectors_df(
        spark, generate_vectors(100), "query_id"
    )
    evaluator = RecallEvaluator(index.members, index.key, 32, queries_df, 100, 5)
    forecast = evaluator.forecast(index.lists, index.cluster_centres, 5)
    for search_params in (SearchParams(1, 1), SearchParams(6, 3)):
        assert forecast.recall_at(search_params) == evaluator.recall_of(
            index.ranked(queries_df, 5, search_params)
        )


def test_graph_refinement_improves_recall(harsh):
    vectors = generate_vectors(300, dimension=4)
    rng = np.random.default_rng(0)
    scores = similarities_excluding_self(vectors)
    # Vector 0 is a neighbour of every other vector, which makes it a hub.
    neighbours = [
        sorted({0, *rng.choice(300, 8)} - {q}, key=scores[q].item, reverse=True)
        for q in range(300)
    ]
    edges = [
        (q, i + 1, int(neighbour), float(scores[q, neighbour]))
        for q in range(300)
        for i, neighbour in enumerate(neighbours[q])
    ]
    graph_df = harsh.createDataFrame(
        edges, "query_id bigint, rank int, other bigint, similarity double"
    )
    recalls = [compute_recall(graph_df, scores)]
    pair_counter = harsh.sparkContext.accumulator(0)
    for _ in range(2):
        graph_df = refine_graph(
            graph_df,
            create_vectors_df(harsh, vectors, "query_id"),
            4,
            9,
            pair_counter,
            written,
        )
        recalls.append(compute_recall(graph_df, scores))
    assert recalls[0] < 0.1 and 0.3 < recalls[1] < recalls[2] > 0.85
    assert pair_counter.value <= 2 * 300 * 18 * 17
    assert all(
        similarity == pytest.approx(scores[query, neighbour])
        for query, _, neighbour, similarity in tuples(graph_df)
    )


def test_neighbour_graph_meets_recall_with_many_duplicates_and_near_duplicates(
    spark, tmp_path
):
    vectors = generate_vectors(1_500)
    vectors[:500], vectors[500:600] = vectors[0], (
        vectors[500] + vectors[500:600] / 100
    ).astype(np.float32)
    graph = build_neighbour_graph(
        VectorIndex.build(
            create_vectors_df(spark, vectors), str(tmp_path), ["vec_id"], 32
        ),
        recall=0.97,
    )
    assert compute_recall(graph.hits, similarities_excluding_self(vectors)) >= 0.97


@pytest.mark.parametrize("max_broadcast_queries", [0, 1_000])
def test_exact_search_prunes_most_of_clustered_index(
    spark, tmp_path, max_broadcast_queries
):
    queries, vectors = np.split(generate_vectors(8_300, groups=40), [300])
    vectors[-50:] = queries[0]
    index = VectorIndex.build(
        create_vectors_df(spark, vectors), str(tmp_path), ["vec_id"], 32
    )
    hits_df = index.search(
        create_vectors_df(spark, queries, "query_id"),
        max_broadcast_queries=max_broadcast_queries,
        recall=1,
    )
    assert sorted(hit[:3] for hit in tuples(hits_df)) == exact_hits(
        cosine_similarities(queries, vectors)
    )
    assert index.pairs.value < len(queries) * len(vectors) / 4


def test_index_update_is_incremental_and_atomic(spark, tmp_path, monkeypatch):
    vectors = generate_vectors(1_000)
    updated_vectors = generate_vectors(60)
    vectors_df = create_vectors_df(spark, vectors)
    path = str(tmp_path)
    index, files_before = VectorIndex.build(
        vectors_df, path, ["vec_id"], 32
    ), data_files(tmp_path / "vectors")
    assert (
        index.update(
            create_vectors_df(spark, updated_vectors),
            leaving=vectors_df.where("vec_id < 400"),
        )
        == 60
    )
    assert files_before < (files_after := data_files(tmp_path / "vectors"))
    assert (
        sum(pq.read_metadata(file).num_rows for file in files_after - files_before)
        == 60
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VectorIndex, "_commit", lambda *args: 1 / 0)
        index.update(
            vectors_df.where("vec_id = 99"), leaving=vectors_df.where("vec_id > 900")
        )
    index = VectorIndex(spark, path)
    assert (
        index.add(
            vectors_df.where("vec_id >= 399").union(vectors_df.where("vec_id = 399"))
        )
        == 1
    )
    assert len(index) == index.members.count() == 661

    scores = cosine_similarities(
        vectors[:200], np.concatenate([updated_vectors, vectors[60:]])
    )
    scores[:, 60:399] = -3
    queries_df = create_vectors_df(spark, vectors[:200], "query_id")
    assert sorted(
        hit[:3] for hit in tuples(index.search(queries_df, recall=1))
    ) == exact_hits(scores)
    assert compute_recall(index.search(queries_df), scores) >= 0.9


def test_growing_collection_maintains_recall_and_ignores_replayed_batch(
    spark, tmp_path
):
    vectors = generate_vectors(3_000)
    collection = VectorCollection(spark, str(tmp_path), 32)
    vectors_df = create_vectors_df(spark, vectors)
    offsets = [0, 500, 800, 3_000]
    for batch_no in (1, 2, 3):
        hits_df = collection.deliver(
            vectors_df.where(
                vectors_df.vec_id.between(offsets[batch_no - 1], offsets[batch_no] - 1)
            ),
            batch_no,
        )
        assert (
            compute_recall(
                hits_df.drop("delivery_no"),
                similarities_excluding_self(vectors[: offsets[batch_no]]),
            )
            >= 0.9
        )
    files_before = data_files(tmp_path)
    assert (
        collection.deliver(vectors_df.where("vec_id BETWEEN 500 AND 799"), 2).count()
        == 5 * 800
    )
    assert data_files(tmp_path) == files_before

    reports = collection.reports().collect()
    assert [report[:4] for report in reports] == [
        (1, 500, 500, 6),
        (2, 300, 800, 6),
        (3, 2_200, 3_000, 14),
    ]
    assert all(report.estimated_recall >= 0.9 for report in reports)
    assert 0 < reports[-1].pairs_per_query < 1_500
