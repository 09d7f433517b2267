"""Build an approximate k-nearest-neighbour graph over all vectors in an index, at a target recall.

Every query is also an indexed vector, which gives two cheap ways to recover missed neighbours. First, each edge is also
considered in reverse. Second, a neighbour's neighbour is often a neighbour (NN-Descent; Dong, Charikar and Li,
WWW 2011), so each vector's neighbours are compared pairwise. The initial search can therefore use a lower recall.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.operators.frames import union_by_name
from paymart.operators.skew import skew_join
from paymart.retrieval.index import TARGET_RECALL, VectorIndex
from paymart.retrieval.matrices import normalize_embeddings, iter_row_blocks
from paymart.retrieval.scoring import RANKING_DECIMALS
from paymart.retrieval.search import DISPLAY_DECIMALS, TOP_K
from paymart.retrieval.tuning import MIN_SAMPLE_SIZE, SearchParams, RecallEvaluator
from paymart.sources.workspace import Materializer, scratch_tables, written

# During refinement, each vector keeps this multiple of the requested number of neighbours.
_GRAPH_DEGREE_FACTOR = 2

# Miss rates allowed for the initial search, as multiples of the target's. If refinement falls short, the next is tried.
_MISS_RATE_FACTORS = (3, 1.5, 1)

_MAX_REFINEMENTS = 4


class NeighbourGraph(NamedTuple):
    """Edges as (query_id, rank, key, similarity) rows, with build statistics. The graph is exact if `effort` is None.

    `pairs_per_query` counts centroid and vector comparisons, excluding the single scan for the `sampled_queries`.
    """

    hits: DataFrame
    estimated_recall: float
    sampled_queries: int
    pairs_per_query: float
    effort: SearchParams | None
    refinements: int


def build_neighbour_graph(
    index: VectorIndex, k: int = TOP_K, recall: float = TARGET_RECALL
) -> NeighbourGraph:
    """Find the `k` nearest neighbours of every indexed row at the target `recall`. Requires a single-column key.

    Recall is measured on a sample after every step. The search is retried with more expensive parameters until the
    sample confirms the target, falling back to exact search.
    """
    (key,), initial_comparisons = index.key, index.pairs.value
    vectors = index.members.select(F.col(key).alias("query_id"), "embedding")

    def build_result(
        graph: DataFrame,
        estimate: float,
        sample_size: int,
        params: SearchParams | None,
        passes: int,
    ) -> NeighbourGraph:
        output_columns = [
            F.col("other").alias(key),
            F.round("similarity", DISPLAY_DECIMALS).alias("similarity"),
        ]
        hits = written(
            graph.where(F.col("rank") <= k).select("query_id", "rank", *output_columns)
        )
        pairs_per_query = (index.pairs.value - initial_comparisons) / max(len(index), 1)
        return NeighbourGraph(
            hits, estimate, sample_size, pairs_per_query, params, passes
        )

    def search_neighbours(degree: int, params: SearchParams | None) -> DataFrame:
        hits = (
            index.ranked(vectors, degree + 1, params)
            .withColumnRenamed(key, "other")
            .where("query_id != other")
        )
        return _top_k_edges(_symmetrize_edges(hits), degree)

    if recall < 1 and len(index) > max(MIN_SAMPLE_SIZE, _GRAPH_DEGREE_FACTOR * k):
        evaluator = RecallEvaluator(
            index.members,
            index.key,
            index.dimension,
            vectors,
            len(index),
            k,
            others_only=True,
        )
        forecast = evaluator.forecast(
            index.lists, index.cluster_centres, _GRAPH_DEGREE_FACTOR * k + 1
        )
        candidate_params = (
            index.cheapest(forecast, 1 - factor * (1 - recall))
            for factor in _MISS_RATE_FACTORS
        )
        with scratch_tables(index.spark) as materialize:
            for params in filter(None, dict.fromkeys(candidate_params)):
                graph, previous_bound = (
                    materialize(search_neighbours(_GRAPH_DEGREE_FACTOR * k, params)),
                    0.0,
                )
                for passes in range(_MAX_REFINEMENTS + 1):
                    estimate, lower_bound = evaluator.recall_of(graph)
                    if lower_bound >= recall:
                        return build_result(
                            graph, estimate, len(evaluator), params, passes
                        )
                    # Gains shrink with each pass, so stop early if the current rate cannot reach the target.
                    if (
                        lower_bound
                        + (lower_bound - previous_bound) * (_MAX_REFINEMENTS - passes)
                        < recall
                    ):
                        break
                    graph, previous_bound = (
                        refine_graph(
                            graph,
                            vectors,
                            index.dimension,
                            _GRAPH_DEGREE_FACTOR * k,
                            index.pairs,
                            materialize,
                        ),
                        lower_bound,
                    )
    return build_result(search_neighbours(k, None), 1.0, 0, None, 0)


def refine_graph(
    graph: DataFrame,
    vectors: DataFrame,
    dimension: int,
    degree: int,
    comparisons: Accumulator,
    materialize: Materializer,
) -> DataFrame:
    """Refine a `graph` of (query_id, rank, other, similarity) rows with one NN-Descent pass.

    A vector's *neighbourhood* is its `degree` neighbours plus its top `degree` reverse neighbours, which bounds the
    size even for hubs. Tasks compare the vectors in each neighbourhood and emit only edges that improve a neighbour list.
    """
    reverse_edges = _top_k_edges(
        graph.selectExpr("other AS query_id", "query_id AS other", "similarity"), degree
    )
    memberships = materialize(
        union_by_name([graph, reverse_edges])
        .selectExpr("query_id AS circle", "other AS query_id")
        .distinct()
    )
    thresholds = graph.where(F.col("rank") == degree).selectExpr(
        "query_id", "similarity AS to_beat"
    )
    candidates = vectors.join(thresholds, "query_id", "left").fillna(-2.0, "to_beat")
    members = skew_join(memberships, candidates, ["query_id"], "inner", "circle")
    neighbourhoods = (
        members.groupBy("circle")
        .agg(F.collect_list(F.struct(*candidates.columns)).alias("guests"))
        .drop("circle")
    )

    def generate_candidate_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_row_blocks(
                len(batch), 2 * degree * max(dimension, 2 * degree)
            ):
                yield _find_candidate_edges(
                    batch["guests"][block], dimension, comparisons
                )

    existing_edges = graph.drop("rank")
    return materialize(
        _top_k_edges(
            existing_edges.union(
                neighbourhoods.mapInArrow(
                    generate_candidate_edges, existing_edges.schema
                )
            ),
            degree,
        )
    )


def _find_candidate_edges(
    neighbourhoods: pa.ListArray, dimension: int, comparisons: Accumulator
) -> pa.RecordBatch:
    members = pa.RecordBatch.from_struct_array(neighbourhoods.flatten())
    sizes = neighbourhoods.value_lengths().to_numpy()
    is_member = np.arange(sizes.max()) < sizes[:, None]
    member_indices = np.where(
        is_member, np.cumsum(is_member).reshape(is_member.shape) - 1, 0
    )
    vectors = normalize_embeddings(members, dimension)[member_indices]
    similarities = (vectors @ vectors.transpose(0, 2, 1)).round(RANKING_DECIMALS)
    is_valid_pair = (
        is_member[:, :, None]
        & is_member[:, None, :]
        & ~np.eye(member_indices.shape[1], dtype=bool)
    )
    comparisons.add(int(is_valid_pair.sum()))
    neighbourhood, src, dst = np.nonzero(
        is_valid_pair
        & (similarities > members["to_beat"].to_numpy()[member_indices][:, :, None])
    )
    ids = [
        members["query_id"].take(member_indices[neighbourhood, position])
        for position in (src, dst)
    ]
    return pa.record_batch(
        [*ids, similarities[neighbourhood, src, dst]],
        ["query_id", "other", "similarity"],
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, query_id, other, other, query_id) AS (query_id, other)", "similarity"
    )


def _top_k_edges(edges: DataFrame, k: int) -> DataFrame:
    """Return each vector's top `k` distinct edges. Spark also applies the limit per task, so hubs do not cause skew."""
    deduplicated = edges.groupBy("query_id", "other").agg(
        F.max("similarity").alias("similarity")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("similarity"), "other")
    )
    return deduplicated.select(
        "query_id", rank.alias("rank"), "other", "similarity"
    ).where(F.col("rank") <= k)
