"""Tune search parameters for a recall target and measure the achieved recall.

The fraction of an index that a query must scan depends on the number of vectors and how well they cluster, so no
fixed setting suits every dataset. Ground truth is computed for a sample of queries with a single exact scan. Ranking
each true neighbor's list and cluster for its query then gives the expected recall for any search parameters.
"""

import math
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.operators.frames import sample_rows
from paymart.retrieval.matrices import (
    normalize_embeddings,
    iter_row_blocks,
    to_matrix,
    unit_rows,
)
from paymart.retrieval.routing import InvertedListStats
from paymart.retrieval.scoring import RANKING_DECIMALS, filter_to_probed_lists
from paymart.retrieval.search import nearest

# Sample a quarter of the queries, clamped to these bounds. Batches below the minimum are not worth tuning.
MIN_SAMPLE_SIZE = 100
MAX_SAMPLE_SIZE = 1_000

# A recall target is met when the sample recall exceeds it by this many standard errors.
_Z_SCORE = 3

# Approximate ratio between successive candidate probe and cluster counts.
_GROWTH_FACTOR = 1.08


class SearchParams(NamedTuple):
    """A query probes `probes` lists: its primary list in full, and `clusters_per_list` clusters in each of the rest."""

    probes: int
    clusters_per_list: int


class RecallEstimate(NamedTuple):
    """Recall measured on a sample, with a lower confidence bound on the recall over all queries."""

    estimate: float
    at_least: float


class RecallEvaluator:
    """Evaluate recall on a sample of the `count` valid queries against their exact top `k` among the index `members`.

    With `others_only`, the queries are index members and self-matches are excluded. Estimates apply to the given
    queries by default. With `for_later_queries`, they apply to any number of similar queries and use the maximum
    sample size.
    """

    def __init__(
        self,
        members: DataFrame,
        key: Sequence[str],
        dimension: int,
        queries: DataFrame,
        count: int,
        k: int,
        others_only: bool = False,
        for_later_queries: bool = False,
    ):
        self._spark = members.sparkSession
        self._count = math.inf if for_later_queries else count
        self._k = k
        sample_size = int(min(max(self._count / 4, MIN_SAMPLE_SIZE), MAX_SAMPLE_SIZE))
        sample = sample_rows(
            queries.select("query_id", "embedding"), sample_size, count
        ).toArrow()
        self._sample = sample.append_column("number", pa.array(np.arange(len(sample))))
        self._points = normalize_embeddings(sample, dimension)

        corpus_df = members.selectExpr(
            *key, "embedding", "list_no AS own_list", "cluster AS own_cluster"
        )
        sample_df = self._spark.createDataFrame(self._sample).selectExpr(
            "number AS query_id", "embedding"
        )
        hits = nearest(
            corpus_df,
            sample_df,
            key,
            dimension,
            k + others_only,
            decimals=RANKING_DECIMALS,
        ).toArrow()
        hits = hits.sort_by([("query_id", "ascending"), ("rank", "ascending")])
        if others_only:
            hits = hits.filter(
                hits[key[0]].to_numpy()
                != sample["query_id"].take(hits["query_id"]).to_numpy()
            )
        query_indices = hits["query_id"].to_numpy()
        self._hits = hits.filter(
            np.arange(len(hits)) - np.searchsorted(query_indices, query_indices) < k
        )
        self._askers = self._hits["query_id"].to_numpy()

    def __len__(self) -> int:
        return len(self._sample)

    def recall_of(self, hits: DataFrame) -> RecallEstimate:
        """Estimate recall from unrounded (query_id, rank, similarity) rows. Ties with the k-th true neighbor count."""
        min_similarity = np.full(len(self), np.inf)
        np.minimum.at(min_similarity, self._askers, self._hits["similarity"].to_numpy())
        sample_df = F.broadcast(
            self._spark.createDataFrame(self._sample.drop_columns("embedding"))
        )
        top_k = (
            hits.where(F.col("rank") <= self._k)
            .join(sample_df, "query_id")
            .select("number", "similarity")
            .toArrow()
        )
        query_indices, similarities = (column.to_numpy() for column in top_k.columns)
        return self._recall(
            query_indices[
                similarities >= min_similarity[query_indices] - 2 / 10**RANKING_DECIMALS
            ]
        )

    def forecast(
        self, list_stats: InvertedListStats, centroids: DataFrame, k: int
    ) -> "Forecast":
        """Build a recall forecast for a top-`k` search from the inverted list stats and cluster `centroids`."""
        list_ids = self._hits["own_list"].to_numpy()
        list_ranks = np.empty(len(self._hits), np.int64)
        for block in iter_row_blocks(len(list_ranks), len(list_stats.centres)):
            ranks = list_stats.ranks(
                self._points[self._askers[block]] @ list_stats.centres.T, k
            )
            list_ranks[block] = np.take_along_axis(
                ranks, list_ids[block, None], axis=1
            )[:, 0]
        return Forecast(
            self,
            list_ranks,
            np.where(list_ranks == 0, 0, self._cluster_places(centroids)),
        )

    def recall_if(self, is_found: np.ndarray) -> RecallEstimate:
        """Estimate the recall of a search that retrieves the true neighbors selected by the `is_found` mask."""
        return self._recall(self._askers[is_found])

    def _cluster_places(self, centroids: DataFrame) -> np.ndarray:
        """Return each true neighbor's zero-based cluster rank within its list. Centroids stay on the executors."""
        list_ids = self._hits["own_list"].to_numpy()
        cluster_ids = self._hits["own_cluster"].to_numpy()
        query_vectors = self._points
        query_indices = self._askers

        def rank_clusters(group: pa.Table) -> pa.Table:
            group, hits = group.sort_by("cluster"), np.flatnonzero(
                list_ids == group["list_no"][0].as_py()
            )
            scores = (
                query_vectors[query_indices[hits]]
                @ unit_rows(to_matrix(group["_centre"], query_vectors.shape[1])).T
            )
            order = np.argsort(-scores.round(RANKING_DECIMALS), axis=1, kind="stable")
            is_hit_cluster = (
                group["cluster"].to_numpy()[order] == cluster_ids[hits, None]
            )
            return pa.table({"hit": hits, "place": is_hit_cluster.argmax(axis=1)})

        by_list = filter_to_probed_lists(
            centroids, np.unique(list_ids).tolist()
        ).groupBy("list_no")
        return (
            by_list.applyInArrow(rank_clusters, "hit bigint, place bigint")
            .toArrow()
            .sort_by("hit")["place"]
            .to_numpy()
        )

    @cached_property
    def _wanted(self) -> np.ndarray:
        return np.bincount(self._askers, minlength=len(self))

    def _recall(self, hit_query_indices: np.ndarray) -> RecallEstimate:
        recalls = 1 - (
            self._wanted - np.bincount(hit_query_indices, minlength=len(self))
        ) / self._wanted.clip(1)
        # Add a zero-recall pseudo-observation so that a sample with perfect recall does not have zero variance.
        standard_error = np.append(recalls, 0).std() * math.sqrt(
            max(1 / len(self) - 1 / self._count, 0)
        )
        return RecallEstimate(
            float(recalls.mean()), float(recalls.mean() - _Z_SCORE * standard_error)
        )


class Forecast(NamedTuple):
    """The list rank and within-list cluster rank of each true neighbor in `trial`, in its query's probe order."""

    trial: RecallEvaluator
    list_places: np.ndarray
    cluster_places: np.ndarray

    def recall_at(self, params: SearchParams) -> RecallEstimate:
        """Estimate the recall of a search with the given parameters."""
        is_found = (self.list_places < params.probes) & (
            self.cluster_places < params.clusters_per_list
        )
        return self.trial.recall_if(is_found)

    def cheapest(
        self, target: float, centroids_per_list: float, cluster_size: float
    ) -> SearchParams | None:
        """Return the parameters with the fewest comparisons whose recall lower bound meets `target`, or None."""

        def estimate_cost(params: SearchParams) -> float:
            return (params.probes - 1) * (
                centroids_per_list + params.clusters_per_list * cluster_size
            )

        grid = (
            SearchParams(p, c)
            for p in _candidate_counts(self.list_places)
            for c in _candidate_counts(self.cluster_places)
        )
        return next(
            (
                params
                for params in sorted(grid, key=estimate_cost)
                if self.recall_at(params).at_least >= target
            ),
            None,
        )


def _candidate_counts(ranks: np.ndarray) -> list[int]:
    """Return geometrically spaced counts from 1 up to the smallest count that covers all `ranks`."""
    limit = int(ranks.max(initial=0)) + 1
    return sorted(
        {
            min(round(_GROWTH_FACTOR**power), limit)
            for power in range(math.ceil(math.log(limit, _GROWTH_FACTOR)) + 1)
        }
    )
