"""Task-level search logic: score a block of stored vectors against a block of queries."""

from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame

from paymart.retrieval.matrices import (
    normalize_embeddings,
    matrix_view,
    iter_row_blocks,
    to_matrix,
    top_k_values,
    unit_rows,
    may_be_within_radius,
)

# Round similarities to this many decimals before ranking, so that floating-point noise cannot reorder ties.
RANKING_DECIMALS = 9

# Maps (list_no, cluster) to the indices of the queries that probe that cluster.
ClusterSelections = dict[tuple[int, int], np.ndarray]
ClusterSelection = tuple[tuple[int, int], np.ndarray]


def filter_to_probed_lists(df: DataFrame, lists: Collection[int]) -> DataFrame:
    """Filter to the rows in the probed `lists`. On an index, this prunes the partitions of the other lists."""
    return df.where(f"list_no IN ({', '.join(map(str, lists))})" if lists else "false")


class Scorer(NamedTuple):
    """Finds the top `k` hits, breaking ties by the `key` columns and passing through the `carried` columns.

    With `clusters_per_list`, a query scans its entire `home` list but only the nearest clusters of its other lists
    or, if it has a `reach`, the clusters that may contain a vector within that angle. `pairs` counts comparisons.
    """

    key: list[str]
    carried: list[str]
    dimension: int
    k: int
    clusters_per_list: int | None = None
    pairs: Accumulator | None = None

    def choose_clusters(
        self, centres: pa.Table, queries: pa.Table
    ) -> Iterator[ClusterSelection]:
        """Select the clusters each query probes. `centres` has `_centre` and `_radius` for all clusters of its lists.

        Ties are broken by cluster number, so a query's selection is independent of the other queries.
        """
        centres = centres.sort_by("cluster")
        centroids = unit_rows(to_matrix(centres["_centre"], self.dimension))
        clusters = centres["cluster"].to_pylist()
        query_vectors = normalize_embeddings(queries, self.dimension)
        home_lists = queries["home"].to_numpy()
        search_radii = (
            queries["reach"].to_numpy() if "reach" in queries.column_names else None
        )
        for list_no, query_idx, centroid_idx in _iter_probed_lists(centres, queries):
            query_idx = query_idx[home_lists[query_idx] != list_no]
            radii = centres["_radius"].take(centroid_idx).to_numpy()
            probe_mask = np.zeros((len(centroid_idx), len(query_idx)), bool)
            for block in iter_row_blocks(len(query_idx), len(centroid_idx)):
                scores = self._compare(
                    query_vectors[query_idx[block]], centroids[centroid_idx]
                )
                block_mask = (
                    self._nearest(scores)
                    if search_radii is None
                    else may_be_within_radius(
                        scores, radii, search_radii[query_idx[block]]
                    )
                )
                probe_mask[:, block] = block_mask.T
            for i in np.flatnonzero(probe_mask.any(axis=1)):
                yield (list_no, clusters[centroid_idx[i]]), query_idx[
                    probe_mask[i]
                ].astype(np.int32)

    def best_matches(
        self,
        corpus: pa.Table,
        queries: pa.Table,
        choices: ClusterSelections | Iterator[ClusterSelection] | None = None,
        running_top_k: np.ndarray | None = None,
    ) -> pa.Table:
        """Return each query's top `k` hits from its probed lists, or from its home list and selected clusters.

        Corpus vectors are read in place; only one block at a time is copied and normalized.
        `running_top_k` holds each query's top `k` scores across calls and is updated in place. Lower hits are dropped.
        """
        order = pc.sort_indices(
            corpus, [(name, "ascending") for name in self.key]
        ).to_numpy()
        assignments = corpus.select(
            ["list_no"] if choices is None else ["list_no", "cluster"]
        ).take(order)
        corpus_vectors = matrix_view(corpus["embedding"], self.dimension)
        query_vectors = (
            normalize_embeddings(queries, self.dimension) * 10**RANKING_DECIMALS
        )

        # Pack each hit losslessly into a double: the integer part is the score, and the fraction decreases with row
        # index. The largest values are then the top hits with ties broken by key, so no index array is needed.
        scale = 2 ** len(corpus).bit_length()
        top_hits = np.full((len(queries), self.k), -np.inf)
        thresholds = np.full(len(queries), -np.inf)
        for query_idx, row_idx in self._in_blocks(
            self._meetings(assignments, queries, choices)
        ):
            row_vectors = unit_rows(corpus_vectors[order[row_idx]].astype(np.float64))
            for block in iter_row_blocks(len(query_idx), len(row_idx)):
                scores = self._compare(row_vectors, query_vectors[query_idx[block]])
                may_improve = scores.max(axis=0) + 2 > thresholds[query_idx[block]]
                update_idx = query_idx[block][may_improve]
                hits = np.rint(scores.T[may_improve]) + (scale - 1 - row_idx) / scale
                top_hits[update_idx] = merged = top_k_values(
                    np.hstack([top_hits[update_idx], hits]), self.k
                )
                thresholds[update_idx] = merged.min(axis=1)
        if running_top_k is not None:
            running_top_k[:] = top_k_values(
                np.hstack([running_top_k, np.floor(top_hits)]), self.k
            )
            top_hits[top_hits < running_top_k.min(axis=1, keepdims=True)] = -np.inf

        hit_query_idx, slot_idx = np.nonzero(top_hits > -np.inf)
        score, fraction = np.divmod(top_hits[hit_query_idx, slot_idx], 1)
        matches = corpus.select(self.carried).take(
            order[scale - 1 - (fraction * scale).astype(np.int64)]
        )
        matches = matches.add_column(
            0, "query_id", queries["query_id"].take(hit_query_idx)
        )
        return matches.append_column(
            "similarity", pa.array(score / 10**RANKING_DECIMALS)
        )

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if self.pairs is not None:
            self.pairs.add(len(left) * len(right))
        return left @ right.T

    def _nearest(self, scores: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the top `clusters_per_list` scores in each row."""
        num_clusters = scores.shape[1]
        sort_keys = np.rint(scores * 10**RANKING_DECIMALS).astype(
            np.int64
        ) * num_clusters - np.arange(num_clusters)
        return sort_keys >= top_k_values(sort_keys.copy(), self.clusters_per_list).min(
            axis=1, keepdims=True
        )

    def _in_blocks(
        self, groups: Iterator[tuple[np.ndarray, np.ndarray]]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Split scoring groups into blocks with a bounded number of corpus rows, skipping groups with no queries."""
        for query_idx, row_idx in groups:
            if len(query_idx):
                yield from (
                    (query_idx, row_idx[block])
                    for block in iter_row_blocks(len(row_idx), self.dimension)
                )

    @staticmethod
    def _meetings(
        corpus: pa.Table,
        queries: pa.Table,
        choices: ClusterSelections | Iterator[ClusterSelection] | None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield groups of (query indices, corpus row indices) to score against each other."""
        rows_by_cluster = {}
        for list_no, query_idx, row_idx in _iter_probed_lists(corpus, queries):
            if choices is None:
                yield query_idx, row_idx
                continue
            yield query_idx[
                queries["home"].take(query_idx).to_numpy() == list_no
            ], row_idx
            for cluster, positions in _positions_by_value(
                corpus["cluster"].take(row_idx).to_numpy()
            ).items():
                rows_by_cluster[list_no, cluster] = row_idx[positions]
        if isinstance(choices, dict):
            choices = [(key, choices[key]) for key in rows_by_cluster if key in choices]
        yield from (
            (query_idx, rows_by_cluster[key])
            for key, query_idx in choices or ()
            if key in rows_by_cluster
        )


def _iter_probed_lists(
    rows: pa.Table, queries: pa.Table
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (list_no, indices of the queries that probe it, indices of its rows) for each list in `rows`."""
    lists = queries["lists"].combine_chunks()
    query_idx_by_probe = pc.list_parent_indices(lists).to_numpy()
    probes_by_list = _positions_by_value(lists.flatten().to_numpy())
    for list_no, row_idx in _positions_by_value(rows["list_no"].to_numpy()).items():
        yield list_no, query_idx_by_probe[probes_by_list.get(list_no, [])], row_idx


def _positions_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts)[1:], strict=True))
