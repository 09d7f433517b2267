"""Route queries to inverted lists: a fixed number of the nearest, or all not pruned by the triangle inequality."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame

from paymart.operators.frames import extend_schema
from paymart.retrieval.matrices import (
    normalize_embeddings,
    iter_row_blocks,
    may_be_within_radius,
)


class InvertedListStats(NamedTuple):
    """Per-list statistics: unit centroid, radius (maximum angle from the centroid to a member) and row count."""

    centres: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray

    def ranks(self, similarities: np.ndarray, k: int) -> np.ndarray:
        """Return each list's rank in each query's probe order, given the query-to-centroid similarities.

        The *home* list ranks first: the nearest list with at least `k` rows, so that every search has enough hits.
        """
        home_lists = np.where(self.sizes >= k, similarities, -np.inf).argmax(axis=1)
        distances = np.where(
            np.arange(len(self.sizes)) == home_lists[:, None], -np.inf, -similarities
        )
        return np.argsort(np.argsort(distances, axis=1, kind="stable"), axis=1)


def route_queries(
    queries: DataFrame,
    list_stats: InvertedListStats,
    k: int,
    probes: int | None,
    pairs: Accumulator,
) -> DataFrame:
    """Add each query's `home` list and `lists` to probe: the first `probes` or, if unset, all within its `reach`."""
    if not len(list_stats.centres):
        return queries.selectExpr("*", "array(0) AS lists", "0 AS home")
    broadcast_stats = queries.sparkSession.sparkContext.broadcast(tuple(list_stats))

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stats = InvertedListStats(*broadcast_stats.value)
        for query_block in (
            batch[block]
            for batch in batches
            for block in iter_row_blocks(len(batch), len(stats.centres))
        ):
            similarities = (
                normalize_embeddings(query_block, stats.centres.shape[1])
                @ stats.centres.T
            )
            pairs.add(similarities.size)
            ranks = stats.ranks(similarities, k)
            probe_mask = (
                ranks < probes
                if probes
                else may_be_within_radius(
                    similarities, stats.radii, query_block["reach"].to_numpy()
                )
            )
            probe_mask |= ranks == 0
            offsets = np.cumulative_sum(
                probe_mask.sum(axis=1), dtype=np.int32, include_initial=True
            )
            routed = query_block.append_column(
                "lists",
                pa.ListArray.from_arrays(
                    offsets, probe_mask.nonzero()[1].astype(np.int32)
                ),
            )
            yield routed.append_column(
                "home", pa.array(ranks.argmin(axis=1), pa.int32())
            )

    return queries.mapInArrow(
        route_batches, extend_schema(queries, "lists array<int>, home int")
    )
