"""Connected components of a graph of document ids."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.arrays import numbers
from paymart.llm.blocks import block_bytes
from paymart.operators.skew import skew_join
from paymart.sources.workspace import Materializer

_EDGE_BYTES = 16


def find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node in each one's connected component."""
    nodes, inverse = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst, roots = inverse[: len(src)], inverse[len(src) :], np.arange(len(nodes))
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        src, dst = roots[src], roots[dst]
    return nodes, nodes[roots]


def _contract_to_stars(edges: pa.Table) -> pa.Table:
    nodes, roots = find_component_roots(numbers(edges["node"]), numbers(edges["root"]))
    return pa.table({"node": nodes[nodes != roots], "root": roots[nodes != roots]})


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each non-root `node` in the two-column `edges` to its `root`, the smallest id in its component.

    Each iteration contracts bounded groups of edges into stars and then applies pointer jumping, until only disjoint
    stars remain. Edges are grouped by their larger endpoint, so the hub of a large component does not skew one task.
    """
    edges = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    edges = materialize(edges.where("node != root").distinct())
    num_groups = max(
        1, math.ceil(edges.count() * _EDGE_BYTES / block_bytes(edges.sparkSession))
    )
    while True:
        grouped = edges.groupBy(F.pmod(F.xxhash64("node"), F.lit(num_groups)))
        edges = materialize(
            grouped.applyInArrow(_contract_to_stars, "node bigint, root bigint")
        )
        endpoints_df = edges.selectExpr(
            "stack(2, node, 1, 0, root, 0, 1) AS (id, below, above)"
        )
        if (
            endpoints_df.groupBy("id")
            .agg((F.sum("below") + F.max("above")).alias("roles"))
            .where("roles > 1")
            .isEmpty()
        ):
            return edges
        min_roots_df = edges.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("next_root")
        )
        joined_df = skew_join(edges, min_roots_df, ["root"], "left", "node")
        edges = joined_df.select(
            "node", F.coalesce("next_root", "root").alias("root")
        ).distinct()
