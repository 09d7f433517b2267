"""Spherical k-means clustering for building the inverted lists of a vector index."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.vectors import vector_sum
from paymart.operators.frames import sample_rows
from paymart.retrieval.matrices import (
    cosines_to_angles,
    normalize_embeddings,
    compute_unit_centroids,
    find_nearest_centroids,
    to_column,
    to_matrix,
    unit_rows,
)

# Cosine similarity at or above which a vector is treated as having the same direction as a centroid.
_SAME_DIRECTION_COSINE = 1 - 1e-13

# A vector is an outlier if its angle to its centroid exceeds this multiple of the median angle.
_OUTLIER_FACTOR = 1.3


class Clustering(NamedTuple):
    """K-means result. Vectors are assigned to the nearest row of `assigning`; `centres` holds the final centroids."""

    assigning: np.ndarray
    centres: np.ndarray


def rough_lists(
    vectors: DataFrame, count: int, dimension: int, lists: int, passes: int = 2
) -> Clustering:
    """Fit up to `lists` clusters to the `count` valid vectors in `embedding`, using a fixed number of full passes."""
    centroids = _init_centroids(vectors, count, dimension, lists)
    for _ in range(passes):
        centroids = _update_centroids(
            _compute_cluster_stats(vectors, centroids, None), dimension, lists
        )
    return Clustering(centroids, centroids)


def settled_lists(
    vectors: DataFrame,
    count: int,
    dimension: int,
    lists: int,
    tolerance: float = 0.02,
    max_passes: int = 500,
) -> Clustering:
    """Run k-means on all vectors until the fraction that change cluster falls below `tolerance`.

    The result has fewer than `lists` clusters only if the vectors have fewer distinct directions.
    """
    centroids = _init_centroids(vectors, count, dimension, lists)
    prev_centroids = None
    for _ in range(max_passes):
        stats = _compute_cluster_stats(vectors, centroids, prev_centroids)
        if (
            prev_centroids is not None
            and stats["moved"].to_numpy().sum() < tolerance * count
        ):
            return Clustering(prev_centroids, centroids)
        next_centroids = _update_centroids(stats, dimension, lists)
        same_cluster_ids = len(next_centroids) == len(stats) == len(centroids)
        centroids, prev_centroids = next_centroids, (
            centroids if same_cluster_ids else None
        )
    raise RuntimeError(f"the lists did not settle in {max_passes} passes")


def assign_micro_clusters(
    points: np.ndarray, target_size: int, passes: int = 4
) -> np.ndarray:
    """Cluster unit vectors within a task into groups of about `target_size`, and return each vector's cluster label.

    A single outlier can inflate a cluster's radius so much that exact search can never prune it. After each pass,
    some outliers therefore seed new clusters. After the last pass the farthest ones do, capped at the target
    cluster count.
    """
    num_clusters = math.ceil(len(points) / target_size)
    labels = find_nearest_centroids(
        points,
        points[
            np.random.default_rng(0).choice(len(points), num_clusters, replace=False)
        ],
    )[:, 0]
    for passes_left in reversed(range(passes)):
        centroids = compute_unit_centroids(points, labels)
        labels = find_nearest_centroids(points, centroids)[:, 0]
        distances = cosines_to_angles(np.einsum("ij,ij->i", points, centroids[labels]))
        outliers = np.flatnonzero(
            distances
            > _OUTLIER_FACTOR * np.median(distances)
            + cosines_to_angles(_SAME_DIRECTION_COSINE)
        )
        step = passes if passes_left else 1
        seed_indices = outliers[np.argsort(-distances[outliers], kind="stable")][
            :num_clusters:step
        ]
        labels[seed_indices] = len(centroids) + np.arange(len(seed_indices))
    return labels


def _init_centroids(
    vectors: DataFrame, count: int, dimension: int, lists: int
) -> np.ndarray:
    """Sample random vectors as initial centroids. Dense regions get more centroids, which balances cluster sizes."""
    sample = sample_rows(vectors.select("embedding"), lists, count).toArrow()
    return np.unique(normalize_embeddings(sample, dimension), axis=0)


def _update_centroids(stats: pa.Table, dimension: int, lists: int) -> np.ndarray:
    """Return each cluster's normalized mean, reseeding missing or empty clusters from the worst-fitting vectors."""
    seed_candidates = stats.filter(
        stats["worst_fit"].to_numpy() < _SAME_DIRECTION_COSINE
    ).sort_by("worst_fit")
    seeds = to_matrix(seed_candidates["misfit"], dimension)[: lists - len(stats)]
    return np.concatenate([unit_rows(to_matrix(stats["total"], dimension)), seeds])


def _compute_cluster_stats(
    vectors: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray | None
) -> pa.Table:
    """Return the size, vector sum, incoming reassignment count and worst-fitting vector of each non-empty cluster."""
    spark = vectors.sparkSession
    broadcast_centroids = spark.sparkContext.broadcast((centroids, prev_centroids))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        centroids, prev_centroids = broadcast_centroids.value
        sizes, reassigned = np.zeros((2, len(centroids)), np.int64)
        sums = np.zeros_like(centroids)
        farthest = np.zeros_like(centroids)
        min_similarity = np.full(len(centroids), np.inf)
        for batch in batches:
            points = normalize_embeddings(batch, centroids.shape[1])
            labels = find_nearest_centroids(points, centroids)[:, 0]
            np.add.at(sizes, labels, 1)
            np.add.at(sums, labels, points)
            if prev_centroids is not None:
                np.add.at(
                    reassigned,
                    labels,
                    labels != find_nearest_centroids(points, prev_centroids)[:, 0],
                )
            similarity = np.einsum("ij,ij->i", points, centroids[labels])
            np.minimum.at(min_similarity, labels, similarity)
            is_farthest = similarity == min_similarity[labels]
            farthest[labels[is_farthest]] = points[is_farthest]
        scalars = {
            "list_no": np.arange(len(centroids)),
            "size": sizes,
            "moved": reassigned,
            "worst_fit": min_similarity,
        }
        yield pa.record_batch(
            scalars | {"total": to_column(sums), "misfit": to_column(farthest)}
        ).filter(sizes > 0)

    schema = "list_no long, size long, moved long, worst_fit double, total array<double>, misfit array<double>"
    # Coalesce to one partial aggregate per core, regardless of the number of input partitions.
    partials = (
        vectors.select("embedding")
        .coalesce(spark.sparkContext.defaultParallelism)
        .mapInArrow(aggregate_partition, schema)
    )
    stats = partials.groupBy("list_no").agg(
        F.sum("size").alias("size"),
        F.sum("moved").alias("moved"),
        F.min("worst_fit").alias("worst_fit"),
        vector_sum("total").alias("total"),
        F.min_by("misfit", "worst_fit").alias("misfit"),
    )
    try:
        return stats.toArrow().sort_by("list_no")
    finally:
        broadcast_centroids.destroy()
