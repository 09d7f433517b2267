"""A two-level inverted file (IVF) index for similarity search (Jégou, Douze and Schmid, IEEE TPAMI, 2011).

Packed vectors are partitioned by direction into inverted *lists*, and each list is split into *clusters* of a small,
fixed size. A query probes the lists with the nearest centroids, and the other partitions are pruned. In most probed
lists, only a few clusters are scanned. Only the list centroids are collected to the driver.

The target recall determines how many lists and clusters a query probes. Each list and cluster also has a radius, which
lets an exact search skip those that are too far away to contain a hit.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.operators.frames import extend_schema, union_by_name
from paymart.operators.lookups import MAX_BROADCAST_KEYS, having_keys
from paymart.operators.versions import find_new_records
from paymart.retrieval.clustering import (
    Clustering,
    rough_lists,
    settled_lists,
    assign_micro_clusters,
)
from paymart.retrieval.matrices import (
    cosines_to_angles,
    normalize_embeddings,
    compute_unit_centroids,
    find_nearest_centroids,
    to_column,
    to_matrix,
    to_packed_column,
    unit_rows,
)
from paymart.retrieval.routing import InvertedListStats, route_queries
from paymart.retrieval.scoring import RANKING_DECIMALS
from paymart.retrieval.search import (
    MAX_BROADCAST_QUERIES,
    DISPLAY_DECIMALS,
    TOP_K,
    nearest,
    filter_valid_embeddings,
)
from paymart.retrieval.tuning import (
    MIN_SAMPLE_SIZE,
    SearchParams,
    Forecast,
    RecallEvaluator,
)
from paymart.session import shuffle_partitions, create_local_dataframe
from paymart.sources import files
from paymart.sources.workspace import scratch_tables, written

CLUSTER_SIZE = 16

# Default fraction of the true nearest neighbours that a search should return.
TARGET_RECALL = 0.9

# List centroids are broadcast, so cap them at 256 MB of doubles. A larger index is rejected rather than coarsened.
MAX_CENTRE_NUMBERS = 2**25

# Broadcast the queries only if they select at most this many clusters in total. Otherwise use the tiled search.
MAX_BROADCAST_CHOICES = 2**21

# Once an index has this many segments, the next update compacts it into one.
MAX_SEGMENTS = 32

# Number of vector elements that a task clusters at once. Larger lists are split into parts of this size.
_PART_NUMBERS = 2**24

# Cluster ID layout, low to high: this many bits for the index within the part, as many for the part, then the segment.
_NUMBER_BITS = 24

# Cached search parameters expire once this fraction of the rows has been added or removed.
_CHANGED_SHARE_OF_AN_EFFORT = 0.02

# Parameters for the first pass of an exact search, which gives a lower bound on the similarity of its hits.
_INITIAL_SEARCH_PARAMS = SearchParams(probes=3, clusters_per_list=2)

_CLUSTERS_SCHEMA = "list_no int, cluster bigint, _centre array<float>, _radius double"
_ASSIGNMENT_SCHEMA = "list_no int, centre_similarity double"


class VectorIndex:
    """A persisted index. Its ``vectors``, ``clusters`` and ``removed`` keys are stored in one *segment* per update.

    Segments are immutable and become visible once committed to ``index.json``, so a failed update leaves the index
    unchanged. `pairs` counts the centroid and vector comparisons made by searches on this instance.
    """

    def __init__(self, spark: SparkSession, path: str, settings: dict | None = None):
        self.spark = spark
        self.path = path
        self._settings = settings or files.read_json(spark, f"{path}/index.json")
        if "segments" not in self._settings:
            raise ValueError(f"{path} has an older layout; build it again")
        self.key: list[str] = self._settings["key"]
        self.dimension: int = self._settings["dimension"]
        self.pairs = spark.sparkContext.accumulator(0)

    def __len__(self) -> int:
        return sum(self._settings["sizes"])

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a committed index exists at `path`."""
        return files.exists(spark, f"{path}/index.json")

    @classmethod
    def create(
        cls, template_df: DataFrame, path: str, key: Sequence[str], dimension: int
    ) -> Self:
        """Create an empty index for rows with the schema of `template_df`."""
        files.write_json(
            template_df.sparkSession,
            f"{path}/index.json",
            _initial_settings(template_df, key, dimension, CLUSTER_SIZE),
        )
        return cls(template_df.sparkSession, path)

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        path: str,
        key: Sequence[str],
        dimension: int,
        lists: int | None = None,
        settled: bool = False,
        cluster_size: int = CLUSTER_SIZE,
    ) -> Self:
        """Index all rows with a valid `embedding` into `lists` lists (default: as many as there are clusters per list).

        Search needs only approximate centroids, so they are trained in a few passes over all vectors. With `settled`,
        they are refined until the list assignments have nearly converged.
        """
        index = cls(
            rows.sparkSession,
            path,
            _initial_settings(rows, key, dimension, cluster_size),
        )
        index._train(
            _pack_embeddings(filter_valid_embeddings(rows, dimension), dimension),
            lists,
            settled,
        )
        return index

    @cached_property
    def centres(self) -> np.ndarray:
        """The unit-length centroid of each list."""
        centroids_df = self._read(
            "centres",
            "list_no int, centre array<double>",
            self._settings["segments"][:1],
        )
        return to_matrix(
            centroids_df.toArrow().sort_by("list_no")["centre"], self.dimension
        )

    @property
    def lists(self) -> InvertedListStats:
        """The centroid, radius and size of each list."""
        return InvertedListStats(
            self.centres,
            np.array(self._settings["radii"]),
            np.array(self._settings["sizes"]),
        )

    @property
    def members(self) -> DataFrame:
        """The indexed rows with their `list_no`, their `centre_similarity` to that list, and their `cluster`."""
        settings = self._settings
        stored = self._read(
            "vectors",
            f"{settings['columns']}, {_ASSIGNMENT_SCHEMA}, cluster bigint",
            settings["segments"],
        )
        if settings["removals"]:
            tombstones = self._read(
                "removed", stored.select(self.key).schema.toDDL(), settings["removals"]
            )
            is_removed = [stored[name] == tombstones[name] for name in self.key] + [
                stored.segment < tombstones.segment
            ]
            can_broadcast = settings["rows_removed"] <= MAX_BROADCAST_KEYS
            stored = stored.join(
                F.broadcast(tombstones) if can_broadcast else tombstones,
                is_removed,
                "left_anti",
            )
        return stored.drop("segment")

    @property
    def cluster_centres(self) -> DataFrame:
        """The unit-length `_centre` of each `cluster` in each list, and its `_radius` (maximum angle to a member)."""
        return self._read(
            "clusters", _CLUSTERS_SCHEMA, self._settings["segments"]
        ).drop("segment")

    def add(self, rows: DataFrame) -> int:
        """Insert one valid row for each key that is not yet indexed, and return the number of rows inserted."""
        with scratch_tables(self.spark) as materialize:
            candidates = materialize(
                _pack_embeddings(
                    filter_valid_embeddings(rows, self.dimension), self.dimension
                )
            )
            existing_keys = having_keys(
                self.members.select(self.key),
                candidates.select(self.key),
                candidates.count(),
            )
            return self.update(find_new_records(existing_keys, candidates, self.key))

    def update(self, new_rows: DataFrame, leaving: DataFrame | None = None) -> int:
        """Delete the rows whose keys are in `leaving`, insert the valid `new_rows`, and return the number inserted.

        Only the changes are written. Once they outnumber the training rows, or the index reaches `MAX_SEGMENTS`, the
        lists are retrained on all rows, so that the number of lists grows with the data.
        """
        settings = self._settings
        with scratch_tables(self.spark) as materialize:
            new_rows, members = (
                materialize(
                    _pack_embeddings(
                        filter_valid_embeddings(new_rows, self.dimension),
                        self.dimension,
                    )
                ),
                self.members,
            )
            num_added, removed_per_list = new_rows.count(), {}
            if leaving is not None:
                leaving = materialize(leaving.select(self.key))
                leaving = materialize(
                    having_keys(
                        members.select(*self.key, "list_no"), leaving, leaving.count()
                    )
                )
                removed_per_list = dict(leaving.groupBy("list_no").count().collect())
                members = members.join(leaving, self.key, "left_anti")
            if not (num_changes := num_added + sum(removed_per_list.values())):
                return 0
            segments = {*settings["segments"], *settings["removals"]}
            if (
                settings["rows_changed"] + num_changes > settings["trained_on"]
                or len(segments) >= MAX_SEGMENTS
            ):
                self._train(union_by_name([members.select(new_rows.columns), new_rows]))
                return num_added

            segment = self._next_segment()
            settings = settings | {
                "rows_changed": settings["rows_changed"] + num_changes
            }
            if removed_per_list:
                leaving.drop("list_no").write.parquet(self._folder("removed", segment))
                settings["sizes"] = [
                    size - removed_per_list.get(list_no, 0)
                    for list_no, size in enumerate(settings["sizes"])
                ]
                settings["removals"] = [*settings["removals"], segment]
                settings["rows_removed"] += sum(removed_per_list.values())
            if num_added:
                settings = self._write(
                    _assign_to_lists(new_rows, Clustering(self.centres, self.centres)),
                    segment,
                    settings,
                )
            self._commit(settings)
            return num_added

    def search(
        self,
        queries: DataFrame,
        k: int = TOP_K,
        probes: int | None = None,
        clusters_per_list: int | None = None,
        max_broadcast_queries: int = MAX_BROADCAST_QUERIES,
        recall: float = TARGET_RECALL,
    ) -> DataFrame:
        """Return `k` hits with exact similarity scores for each (query_id, embedding) row, at the target `recall`.

        Unless search parameters are cached for this `k` and `recall`, they are tuned on a sample of the queries, which
        costs one scan. A batch no larger than the sample then gets an exact search, as does any with a `recall` of 1.
        `probes` and `clusters_per_list` override the tuning; if only one is given, the other is unlimited.
        """
        valid_queries = filter_valid_embeddings(queries, self.dimension).select(
            "query_id", "embedding"
        )
        if probes or clusters_per_list:
            params = SearchParams(
                probes or len(self.centres),
                clusters_per_list or self._settings["clusters"],
            )
        elif not (params := self.remembered_effort(k, recall)):
            valid_queries = written(valid_queries)
            params = self.tune(valid_queries, k, recall)
        hits = self.ranked(valid_queries, k, params, max_broadcast_queries)
        return hits.withColumn("similarity", F.round("similarity", DISPLAY_DECIMALS))

    def tune(
        self,
        queries: DataFrame,
        k: int = TOP_K,
        recall: float = TARGET_RECALL,
        remember: bool = False,
    ) -> SearchParams | None:
        """Return the cheapest search parameters that meet `recall` on a sample of `queries`, or None for exact search.

        If the queries are representative, set `remember` to cache the parameters for later searches of any size.
        """
        if not 0 < recall <= 1:
            raise ValueError("a recall lies above 0 and at most at 1")
        valid_queries = filter_valid_embeddings(queries, self.dimension)
        settings = self._settings
        if (
            recall == 1
            or len(self) <= k
            or (count := valid_queries.count()) <= MIN_SAMPLE_SIZE
        ):
            return None
        evaluator = RecallEvaluator(
            self.members,
            self.key,
            self.dimension,
            valid_queries,
            count,
            k,
            for_later_queries=remember,
        )
        params = self.cheapest(
            evaluator.forecast(self.lists, self.cluster_centres, k), recall
        )
        if remember and params:
            max_rows_changed = settings[
                "rows_changed"
            ] + _CHANGED_SHARE_OF_AN_EFFORT * len(self)
            self._commit(
                settings
                | {
                    "efforts": settings["efforts"]
                    | {f"{k} at {recall}": [*params, max_rows_changed]}
                }
            )
        return params

    def remembered_effort(
        self, k: int = TOP_K, recall: float = TARGET_RECALL
    ) -> SearchParams | None:
        """Return the search parameters cached by `tune`, or None if they are missing or stale."""
        *params, max_rows_changed = self._settings["efforts"].get(
            f"{k} at {recall}", [-1]
        )
        return (
            SearchParams(*params)
            if self._settings["rows_changed"] <= max_rows_changed
            else None
        )

    def cheapest(self, forecast: Forecast, recall: float) -> SearchParams | None:
        """Call `Forecast.cheapest` with this index's mean list and cluster sizes."""
        num_clusters = self._settings["clusters"]
        return forecast.cheapest(
            recall, num_clusters / len(self.centres), len(self) / num_clusters
        )

    def ranked(
        self,
        queries: DataFrame,
        k: int,
        params: SearchParams | None,
        max_broadcast_queries: int = MAX_BROADCAST_QUERIES,
    ) -> DataFrame:
        """Return the top `k` hits for valid `queries` using `params`, without rounding similarities for display.

        If `params` is None, the search is exact: a cheap first pass gives an upper bound on the angle to any hit, and
        a second pass scans every list and cluster that overlaps that range.
        """
        lists = self.lists
        total_clusters = self._settings["clusters"]
        if lists.sizes.max(initial=0) < k or len(lists.sizes) <= (
            1 if params else _INITIAL_SEARCH_PARAMS.probes
        ):
            params = SearchParams(max(len(lists.sizes), 1), total_clusters)
        if params is None:
            kth_hits = self.ranked(
                queries, k, _INITIAL_SEARCH_PARAMS, max_broadcast_queries
            ).where(F.col("rank") == k)
            search_radius = F.acos(
                F.greatest(F.col("similarity") - 2 / 10**RANKING_DECIMALS, F.lit(-1.0))
            ).alias("reach")
            queries = written(
                queries.join(kth_hits.select("query_id", search_radius), "query_id")
            )
        probes, clusters_per_list = params or (None, total_clusters)
        stored = self.members.drop("centre_similarity")
        routed = route_queries(queries, lists, k, probes, self.pairs)
        if params and (probes == 1 or clusters_per_list >= total_clusters):
            stored = stored.drop("cluster")
            clusters_per_list = None
            centroids = None
        else:
            centroids = self.cluster_centres
            clusters_per_query = min((probes or 1) * clusters_per_list, total_clusters)
            max_broadcast_queries = min(
                max_broadcast_queries, MAX_BROADCAST_CHOICES // clusters_per_query
            )
        options = {
            "clusters_per_list": clusters_per_list,
            "centres": centroids,
            "decimals": RANKING_DECIMALS,
            "pairs": self.pairs,
        }
        return nearest(
            stored,
            routed,
            self.key,
            self.dimension,
            k,
            max_broadcast_queries,
            **options,
        )

    def _train(
        self, packed_df: DataFrame, lists: int | None = None, settled: bool = False
    ) -> None:
        """Train new lists on `packed_df` and replace the contents of the index with its rows."""
        settings = self._settings
        segment = self._next_segment()
        packed_df = packed_df.persist()
        try:
            count = packed_df.count()
            lists = lists or math.isqrt(count // settings["cluster_size"]) + 1
            clustering = _fit_clustering(
                packed_df, count, self.dimension, lists, settled
            )
            settings = (
                settings
                | _empty_content_settings(len(clustering.centres))
                | {"trained_on": count}
            )
            settings = self._write(
                _assign_to_lists(packed_df, clustering), segment, settings
            )
        finally:
            packed_df.unpersist()
        list_ids = np.arange(len(clustering.centres), dtype=np.int32)
        centroids = pa.table(
            {"list_no": list_ids, "centre": to_column(clustering.centres)}
        )
        self.spark.createDataFrame(centroids).coalesce(1).write.parquet(
            self._folder("centres", segment)
        )
        self._commit(settings)
        self.centres = clustering.centres

    def _write(self, members: DataFrame, segment: int, settings: dict) -> dict:
        """Write rows already assigned to lists as a segment with new clusters, and return the updated `settings`."""
        list_stats = (
            members.groupBy("list_no")
            .agg(F.count("*"), F.min("centre_similarity"))
            .collect()
        )
        sizes = list(settings["sizes"])
        radii = list(settings["radii"])
        cluster_size = settings["cluster_size"]
        for list_no, size, min_similarity in list_stats:
            sizes[list_no] += size
            radii[list_no] = max(
                radii[list_no], float(cosines_to_angles(min_similarity))
            )
        parts_per_list = {
            list_no: math.ceil(size * self.dimension / _PART_NUMBERS)
            for list_no, size, _ in list_stats
        }
        clustered = _with_clusters(
            members,
            parts_per_list,
            len(settings["segments"]),
            self.key,
            self.dimension,
            cluster_size,
        )
        clustered.write.parquet(
            self._folder("vectors", segment),
            partitionBy="list_no",
            compression="snappy",
        )
        stored = self.spark.read.schema(clustered.schema).parquet(
            self._folder("vectors", segment)
        )
        _compute_cluster_centroids(stored, self.key, self.dimension).write.parquet(
            self._folder("clusters", segment)
        )
        num_clusters = (
            settings["clusters"]
            + self._read("clusters", _CLUSTERS_SCHEMA, [segment]).count()
        )
        segments = [*settings["segments"], segment]
        return settings | {
            "segments": segments,
            "sizes": sizes,
            "radii": radii,
            "clusters": num_clusters,
        }

    def _commit(self, settings: dict) -> None:
        files.write_json(self.spark, f"{self.path}/index.json", settings)
        self._settings = settings

    def _next_segment(self) -> int:
        """Return the next unused segment number, skipping any directories left behind by failed updates."""
        folders = files.glob(self.spark, f"{self.path}/*/segment=*")
        return (
            max((int(folder.rpartition("=")[2]) for folder in folders), default=0) + 1
        )

    def _folder(self, table: str, segment: int) -> str:
        return f"{self.path}/{table}/segment={segment}"

    def _read(self, table: str, columns: str, segments: Sequence[int]) -> DataFrame:
        empty_df = create_local_dataframe(self.spark, [], f"{columns}, segment int")
        if not segments:
            return empty_df
        reader = self.spark.read.schema(empty_df.schema).option(
            "basePath", f"{self.path}/{table}"
        )
        return reader.parquet(
            *(self._folder(table, segment) for segment in segments)
        ).select(empty_df.columns)


def _empty_content_settings(lists: int) -> dict:
    """Return the content metadata for an index with `lists` empty lists."""
    counts = dict.fromkeys(
        ["trained_on", "clusters", "rows_changed", "rows_removed"], 0
    )
    return counts | {
        "segments": [],
        "removals": [],
        "efforts": {},
        "sizes": [0] * lists,
        "radii": [0.0] * lists,
    }


def _initial_settings(
    template_df: DataFrame, key: Sequence[str], dimension: int, cluster_size: int
) -> dict:
    columns = (
        extend_schema(template_df.drop("embedding"), "embedding binary")
        .toNullable()
        .toDDL()
    )
    return {
        "key": list(key),
        "dimension": dimension,
        "cluster_size": cluster_size,
        "columns": columns,
    } | _empty_content_settings(0)


def _with_clusters(
    members: DataFrame,
    parts_per_list: dict[int, int],
    segment_index: int,
    key: list[str],
    dimension: int,
    cluster_size: int,
) -> DataFrame:
    """Hash-partition each list into parts, cluster each part, and add a `cluster` ID prefixed by `segment_index`."""

    def assign_clusters(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(name, "ascending") for name in key])
        base_ids = (
            (segment_index << _NUMBER_BITS) + rows["part"].to_numpy()
        ) << _NUMBER_BITS
        cluster_ids = base_ids + assign_micro_clusters(
            normalize_embeddings(rows, dimension), cluster_size
        )
        return (
            rows.drop_columns("part")
            .append_column("cluster", pa.array(cluster_ids))
            .sort_by("cluster")
        )

    spark = members.sparkSession
    # Safe to broadcast: the lookup table has at most one row per list centroid.
    with_parts = members.join(
        F.broadcast(
            create_local_dataframe(
                spark, parts_per_list.items(), "list_no int, parts int"
            )
        ),
        "list_no",
    )
    salted = with_parts.select(
        *members.columns, F.pmod(F.xxhash64(*key), "parts").alias("part")
    )
    num_partitions = min(
        max(sum(parts_per_list.values()), 1), shuffle_partitions(spark)
    )
    grouped = salted.repartition(num_partitions, "list_no", "part").groupBy(
        "list_no", "part"
    )
    return grouped.applyInArrow(
        assign_clusters, extend_schema(members, "cluster bigint")
    )


def _compute_cluster_centroids(
    members: DataFrame, key: Sequence[str], dimension: int
) -> DataFrame:
    """Compute the unit-length centroid and the radius of each cluster, processing one part of a list at a time."""

    def summarize_clusters(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(name, "ascending") for name in ("cluster", *key)])
        vectors = normalize_embeddings(rows, dimension)
        cluster_ids = rows["cluster"].to_numpy()
        _, start_indices, assignments = np.unique(
            cluster_ids, return_index=True, return_inverse=True
        )
        centroids = compute_unit_centroids(vectors, cluster_ids).astype(np.float32)
        similarities = np.einsum(
            "ij,ij->i", vectors, unit_rows(centroids.astype(np.float64))[assignments]
        )
        summary = (
            rows.select(["list_no", "cluster"])
            .take(start_indices)
            .append_column("_centre", to_column(centroids))
        )
        return summary.append_column(
            "_radius",
            pa.array(
                cosines_to_angles(np.minimum.reduceat(similarities, start_indices))
            ),
        )

    part = F.shiftright("cluster", _NUMBER_BITS).alias("part")
    with_part = members.select(*key, "embedding", "list_no", "cluster", part)
    return with_part.groupBy("list_no", "part").applyInArrow(
        summarize_clusters, _CLUSTERS_SCHEMA
    )


def _pack_embeddings(valid_df: DataFrame, dimension: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_packed_column(to_matrix(batch["embedding"], dimension))
            yield batch.drop_columns("embedding").append_column("embedding", vectors)

    if ("embedding", "binary") in valid_df.dtypes:
        return valid_df
    return valid_df.mapInArrow(
        pack, extend_schema(valid_df.drop("embedding"), "embedding binary")
    )


def _fit_clustering(
    packed_df: DataFrame, count: int, dimension: int, lists: int, settled: bool
) -> Clustering:
    if not 1 <= lists <= (max_lists := MAX_CENTRE_NUMBERS // dimension):
        raise ValueError(
            f"vectors of {dimension} numbers can have from 1 to {max_lists} lists, not {lists}"
        )
    if not count:
        return Clustering(np.empty((0, dimension)), np.empty((0, dimension)))
    return (settled_lists if settled else rough_lists)(
        packed_df, count, dimension, lists
    )


def _assign_to_lists(packed_df: DataFrame, clustering: Clustering) -> DataFrame:
    broadcast_clustering = packed_df.sparkSession.sparkContext.broadcast(
        tuple(clustering)
    )

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assignment_centroids, centroids = broadcast_clustering.value
        for batch in batches:
            vectors = normalize_embeddings(batch, centroids.shape[1])
            list_ids = find_nearest_centroids(vectors, assignment_centroids)[:, 0]
            similarity = pa.array(np.einsum("ij,ij->i", vectors, centroids[list_ids]))
            yield batch.append_column("list_no", pa.array(list_ids)).append_column(
                "centre_similarity", similarity
            )

    return packed_df.mapInArrow(assign, extend_schema(packed_df, _ASSIGNMENT_SCHEMA))
