"""Top-k search by cosine similarity, for a single vector or a DataFrame of queries.

Vector pairs are never materialized as rows. Each task multiplies a block of stored vectors by a block of queries
and emits only each query's top `k`; Spark then merges these candidates. Ties are broken by the store's key, and
similarity is rounded to four decimals after ranking.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator, Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from paymart.functions.vectors import cosine_similarity, is_valid_vector
from paymart.retrieval.scoring import (
    RANKING_DECIMALS,
    ClusterSelections,
    Scorer,
    filter_to_probed_lists,
)
from paymart.retrieval.tiles import score_in_tiles
from paymart.session import to_arrow_table
from paymart.sources.workspace import small_batches, written

TOP_K = 5
MAX_BROADCAST_QUERIES = 4_096
DISPLAY_DECIMALS = 4

_CLUSTER_SELECTIONS_SCHEMA = "key array<bigint>, askers array<int>"


def filter_valid_embeddings(df: DataFrame, dimension: int) -> DataFrame:
    """Filter to rows whose `embedding`, an array or packed binary, is a valid nonzero vector of size `dimension`."""
    is_packed = df.schema["embedding"].dataType == BinaryType()
    return df.where(
        F.length("embedding") == 4 * dimension
        if is_packed
        else is_valid_vector("embedding", dimension)
    )


def nearest_to_vector(
    corpus: DataFrame, vector: Sequence[float], key: Sequence[str], k: int = TOP_K
) -> DataFrame:
    """Return the `k` rows most similar to `vector` by `embedding`, with `rank` and `similarity`. Avoids a shuffle."""
    similarity = F.round(cosine_similarity("embedding", vector), RANKING_DECIMALS)
    scored = (
        corpus.where(is_valid_vector("embedding", len(vector)))
        .withColumn("similarity", similarity)
        .drop("embedding")
    )
    top_rows = scored.orderBy(F.desc("similarity"), *key).limit(k)
    sorted_hits = F.sort_array(
        F.collect_list(F.struct(-F.col("similarity"), *key, F.struct("*").alias("hit")))
    )
    hits = (
        top_rows.agg(sorted_hits.alias("hits"))
        .select(F.posexplode("hits"))
        .selectExpr("pos + 1 AS rank", "col.hit.*")
    )
    return hits.withColumn("similarity", F.round("similarity", DISPLAY_DECIMALS))


def nearest(
    corpus: DataFrame,
    queries: DataFrame,
    key: Sequence[str],
    dimension: int,
    k: int = TOP_K,
    max_broadcast_queries: int = MAX_BROADCAST_QUERIES,
    clusters_per_list: int | None = None,
    centres: DataFrame | None = None,
    decimals: int = DISPLAY_DECIMALS,
    pairs: Accumulator | None = None,
) -> DataFrame:
    """Return the `k` most similar corpus rows for each query, with `query_id`, `rank` and `similarity`.

    `corpus` has an `embedding`, the `key` columns and any columns to pass through to the hits. `queries` has
    `query_id` and `embedding`. Rows with invalid vectors are ignored on both sides. The search is exact unless
    `corpus` has a `list_no` and `queries` a `lists` array, in which case each query probes only those lists.
    `clusters_per_list` further limits the `cluster` values probed in each list except the query's `home` list.
    Regardless of query count, clusters are selected from `centres` (`list_no`, `cluster`, `_centre`, `_radius`).
    A query with a `reach` probes all clusters within that angle instead. `pairs` counts vector comparisons.

    Up to `max_broadcast_queries` queries are broadcast, so the corpus is scanned once without a shuffle.
    An exact search runs that scan eagerly, a few megabytes of vectors at a time, and materializes the candidates.
    With more queries, both sides are shuffled into tiles of bounded size, which reads them twice. An exact search
    materializes both sides first, so that lazily computed embeddings are not recomputed.
    """
    if k < 1:
        raise ValueError("a search must ask for at least one hit")
    if bool(clusters_per_list) != (centres is not None):
        raise ValueError("clusters_per_list and centres must be given together")
    if is_exact := "lists" not in queries.columns:
        corpus, queries = corpus.withColumn("list_no", F.lit(0)), queries.withColumn(
            "lists", F.lit([0])
        )
    corpus = filter_valid_embeddings(corpus, dimension)
    queries = filter_valid_embeddings(queries, dimension)
    routing_columns = [
        name
        for name in ("home", "reach")
        if clusters_per_list and name in queries.columns
    ]
    queries = queries.select("query_id", "embedding", "lists", *routing_columns)

    payload_schema = corpus.drop(
        "embedding", "list_no", *(["cluster"] if clusters_per_list else [])
    ).schema
    scorer = Scorer(
        list(key), payload_schema.names, dimension, k, clusters_per_list, pairs
    )
    schema = StructType(
        [
            queries.schema["query_id"],
            *payload_schema,
            StructField("similarity", DoubleType()),
        ]
    )
    query_rows = (
        queries.take(max_broadcast_queries + 1) if max_broadcast_queries else None
    )
    if query_rows is not None and len(query_rows) <= max_broadcast_queries:
        candidates = _score_with_broadcast(
            corpus, to_arrow_table(query_rows, queries.schema), scorer, schema, centres
        )
        if is_exact:
            with small_batches(corpus.sparkSession):
                candidates = written(candidates)
    elif is_exact:
        candidates = score_in_tiles(written(corpus), written(queries), scorer, schema)
    else:
        candidates = score_in_tiles(corpus, queries, scorer, schema, centres)

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("similarity"), *key)
    )
    hits = candidates.withColumn("rank", rank).where(F.col("rank") <= k)
    return hits.select(
        "query_id",
        "rank",
        *payload_schema.names,
        F.round("similarity", decimals).alias("similarity"),
    )


def _score_with_broadcast(
    corpus: DataFrame,
    queries: pa.Table,
    scorer: Scorer,
    schema: StructType,
    centres: DataFrame | None,
) -> DataFrame:
    sc = corpus.sparkSession.sparkContext
    lists = pc.unique(pc.list_flatten(queries["lists"])).to_pylist()
    broadcast_queries = sc.broadcast(queries)
    broadcast_selections = (
        None
        if centres is None
        else sc.broadcast(
            _select_clusters(
                filter_to_probed_lists(centres, lists), broadcast_queries, scorer
            )
        )
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        selections = (
            None if broadcast_selections is None else broadcast_selections.value
        )
        running_top_k = np.full((len(broadcast_queries.value), scorer.k), -np.inf)
        for batch in batches:
            yield from scorer.best_matches(
                pa.Table.from_batches([batch]),
                broadcast_queries.value,
                selections,
                running_top_k,
            ).to_batches()

    return filter_to_probed_lists(corpus, lists).mapInArrow(score_batches, schema)


def _select_clusters(
    centres: DataFrame, queries: Broadcast, scorer: Scorer
) -> ClusterSelections:
    """Select the clusters that broadcast queries probe. Runs per list on executors to avoid collecting centroids."""

    def select_for_list(list_centres: pa.Table) -> pa.Table:
        selections = dict(scorer.choose_clusters(list_centres, queries.value))
        keys = pa.array(selections.keys(), pa.list_(pa.int64()))
        query_idx = pa.array(selections.values(), pa.list_(pa.int32()))
        return pa.table({"key": keys, "askers": query_idx})

    keys, query_idx = (
        centres.groupBy("list_no")
        .applyInArrow(select_for_list, _CLUSTER_SELECTIONS_SCHEMA)
        .toArrow()
        .columns
    )
    return {
        tuple(key.as_py()): indices.values.to_numpy()
        for key, indices in zip(keys, query_idx, strict=True)
    }
