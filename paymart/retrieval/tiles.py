"""Tiled search that shuffles both sides, for query batches that are too large to broadcast.

Adjacent inverted lists are packed into *cells*, so that a query is shuffled once per cell rather than once per list.
A cell with too many corpus rows is split into *parts*, and one with too many queries into *blocks*. A *tile* pairs
one part with one block, and its size is bounded regardless of list sizes.
"""

import math
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paymart.operators.frames import merge_on_keys, union_by_name
from paymart.retrieval.scoring import Scorer, filter_to_probed_lists
from paymart.session import shuffle_partitions, create_local_dataframe

# Number of vector elements on each side of a tile: 16 MB of floats.
TILE_NUMBERS = 2**22

_TILE_KEY = ("_cell", "_part", "_block")
_LAYOUT_SCHEMA = "_cell int, _first_list int, _last_list int, _parts int, _blocks int, _first_tile bigint"


class _Cell(NamedTuple):
    lists: list[int]
    parts: int
    blocks: int


def score_in_tiles(
    corpus: DataFrame,
    queries: DataFrame,
    scorer: Scorer,
    schema: StructType,
    centres: DataFrame | None = None,
) -> DataFrame:
    """Return each query's top hits per tile. Each tile receives all `centres` of its lists for cluster selection."""
    spark = corpus.sparkSession
    cells = _plan_cells(corpus, queries, scorer)
    tile_offsets = list(
        accumulate((cell.parts * cell.blocks for cell in cells), initial=0)
    )
    layout_rows = [
        (n, c.lists[0], c.lists[-1], c.parts, c.blocks, tile_offsets[n])
        for n, c in enumerate(cells)
    ]
    # Safe to broadcast: there are no more cells than lists, and an index caps the number of lists.
    layout = F.broadcast(create_local_dataframe(spark, layout_rows, _LAYOUT_SCHEMA))
    cell_by_list = {
        list_no: cell_id for cell_id, cell in enumerate(cells) for list_no in cell.lists
    }
    cell_id_literals = (
        str(cell_by_list.get(list_no, -1))
        for list_no in range(max(cell_by_list, default=0) + 1)
    )
    cell_ids = F.expr(f"array({', '.join(cell_id_literals)})")

    salt_columns = ["cluster"] if scorer.clusters_per_list else scorer.key
    corpus_tiles = (
        _limit_duplicate_vectors(filter_to_probed_lists(corpus, cell_by_list), scorer)
        .withColumn("_cell", F.get(cell_ids, "list_no"))
        .join(layout, "_cell")
        .withColumns(
            {
                "_part": _hash_salt("_parts", salt_columns),
                "_block": _explode_salts("_blocks"),
            }
        )
    )
    columns = corpus.columns
    if centres is not None:
        centre_tiles = (
            filter_to_probed_lists(centres, cell_by_list)
            .withColumn("_cell", F.get(cell_ids, "list_no"))
            .join(layout, "_cell")
            .withColumn("_part", _explode_salts("_parts"))
            .withColumn("_block", _explode_salts("_blocks"))
        )
        corpus_tiles = union_by_name([corpus_tiles, centre_tiles])
        columns = [*columns, "_centre", "_radius"]
    query_tiles = (
        queries.withColumn(
            "_cell",
            F.explode(
                F.array_distinct(F.transform("lists", lambda n: F.get(cell_ids, n)))
            ),
        )
        .join(layout, "_cell")
        .withColumn(
            "lists",
            F.expr(
                "filter(lists, list_no -> list_no BETWEEN _first_list AND _last_list)"
            ),
        )
        .withColumns(
            {
                "_part": _explode_salts("_parts"),
                "_block": _hash_salt("_blocks", ["query_id"]),
            }
        )
    )

    def score_tile(rows: pa.Table, tile_queries: pa.Table) -> pa.Table:
        if not scorer.clusters_per_list:
            return scorer.best_matches(rows, tile_queries)
        selections = scorer.choose_clusters(
            rows.filter(rows["_centre"].is_valid()), tile_queries
        )
        return scorer.best_matches(
            rows.filter(rows["_centre"].is_null()), tile_queries, selections
        )

    # Tiles are small but compute-heavy, so set the task count explicitly instead of deriving it from data size.
    num_tasks = max(1, min(tile_offsets[-1], 4 * shuffle_partitions(spark)))
    tiles = _group_by_tile(corpus_tiles, columns, num_tasks).cogroup(
        _group_by_tile(query_tiles, queries.columns, num_tasks)
    )
    return tiles.applyInArrow(score_tile, schema)


def _plan_cells(corpus: DataFrame, queries: DataFrame, scorer: Scorer) -> list[_Cell]:
    """Pack lists into cells based on each list's row count (excluding excess duplicates) and query count."""
    capped_size = F.least(
        F.count("*"), F.approx_count_distinct(F.xxhash64("embedding")) * scorer.k
    )
    sizes = corpus.groupBy("list_no").agg(capped_size.alias("size"))
    probes = queries.select(F.posexplode("lists").alias("position", "list_no"))
    probe_counts = probes.groupBy("list_no").agg(
        F.count("*").alias("askers"), F.expr("count_if(position = 0) AS queries")
    )
    list_stats = sorted(
        merge_on_keys([sizes, probe_counts], ["list_no"]).where("askers > 0").collect()
    )
    query_count = sum(stats.queries for stats in list_stats)
    list_stats = [stats for stats in list_stats if stats.size]

    max_tile_rows = max(1, TILE_NUMBERS // scorer.dimension)
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    target_cell_rows = min(
        max_tile_rows, sum(stats.size for stats in list_stats) // parallelism + 1
    )
    groups, group_size = [], math.inf
    for stats in list_stats:
        if group_size + stats.size > target_cell_rows:
            groups.append([])
            group_size = 0
        groups[-1].append(stats)
        group_size += stats.size
    return [
        _Cell(
            [stats.list_no for stats in group],
            math.ceil(sum(stats.size for stats in group) / target_cell_rows),
            math.ceil(
                min(query_count, sum(stats.askers for stats in group)) / max_tile_rows
            ),
        )
        for group in groups
    ]


def _limit_duplicate_vectors(corpus: DataFrame, scorer: Scorer) -> DataFrame:
    """Keep the first `k` copies of each vector. The rest can never be hits, and scoring them can be quadratic.

    Spark applies the limit in each task before the shuffle, so the window never holds all the duplicates either.
    """
    # Duplicates can span several clusters of a large list, and a query may probe only one of them.
    probe_key = ["list_no", "cluster"] if scorer.clusters_per_list else ["list_no"]
    window = Window.partitionBy(
        F.xxhash64("embedding"), "embedding", *probe_key
    ).orderBy(*scorer.key)
    return corpus.withColumn("_copy_no", F.row_number().over(window)).where(
        F.col("_copy_no") <= scorer.k
    )


def _hash_salt(count: str, key: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*key), F.col(count)).cast("int")


def _explode_salts(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _group_by_tile(
    df: DataFrame, columns: Sequence[str], num_tasks: int
) -> GroupedData:
    task_id = F.expr(
        f"int((_first_tile + _part * _blocks + _block) % {num_tasks}) AS _task"
    )
    # Aliases disambiguate the two sides when a table is searched against itself.
    aliased = df.select(
        task_id, *[F.col(name).alias(name) for name in (*_TILE_KEY, *columns)]
    )
    return aliased.repartitionById(num_tasks, "_task").groupBy("_task", *_TILE_KEY)
