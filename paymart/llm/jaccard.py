"""An exact Jaccard similarity self-join on word shingles that uses relations between sets to prune comparisons.

1. Shingles are ordered by corpus frequency. A set with too many unique shingles cannot match any other set.
2. Sets of equal size that differ only in unique shingles have the same matches and are deduplicated. Similar sets,
   which usually share a minimum hash, form groups of bounded size. A large cluster of near-duplicates is identified as
   a clique from each member's similarity to their common shingles. When only components are requested, it is enough
   to show that a cluster is connected, which `masses.py` does even for heavily edited copies.
3. The rarest shingles of each group are indexed. Probing the posting lists with a positional filter yields candidate
   pairs of groups.
4. For each pair, overlaps are computed for a group's leader and derived from those for its other members.

Document pairs are never materialised as rows: a pair of groups produces at most one row per member.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.llm.arrays import numbers, find_run_offsets
from paymart.llm.blocks import Blocks
from paymart.llm.components import connected_components, find_component_roots
from paymart.llm.corpus import select_text_columns
from paymart.llm.masses import flag_clique_members, flag_component_members
from paymart.llm.set_index import SetGroup, probe_posting_lists
from paymart.llm.shingle_sets import (
    deduplicate_sets,
    build_set_groups,
    build_ordered_sets,
    split_by_family_size,
)
from paymart.operators.skew import skew_join
from paymart.sources import workspace

_PAIRS_SCHEMA = "guest bigint, guest_parts bigint, host bigint, host_parts bigint"
_LINKS_SCHEMA = "digest binary, set_id bigint, links bigint, neighbour bigint"


def _build_index_entries(groups: DataFrame, percent: int) -> DataFrame:
    """Build one entry per prefix shingle and group, with the minimum size and maximum `reach` of members containing it."""
    prefixes = groups.select("group", "parts", "n_members", F.inline("prefixes"))
    entries = prefixes.select("*", F.posexplode("prefix").alias("position", "shingle"))
    max_match_size = F.expr(
        f"bigint(n_shared - position) * {100 + percent} DIV {percent} - size"
    )
    by_group = entries.groupBy("shingle", "group", "parts", "n_members")
    return by_group.agg(
        F.min("size").alias("size"), F.max(max_match_size).alias("reach")
    )


def _tile_posting_lists(entries: DataFrame, list_entries: int) -> DataFrame:
    """Keep posting lists with multiple groups. Split long ones into slices and emit one list per pair of slices."""
    list_lengths = entries.groupBy("shingle").count().where("count > 1")
    postings = skew_join(entries, list_lengths, ["shingle"], "inner", "group")
    num_slices = F.ceil(F.col("count") / list_entries)
    slice_id = F.pmod("group", num_slices)
    all_slice_ids = F.sequence(F.lit(0), num_slices - 1)
    tiles = F.array_union(
        F.transform(all_slice_ids, lambda i: slice_id * num_slices + i),
        F.transform(all_slice_ids, lambda i: i * num_slices + slice_id),
    )
    tile = F.col("tile")
    return postings.withColumn("tile", F.explode(tiles)).select(
        F.xxhash64("shingle", tile).alias("list"),
        *("size", "reach", "group", "parts", "n_members"),
        (F.floor(tile / num_slices) == slice_id).alias("indexed"),
        (tile % num_slices == slice_id).alias("probing"),
    )


def _generate_candidate_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield group pairs that may contain a match. The smaller group (`guest`) is shuffled to the larger (`host`)."""
    entries = pa.Table.from_batches(batches)
    groups = np.column_stack(
        [numbers(entries[name]) for name in ("parts", "n_members", "group")]
    )
    sorted_groups, ranks = np.unique(groups, axis=0, return_inverse=True)
    posting_columns = map(
        numbers, entries.select(["list", "size", "reach", "indexed", "probing"]).columns
    )
    for probes, matches in probe_posting_lists(*posting_columns):
        low = np.minimum(ranks[probes], ranks[matches])
        high = np.maximum(ranks[probes], ranks[matches])
        smaller, larger = sorted_groups[
            np.array(
                np.divmod(
                    np.unique((low * len(sorted_groups) + high)[low != high]),
                    len(sorted_groups),
                )
            )
        ]
        columns = {
            "guest": smaller[:, 2],
            "guest_parts": smaller[:, 0],
            "host": larger[:, 2],
            "host_parts": larger[:, 0],
        }
        yield pa.record_batch(columns)


def _meetings(groups: DataFrame, pairs: DataFrame) -> DataFrame:
    """Expand candidate pairs into pairs of parts, join both sides' sets, and add self-pairs for single-part groups."""

    def side_columns(side: str) -> list[Column]:
        return [
            F.xxhash64("group", "part").alias(side),
            F.struct("leader", "members").alias(f"{side}_sets"),
        ]

    for side in ("guest", "host"):
        exploded = pairs.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.col(f"{side}_parts") - 1))
        )
        pairs = exploded.withColumn(side, F.xxhash64(side, "part")).drop(
            "part", f"{side}_parts"
        )
    pairs_with_sets = skew_join(
        pairs, groups.select(side_columns("guest")), ["guest"], "inner", "host"
    )
    pairs_with_sets = skew_join(
        pairs_with_sets,
        groups.select(side_columns("host")),
        ["host"],
        "inner",
        "guest",
        probe=pairs,
    )
    return pairs_with_sets.unionByName(
        groups.where("parts = 1 AND n_members > 1").select(
            *side_columns("guest"), *side_columns("host")
        )
    )


def _compute_clique_links(groups: DataFrame) -> DataFrame:
    """Compute the links within each multi-part group by treating it as a clique.

    The result matches `_links` for true cliques. For other groups, only the connected components match.
    """
    members = groups.where("parts > 1").select("group", F.inline("members"))
    totals = members.groupBy("group").agg(
        F.sum("copies").alias("documents"), F.min("set_id").alias("neighbour")
    )
    members_with_totals = skew_join(members, totals, ["group"], "inner", "digest")
    return members_with_totals.selectExpr(
        "digest", "set_id", "documents - copies AS links", "neighbour"
    )


def _links(meetings: DataFrame, percent: int) -> DataFrame:
    """Verify candidate pairs, returning each matched set's linked document count and smallest reachable id per pair."""

    def verify_pair(
        probe_group: SetGroup, build_group: SetGroup
    ) -> Iterator[pa.RecordBatch]:
        overlaps = build_group.overlaps(probe_group)
        is_match = 100 * overlaps >= percent * (
            probe_group.sizes[:, None] + build_group.sizes - overlaps
        )
        sides = [
            (probe_group, is_match, build_group),
            (build_group, is_match.T, probe_group),
        ]
        if probe_group is build_group:
            np.fill_diagonal(is_match, False)
            del sides[1]
        rows, columns = np.nonzero(is_match)
        nodes, roots = find_component_roots(
            probe_group.ids[rows], build_group.ids[columns]
        )
        for group, adjacency, other_group in sides:
            matched_idx = np.flatnonzero(adjacency.any(axis=1))
            values = [
                group.digests.take(matched_idx),
                group.ids[matched_idx],
                adjacency[matched_idx] @ other_group.copies,
            ]
            neighbours = roots[np.searchsorted(nodes, group.ids[matched_idx])]
            yield pa.record_batch(
                [*values, neighbours], ["digest", "set_id", "links", "neighbour"]
            )

    def to_set_group(sets: pa.StructScalar) -> SetGroup:
        return SetGroup(sets["leader"].values, sets["members"].values)

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            probe_ids = numbers(batch["guest"])
            build_ids = numbers(batch["host"])
            results = []
            sort_order = np.argsort(build_ids)
            for rows in np.split(
                sort_order, find_run_offsets(build_ids[sort_order])[1:-1]
            ):
                build_group = to_set_group(batch["host_sets"][rows[0]])
                for row in rows:
                    probe_group = (
                        build_group
                        if probe_ids[row] == build_ids[row]
                        else to_set_group(batch["guest_sets"][row])
                    )
                    results.extend(verify_pair(probe_group, build_group))
            yield pa.concat_batches(results)

    return meetings.mapInArrow(verify_batches, _LINKS_SCHEMA)


def _get_linked_sets(sets: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Return the sets whose documents link to each other or to other sets, with the link count per document."""
    totals = sets.join(
        links.groupBy("digest").agg(F.sum("links").alias("links")), "digest", "left"
    )
    num_shared = F.col("n_shared").cast("bigint")
    internal_links = F.when(
        100 * num_shared >= percent * (2 * F.col("size") - num_shared),
        F.col("copies") - 1,
    )
    num_links = F.zeroifnull("links") + F.zeroifnull(internal_links)
    return totals.select("digest", "set_id", num_links.alias("n_links")).where(
        "n_links > 0"
    )


def cluster_by_jaccard(
    docs: DataFrame,
    shingle_width: int = 5,
    percent: int = 80,
    group_shingles: int = 1 << 15,
    list_entries: int = 1 << 12,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents, returning `doc_id`, `n_shingles`, `component_id` (the component's smallest id) and `n_links`.

    Each document is represented by its distinct shingles of `shingle_width` words, with ASCII letters lowercased; a
    shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at least `percent` / 100.
    Shingles are compared by 64-bit hash. `group_shingles` and `list_entries` limit the size of each unit of work and
    do not affect the result.

    With `count_links=False`, the components are the same and `n_links` is omitted. Sets already known to share a
    component are not compared, which avoids all-pairs comparison in large clusters of heavily edited copies.

    Null or blank texts have no shingles and no links; long texts are not truncated. Rows with a null id have no links
    and a null component. There is one output row per input row: duplicate rows link to each other, and rows with the
    same id share a component. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < percent <= 100 or shingle_width < 1:
        raise ValueError("percent must be between 1 and 100, and width at least 1")
    spark = docs.sparkSession
    blocks = Blocks(select_text_columns(docs))
    with (
        workspace.scratch_tables(spark) as materialize,
        workspace.short_lived_shuffles(spark),
        workspace.small_batches(spark),
    ):
        sets = materialize(build_ordered_sets(blocks, shingle_width, percent))
        small_families, large_families = split_by_family_size(
            sets, percent, group_shingles, materialize
        )
        if count_links:
            large_families = flag_clique_members(large_families)
        else:
            large_families = flag_component_members(
                large_families,
                lambda meetings: _links(meetings, percent),
                group_shingles,
                materialize,
            )
        groups = materialize(
            build_set_groups(small_families, large_families, percent, group_shingles)
        )

        posting_lists = _tile_posting_lists(
            materialize(_build_index_entries(groups, percent)), list_entries
        )
        shards = posting_lists.groupBy(F.pmod("list", F.lit(blocks.shards.count)))
        pairs = materialize(
            shards.applyInArrow(_generate_candidate_pairs, _PAIRS_SCHEMA).distinct()
        )
        links = materialize(
            _links(_meetings(groups, pairs), percent).unionByName(
                _compute_clique_links(groups)
            )
        )

        linked_sets = materialize(
            _get_linked_sets(deduplicate_sets(sets), links, percent)
        )
        members = sets.select(
            "doc_id",
            "size",
            F.when(F.isnotnull("doc_id"), F.col("digest")).alias("digest"),
        )
        members = materialize(
            skew_join(members, linked_sets, ["digest"], "left", "doc_id")
        )
        edges = links.select("set_id", "neighbour").union(
            members.select("doc_id", "set_id")
        )
        roots = connected_components(edges, materialize).withColumnRenamed(
            "node", "doc_id"
        )
        clusters = members.join(roots, "doc_id", "left").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("root", "doc_id").alias("component_id"),
            F.zeroifnull("n_links").alias("n_links"),
        )
        return workspace.written(clusters if count_links else clusters.drop("n_links"))


def deduplicate_by_cluster(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep the document with the smallest id in each cluster, breaking ties by text.

    Rows with a null id belong to no cluster and are all kept.
    """
    duplicate_ids = clusters.where("doc_id != component_id").select("doc_id")
    docs_with_id = docs.where(F.isnotnull("doc_id")).select(
        "doc_id", F.struct("*").alias("doc")
    )
    canonical_docs = docs_with_id.join(duplicate_ids, "doc_id", "left_anti")
    window = Window.partitionBy("doc_id").orderBy(
        F.col("doc.text").asc_nulls_last(), F.xxhash64("doc")
    )
    row_number = F.row_number().over(window)
    return (
        canonical_docs.withColumn("place", row_number)
        .where("place = 1")
        .select("doc.*")
        .union(docs.where(F.isnull("doc_id")))
    )
