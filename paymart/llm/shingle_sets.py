"""Build the inputs of the Jaccard join: per-document shingle sets and groups of similar sets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    list_sums,
    numbers,
    offsets_to_parent_indices,
    ranges,
    find_run_offsets,
)
from paymart.llm.blocks import Block, Blocks
from paymart.llm.words import GOLDEN_GAMMA, Words, mix64, text_slices
from paymart.operators.skew import skew_join
from paymart.sources.workspace import Materializer

_SETS_SCHEMA = "doc_id bigint, size bigint, n_shared int, digest binary, family bigint, shared array<bigint>"

# Approximate maximum number of members per group, no matter how small the sets are.
MEMBERS_PER_GROUP = 256

_MEMBER_COLUMNS = ["n_shared", "digest", "set_id", "size", "copies", "shared"]


def compute_shingle_sets(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    sets, sizes = [], []
    for rows in text_slices(texts):
        words = Words(pc.ascii_lower(texts[rows]))
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        offsets = lengths_to_offsets(counts)
        lengths = np.repeat(np.minimum(words.counts, width), counts)
        hashes = words.window_hashes(ranges(words.bounds[:-1], counts), lengths)
        doc_indices = offsets_to_parent_indices(offsets)
        for doc_hashes in np.split(hashes, offsets[1:-1]):
            doc_hashes.sort()
        distinct_indices = find_run_offsets(doc_indices, hashes)[:-1]
        sets.append(hashes[distinct_indices])
        sizes.append(np.diff(np.searchsorted(distinct_indices, offsets)))
    return np.concatenate(sets), lengths_to_offsets(np.concatenate(sizes))


def _compute_family_hashes(
    hashes: np.ndarray, counts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return each set's minimum hash among shingles of near-median frequency, which excludes edits and boilerplate.

    The shingles of each set must be sorted by count.
    """
    starts = lengths_to_offsets(sizes)[:-1]
    medians = np.repeat(counts[starts + sizes // 2], sizes)
    is_near_median = (2 * counts >= medians) & (counts <= 2 * medians)
    return np.minimum.reduceat(np.where(is_near_median, hashes, ~np.uint64(0)), starts)


def build_ordered_sets(blocks: Blocks, width: int, threshold_percent: int) -> DataFrame:
    """Build each document's set, with its family and shared shingles (rarest first) if it shares enough to match.

    The digest of such a set ignores the values of unique shingles, so templated pages that differ only in their ids
    get the same digest.
    """

    def build_set_table(
        block: Block, hashes: np.ndarray, offsets: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        sizes = np.diff(offsets)
        doc_indices = offsets_to_parent_indices(offsets)
        shared_sizes = list_sums(counts > 1, offsets)
        is_candidate = (
            (100 * shared_sizes >= threshold_percent * sizes)
            & (sizes > 0)
            & numbers(block.docs["doc_id"].is_valid())
        )
        shared = np.flatnonzero((counts > 1) & is_candidate[doc_indices])
        shared_offsets = lengths_to_offsets(shared_sizes * is_candidate)
        shared = shared[np.lexsort((counts[shared], doc_indices[shared]))]
        family = np.log2(sizes + 1).astype(np.uint64)
        family[is_candidate] += _compute_family_hashes(
            hashes[shared], counts[shared], shared_sizes[is_candidate]
        )
        digest_inputs = np.where(
            (counts > 1) | ~is_candidate[doc_indices], hashes, GOLDEN_GAMMA
        )
        digests = np.column_stack(
            [
                list_sums(values, offsets, np.uint64)
                for values in (digest_inputs, mix64(digest_inputs))
            ]
        )
        return pa.table(
            {
                "doc_id": block.docs["doc_id"],
                "size": sizes,
                "n_shared": shared_sizes,
                "digest": [digest.tobytes() for digest in digests],
                "family": pa.array(family.view(np.int64), mask=~is_candidate),
                "shared": to_list_array(hashes[shared].view(np.int64), shared_offsets),
            }
        )

    return blocks.with_counts(
        lambda docs: compute_shingle_sets(docs["text"], width),
        build_set_table,
        _SETS_SCHEMA,
    )


def deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Deduplicate candidate sets by digest, keeping the minimum document id and the document count."""
    set_attributes = [
        F.any_value(name).alias(name)
        for name in ("size", "n_shared", "family", "shared")
    ]
    by_digest = sets.where(F.isnotnull("family")).groupBy("digest")
    return by_digest.agg(
        F.min("doc_id").alias("set_id"), F.count("*").alias("copies"), *set_attributes
    )


def group_count(shingles_per_group: int, condition: Column | bool = True) -> Column:
    """Return an aggregate for the number of size-bounded groups needed to hold the sets matching `condition`."""
    weight = F.greatest("size", F.lit(shingles_per_group / MEMBERS_PER_GROUP))
    return F.ceil(F.sum(F.when(F.lit(condition), weight)) / shingles_per_group)


def _find_large_families(
    sets: DataFrame, shingles_per_group: int, materialize: Materializer
) -> DataFrame:
    """Find families that span multiple groups, with their document count and `core` (shingles in most members)."""
    size_aggs = group_count(shingles_per_group).alias("parts"), F.sum("copies").alias(
        "documents"
    )
    large_families = materialize(
        deduplicate_sets(sets)
        .groupBy("family")
        .agg(*size_aggs)
        .where("parts > 1")
        .drop("parts")
    )
    members = skew_join(
        sets.where(F.isnotnull("family")), large_families, ["family"], "inner", "doc_id"
    )
    shingles = members.select(
        *large_families.columns, F.explode("shared").alias("shingle")
    )
    majority_shingle = F.when(2 * F.col("count") > F.col("documents"), F.col("shingle"))
    by_family = (
        shingles.groupBy(shingles.columns).count().groupBy(large_families.columns)
    )
    return materialize(by_family.agg(F.collect_list(majority_shingle).alias("core")))


def _merge_similar_families(families: DataFrame) -> DataFrame:
    """Map each large family to its `head`, the largest family sharing most of its core, and to that family's `core`.

    This regroups near-duplicates that were split off because an edit changed the shingle used as the family key.
    """
    core_shingles = families.select(
        "family", "documents", F.explode_outer("core").alias("shingle")
    )
    shingle_heads = core_shingles.groupBy("shingle").agg(
        F.max(F.struct("documents", "family")).family.alias("head")
    )
    votes = skew_join(
        core_shingles, shingle_heads, ["shingle"], "left", "family"
    ).groupBy("family")
    heads = votes.agg(
        F.coalesce(F.mode("head", deterministic=True), "family").alias("head")
    )
    return heads.join(families.selectExpr("family AS head", "core"), "head")


def split_by_family_size(
    sets: DataFrame,
    threshold_percent: int,
    shingles_per_group: int,
    materialize: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Split distinct sets into those whose family fits in one group and the rest, which get `mass` and `margin`.

    `mass` identifies a cluster of merged families. `margin` increases with a set's overlap with the cluster's core and
    decreases with its size. Two sets in a cluster whose margins sum to 0 or more always match on core overlap alone.
    """
    large_families = materialize(
        _merge_similar_families(
            _find_large_families(sets, shingles_per_group, materialize)
        )
    )
    small_family_sets, large_family_sets = (
        deduplicate_sets(
            skew_join(
                sets.where(F.isnotnull("family")),
                large_families.select("family"),
                ["family"],
                how,
                "doc_id",
            )
        )
        for how in ("left_anti", "left_semi")
    )
    overlap_bound = 2 * F.size(F.array_intersect("shared", "core")).cast(
        "bigint"
    ) - F.size("core")
    margin = (100 + threshold_percent) * overlap_bound - 2 * threshold_percent * F.col(
        "size"
    )
    clustered_sets = skew_join(
        large_family_sets, large_families, ["family"], "inner", "digest"
    )
    return small_family_sets, materialize(
        clustered_sets.select(
            *_MEMBER_COLUMNS, F.col("head").alias("mass"), margin.alias("margin")
        )
    )


def build_set_groups(
    small_family_sets: DataFrame,
    clustered_sets: DataFrame,
    threshold_percent: int,
    shingles_per_group: int,
) -> DataFrame:
    """Pack small families and clusters (`mass`) into size-bounded groups, with their members' prefix entries.

    A cluster's `joined` sets form one `group` of several `parts` that never need to be compared with each other.
    Every other group has a single part.
    """
    bucket_counts = clustered_sets.groupBy("mass", "joined").agg(
        group_count(shingles_per_group).alias("slots")
    )
    with_bucket_counts = skew_join(
        clustered_sets, bucket_counts, ["mass", "joined"], "inner", "digest"
    )
    assigned = with_bucket_counts.withColumn(
        "slot", F.pmod(F.xxhash64("digest"), "slots")
    ).selectExpr(
        *_MEMBER_COLUMNS,
        "xxhash64(mass, IF(joined, -1, slot)) AS group",
        "IF(joined, slot, 0) AS part",
        "IF(joined, slots, 1) AS parts",
    )
    assigned = assigned.union(
        small_family_sets.selectExpr(
            *_MEMBER_COLUMNS, "xxhash64(family, 0L)", "0L", "1L"
        )
    )

    def extract_prefix(member: Column) -> Column:
        length = (
            member.n_shared
            - F.ceil(member["size"] * threshold_percent / 100).cast("int")
            + 1
        )
        return member.withField("prefix", F.slice(member.shared, 1, length)).dropFields(
            "shared", "digest"
        )

    return pack_groups(assigned, "group", "part", "parts").select(
        *("group", "part", "parts", "leader", "members"),
        F.expr(f"bigint(IF(parts > 1, {MEMBERS_PER_GROUP}, size(sets))) AS n_members"),
        F.transform("sets", extract_prefix).alias("prefixes"),
    )


def pack_groups(sets: DataFrame, *keys: str) -> DataFrame:
    """Collect `sets` by `keys`, adding the `leader` set's shingles and the `members` delta-encoded against it."""
    groups = sets.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(*_MEMBER_COLUMNS)), asc=False).alias(
            "sets"
        )
    )

    def delta_encode(member: Column) -> Column:
        delta = member.withField("added", F.array_except(member.shared, "leader"))
        return delta.withField(
            "removed", F.array_except("leader", member.shared)
        ).dropFields("shared", "n_shared")

    return groups.withColumn("leader", F.col("sets")[0].shared).withColumn(
        "members", F.transform("sets", delta_encode)
    )
