"""Connect a large cluster of near-duplicates (a `mass`) without an all-pairs comparison.

Heavily edited copies rarely match each other, but nearly all are transitively connected through the least edited ones.
Each cluster therefore grows a connected component from its most central shingle set. Each step compares the remaining
sets with the most central component members, using three times as many as the previous step, and adds any that match.
Component members are never compared with each other. Sets left unconnected go through the index like any other set,
so this is only an optimization and does not affect the result.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.llm.shingle_sets import MEMBERS_PER_GROUP, group_count, pack_groups
from paymart.operators.skew import skew_join
from paymart.sources.workspace import Materializer

_GROWTH = 3


def flag_clique_members(clustered_sets: DataFrame) -> DataFrame:
    """Add a `joined` flag for sets known to match every other flagged set in their cluster."""
    return clustered_sets.withColumn("joined", F.col("margin") >= 0)


def flag_component_members(
    clustered_sets: DataFrame,
    find_matches: Callable[[DataFrame], DataFrame],
    shingles_per_group: int,
    materialize: Materializer,
) -> DataFrame:
    """Add a `joined` flag for sets known to be in the same connected component as their cluster's centre.

    `find_matches` takes pairs of `guest` and `host` groups and returns the `digest` of each set with a match in a pair.
    """
    centres = clustered_sets.groupBy("mass").agg(
        F.max(F.struct("margin", "digest")).alias("centre")
    )
    with_centres = skew_join(clustered_sets, centres, ["mass"], "inner", "digest")
    is_seed = F.expr("digest = centre.digest OR margin + centre.margin >= 0")
    sets = materialize(
        with_centres.withColumn("step", F.when(is_seed, 0)).drop("centre")
    )
    for step in count():
        growing_clusters = materialize(
            _find_growing_clusters(sets, step, shingles_per_group)
        )
        if growing_clusters.isEmpty():
            break
        active_sets = skew_join(sets, growing_clusters, ["mass"], "inner", "digest")
        matches = find_matches(
            _meetings(active_sets, _GROWTH**step, shingles_per_group, materialize)
        )
        matched_digests = materialize(
            matches.select("digest", F.lit(step + 1).alias("found")).distinct()
        )
        sets = materialize(
            sets.join(matched_digests, "digest", "left")
            .withColumn("step", F.coalesce("step", "found"))
            .drop("found")
        )
    return sets.withColumn("joined", F.isnotnull("step")).drop("step")


def _find_growing_clusters(
    sets: DataFrame, step: int, shingles_per_group: int
) -> DataFrame:
    """Return the clusters where `step` saved work and the unconnected sets still span multiple `parts`.

    A connected set no longer needs comparing with the whole cluster. A step therefore saves work if the fraction of
    candidates it connected exceeds the fraction of the cluster they were compared with. The latter grows with each
    step, which guarantees termination.
    """
    cluster_stats = sets.groupBy("mass").agg(
        group_count(shingles_per_group, F.isnull("step")).alias("parts"),
        F.least(
            _GROWTH ** (step - 1) / group_count(shingles_per_group),
            F.expr(f"count_if(step < {step}) / count(*)"),
        ),
        F.expr(
            f"try_divide(count_if(step = {step}), count_if(step IS NULL OR step = {step}))"
        ),
    )
    return (
        cluster_stats.toDF("mass", "parts", "met", "gained")
        .where("parts > 1 AND gained > met")
        .select("mass", "parts")
    )


def _meetings(
    sets: DataFrame,
    n_host_groups: int,
    shingles_per_group: int,
    materialize: Materializer,
) -> DataFrame:
    """Pair each bounded group of unconnected sets with `n_host_groups` groups of its cluster's most central sets."""

    def build_join_side(name: str, members: DataFrame) -> DataFrame:
        group_id = F.xxhash64("mass", "part", F.lit(name)).alias(name)
        payload = F.struct("leader", "members").alias(f"{name}_sets")
        return pack_groups(members, "mass", "part").select("mass", group_id, payload)

    unconnected = sets.where(F.isnull("step")).withColumn(
        "part", F.pmod(F.xxhash64("digest"), "parts")
    )
    connected = sets.where(F.isnotnull("step")).withColumn(
        "part", F.pmod(F.xxhash64("digest"), F.lit(n_host_groups))
    )
    rank = F.row_number().over(
        Window.partitionBy("mass", "part").orderBy(F.desc("margin"), "digest")
    )
    # A constant rank limit lets Spark prune each task's rows before the shuffle.
    central_sets = connected.withColumn("place", rank).where(
        F.col("place") <= MEMBERS_PER_GROUP
    )
    host_groups = materialize(
        build_join_side(
            "host",
            central_sets.where(
                (F.col("place") - 1) * F.col("size") < shingles_per_group
            ),
        ).drop("mass")
    )
    probes = build_join_side("guest", unconnected).withColumn(
        "part", F.expr(f"explode(sequence(0L, {n_host_groups - 1}))")
    )
    probes = probes.withColumn("host", F.xxhash64("mass", "part", F.lit("host"))).drop(
        "mass", "part"
    )
    return skew_join(probes, host_groups, ["host"], "inner", "guest")
