"""Build a trie of shared conversation prefixes from hashes of fixed-length blocks of turns.

A prefix is identified by the XOR of the 128-bit hashes of its (turn, depth) pairs, so all prefix hashes of a
conversation come from one cumulative aggregate. Conversations are first grouped by block. A block without siblings is a
linear chain of nodes with the same members, so individual turns are only grouped where sibling blocks diverge.
The number of steps is independent of the trie's depth, and every grouping supports partial aggregation.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.llm.copies import with_group_row_numbers
from paymart.llm.words import WORD_PATTERN
from paymart.operators.frames import union_by_name
from paymart.operators.lookups import having_keys, exclude_keys
from paymart.operators.skew import get_hot_key_threshold, skew_join
from paymart.sources.workspace import (
    Materializer,
    scratch_tables,
    short_lived_shuffles,
    written,
)

BLOCK_TURNS = 4

# SQL aggregate function and binary operator used to accumulate each hash half and the word count.
_TOTALS = {"high": ("bit_xor", "^"), "low": ("bit_xor", "^"), "words": ("sum", "+")}

# Maps each measure column to the aggregate function that merges it across groups of conversations.
Measures = Mapping[str, Callable[[str], Column]]


class PrefixTrie(NamedTuple):
    """A trie's `nodes`, plus `ends`, which maps each conversation to its terminal `node`."""

    nodes: DataFrame
    ends: DataFrame

    def with_turns(self, turns: DataFrame) -> DataFrame:
        """Join each node to the `role` and `text` of its last turn. `turns` must be the trie's source table."""
        return self.nodes.join(
            numbered_turns(turns, "role", "text"), ["conv_id", "depth"], "left"
        )


def numbered_turns(turns: DataFrame, *columns: str | Column) -> DataFrame:
    """Return each turn's `conv_id`, 1-based `depth` and the given `columns`, derived from `role` and `text`.

    Turns are ordered by `turn` (nulls first), role and text. A null role or text becomes an empty string, and rows with
    a null `conv_id` are dropped. Only very long conversations and those with ties need a distributed sort on the text.
    """
    filled_cols = [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    ]
    rows = turns.select(F.col("conv_id").cast("bigint"), "turn", *filled_cols).where(
        "conv_id IS NOT NULL"
    )
    rows = rows.withColumn("wanted", F.struct(*columns))
    turn_counts = rows.groupBy("conv_id", "turn").count().groupBy("conv_id")
    needs_full_sort = (F.max("count") > 1) | (
        F.sum("count") > get_hot_key_threshold(turns.sparkSession)
    )
    full_sort_ids = (
        turn_counts.agg(needs_full_sort.alias("is_awkward"))
        .where("is_awkward")
        .select("conv_id")
    )
    row_number = (
        F.row_number()
        .over(Window.partitionBy("conv_id").orderBy("turn"))
        .cast("bigint")
    )
    if not (id_count := full_sort_ids.count()):
        return rows.select("conv_id", row_number.alias("depth"), "wanted.*")
    fully_sorted = with_group_row_numbers(
        having_keys(rows, full_sort_ids, id_count), "conv_id", ["turn", "role", "text"]
    )
    windowed = exclude_keys(rows, full_sort_ids, id_count).select(
        "conv_id", row_number.alias("depth"), "wanted.*"
    )
    return windowed.union(
        fully_sorted.select("conv_id", F.col("place") + 1, "wanted.*")
    )


def prefix_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None, block_turns: int = BLOCK_TURNS
) -> PrefixTrie:
    """Build a trie with one node per distinct prefix of (role, text) turns, rooted at the empty prefix.

    A node's *members* are the conversations that start with its prefix. Each node has its hash (`node`), its `parent`
    hash, `conv_id` (smallest member), `depth`, `parent_conv_id`, `n_convs` (member count), `n_children`, `n_leaves` in
    its subtree, and `saved_tokens`, the words saved by storing the subtree's turns once instead of once per member.

    Turns are ordered as in `numbered_turns`, so nulls, ties and duplicate rows sort deterministically. Texts are never
    truncated for hashing. `conv_ids` may list extra conversations without turns, which end at the root. Other columns
    are ignored, and input with no conversations yields no nodes. `block_turns` affects performance, not the result.
    """
    if block_turns < 1:
        raise ValueError("a block must hold at least one turn")
    with scratch_tables(turns.sparkSession) as materialize, short_lived_shuffles(
        turns.sparkSession
    ):
        paths = materialize(
            _with_prefix_totals(materialize(_blocks(turns, conv_ids, block_turns)))
        )
        blocks = _distinct_blocks(paths, materialize)
        nodes = materialize(
            _link_nodes(
                materialize(_build_nodes(blocks, {"conv_id": F.min, "n_convs": F.sum}))
            )
        )
        last_block = F.max(
            F.struct(
                "block_no",
                "block",
                (F.col("before.words") + F.col("words")).alias("words"),
            )
        )
        ends = written(
            paths.groupBy("conv_id").agg(
                last_block.block.alias("node"), last_block.words.alias("n_tokens")
            )
        )
        nodes_with_totals = nodes.join(
            _compute_subtree_totals(paths, blocks, nodes, ends), "node"
        )
        output_cols = [
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
        ]
        parent = F.when(F.col("depth") > 0, F.col("parent")).alias("parent")
        return PrefixTrie(
            written(nodes_with_totals.select(*output_cols, "node", parent)), ends
        )


def _totals(template: str) -> list[Column]:
    """Build one aggregate per running total from a SQL `template` with function and column placeholders."""
    return [
        F.expr(template.format(function, name)).alias(name)
        for name, (function, _) in _TOTALS.items()
    ]


def _add_totals_sql(left: str, right: str) -> str:
    fields = (
        f"'{name}', {left}.{name} {op} coalesce({right}.{name}, 0)"
        for name, (_, op) in _TOTALS.items()
    )
    return f"named_struct({', '.join(fields)})"


def _format_prefix_hash(totals: str) -> Column:
    return F.expr(
        f"lpad(hex({totals}.high), 16, '0') || lpad(hex({totals}.low), 16, '0')"
    )


def _blocks(
    turns: DataFrame, conv_ids: DataFrame | None, block_turns: int
) -> DataFrame:
    """Split each conversation into blocks of hashed `turns` with per-block totals. Block 0 represents the root."""
    content_hash = F.unhex(F.sha2(F.concat(F.sha2("role", 256), "text"), 256)).alias(
        "content"
    )
    hashed = numbered_turns(
        turns, content_hash, F.regexp_count("text", F.lit(WORD_PATTERN)).alias("words")
    )
    ids = union_by_name(
        df.select(F.col("conv_id").cast("bigint"))
        for df in (turns, conv_ids)
        if df is not None
    )
    hashed = union_by_name(
        [
            hashed,
            ids.dropna().distinct().selectExpr("conv_id", "0L AS depth", "0L AS words"),
        ]
    )
    hashed = hashed.withColumns(
        {half: F.xxhash64(F.lit(half), "depth", "content") for half in ("high", "low")}
    )
    blocks = hashed.groupBy(
        "conv_id", F.expr(f"(depth + {block_turns - 1}) DIV {block_turns} AS block_no")
    )
    return blocks.agg(
        F.sort_array(F.collect_list(F.struct("depth", *_TOTALS))).alias("turns"),
        *_totals("{}({})"),
    )


def _with_prefix_totals(blocks: DataFrame) -> DataFrame:
    """Add the running totals `before` each block, and the prefix hashes excluding (`stem`) and including it (`block`).

    Totals accumulate within segments of a conversation, then across segments, to bound the window partition size.
    """
    window_sql = "coalesce({}({}) OVER (PARTITION BY %s ORDER BY %s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    blocks = blocks.withColumn(
        "stretch", F.expr(f"block_no DIV {get_hot_key_threshold(blocks.sparkSession)}")
    )
    segment_totals = blocks.groupBy("conv_id", "stretch").agg(*_totals("{}({})"))
    preceding_totals = F.struct(*_totals(window_sql % ("conv_id", "stretch"))).alias(
        "carried"
    )
    segment_offsets = segment_totals.select(
        "conv_id", "stretch", preceding_totals
    ).where("stretch > 0")
    running = blocks.withColumn(
        "within", F.struct(*_totals(window_sql % ("conv_id, stretch", "block_no")))
    )
    running = running.join(segment_offsets, ["conv_id", "stretch"], "left")
    running = running.withColumns(
        {
            "before": F.expr(_add_totals_sql("within", "carried")),
            "own": F.struct(*_TOTALS),
        }
    )
    hashed = running.withColumns(
        {
            "stem": _format_prefix_hash("before"),
            "block": _format_prefix_hash(_add_totals_sql("before", "own")),
        }
    )
    return hashed.select(
        "conv_id", "block_no", "stem", "block", "before", "turns", "words"
    )


def _distinct_blocks(paths: DataFrame, materialize: Materializer) -> DataFrame:
    """Deduplicate blocks across conversations and flag those that share their `stem` with another block."""
    groups = paths.groupBy("stem", "block", "before", "turns")
    blocks = materialize(
        groups.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    )
    branch_points = (
        blocks.groupBy("stem")
        .agg((F.count("*") > 1).alias("diverges"))
        .where("diverges")
    )
    return materialize(
        skew_join(blocks, branch_points, ["stem"], "left", "block").fillna(
            False, "diverges"
        )
    )


def _build_nodes(blocks: DataFrame, measures: Measures) -> DataFrame:
    """Return one row per node with its members' aggregated `measures`. Only turns of diverging blocks are shuffled."""
    exploded = blocks.select(
        "diverges",
        "before",
        "turns",
        *measures,
        F.posexplode("turns").alias("place", "turn"),
    )
    parent_totals = F.expr(
        f"aggregate(slice(turns, 1, place), before, (sums, next) -> {_add_totals_sql('sums', 'next')})"
    )
    nodes = exploded.withColumn("above", parent_totals).select(
        _format_prefix_hash(_add_totals_sql("above", "turn")).alias("node"),
        _format_prefix_hash("above").alias("parent"),
        "turn.depth",
        "turn.words",
        F.col("above.words").alias("words_above"),
        "diverges",
        *measures,
    )
    diverging_groups = nodes.where("diverges").groupBy(*nodes.drop(*measures).columns)
    merged = diverging_groups.agg(
        *(agg_func(name).alias(name) for name, agg_func in measures.items())
    )
    return nodes.where("NOT diverges").union(merged).drop("diverges")


def _link_nodes(nodes: DataFrame) -> DataFrame:
    """Add `n_children` and `parent_conv_id`. Single-member parents share their child's `conv_id` and need no lookup."""
    shared_parents = nodes.where("n_convs > 1").selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )
    child_counts = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    linked = skew_join(nodes, shared_parents, ["parent"], "left", "node").join(
        child_counts, "node", "left"
    )
    parent_conv_id = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id"))
    return linked.fillna(0, "n_children").withColumn("parent_conv_id", parent_conv_id)


def _compute_subtree_totals(
    paths: DataFrame, blocks: DataFrame, nodes: DataFrame, ends: DataFrame
) -> DataFrame:
    """Compute each node's `n_leaves` and `saved_tokens` by summing over its members instead of its subtree.

    Each node is attributed to its smallest member, so a conversation owns at most one leaf and saves the words of every
    turn before the first node it owns. Within a node's subtree, every member except the smallest contributes its
    savings minus the words in the node's ancestors.
    """
    owned_totals = nodes.groupBy("conv_id").agg(
        F.sum("words").alias("own"), F.expr("count_if(n_children = 0) AS n_leaves")
    )
    conversations = ends.join(owned_totals, "conv_id", "left").fillna(0)
    conversations = conversations.selectExpr(
        "conv_id", "n_leaves", "n_tokens - own AS saved"
    )
    members = skew_join(
        paths.select("conv_id", "block"), conversations, ["conv_id"], "inner", "block"
    )
    measures = {
        "n_leaves": F.sum,
        "saved": F.sum,
        "saved_by_first": F.min,
        "n_convs": F.sum,
    }
    members = members.withColumns(
        {"saved_by_first": F.col("saved"), "n_convs": F.lit(1)}
    )
    totals = members.groupBy("block").agg(
        *(agg_func(name).alias(name) for name, agg_func in measures.items())
    )
    saved_tokens = (
        "saved - saved_by_first - (n_convs - 1) * words_above AS saved_tokens"
    )
    return _build_nodes(
        blocks.drop("n_convs").join(totals, "block"), measures
    ).selectExpr("node", "n_leaves", saved_tokens)
