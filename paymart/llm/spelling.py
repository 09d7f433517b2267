"""Group the words of a corpus with their spelling variants using a sharded frequency-vector trie.

The trie's *trunk* consists of the few nodes with too many words for one shard. Each task traverses the trunk for its
words. When a search leaves the trunk, it is shuffled as a probe to the shard that owns the subtree and resumes there.
The trunk and the letter groups are estimated from a sample. They only affect partitioning, never the result.
"""

import math
import string
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.arrays import numbers
from paymart.llm.blocks import Shards, block_bytes
from paymart.llm.corpus import (
    repartition_if_small,
    select_text_columns,
    deterministic_uniform,
)
from paymart.llm.frequency_trie import (
    NUM_LETTER_GROUPS,
    BUDGET_UNSPENT,
    Edits,
    LeafIndex,
    SearchFrontier,
    EncodedWords,
    TerminalSearches,
    traverse_trie,
    assign_letter_groups,
    generate_index_edits,
    generate_probe_edits,
)
from paymart.llm.words import mix64, text_slices
from paymart.operators.skew import skew_join
from paymart.session import shuffle_partitions
from paymart.sources.workspace import (
    Materializer,
    scratch_tables,
    short_lived_shuffles,
    written,
)

LETTERS = "A-Za-zÀ-ÿ"

# Also caps the trunk's node count per depth (9 MB in total). Beyond this limit, shards grow in size instead of number.
MAX_SHARDS = 1 << 16

# Bytes of the block budget per letter: 16 for words indexed in a shard, 2 for words that probe it.
_INDEX_LETTER_BYTES = 16
_PROBE_LETTER_BYTES = 2

_SAMPLED_WORDS_PER_SHARD = 64
_GROUPED_LETTERS = 1_024

_PROBES_SCHEMA = "word string, n bigint, shard int, depth tinyint, deficit tinyint, surplus tinyint, in_split_leaf boolean"
_NEIGHBOURS_SCHEMA = "word string, n bigint, n_near bigint, best string, best_n bigint"


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LETTERS
) -> DataFrame:
    """Return `doc_id` and `word` for each maximal run of at least `min_length` `letters`, lowercasing only A to Z.

    Null or empty texts yield no rows, duplicate rows are not removed, and other columns are ignored.
    """
    matches = F.explode(
        F.regexp_extract_all("text", F.lit(f"[{letters}]{{{max(min_length, 1)},}}+"), 0)
    )
    lowercased = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return (
        repartition_if_small(select_text_columns(docs))
        .select("doc_id", matches.alias("run"))
        .select("doc_id", lowercased.alias("word"))
    )


def group_variants(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2, ratio: float = 10
) -> DataFrame:
    """Group spelling variants, returning `form`, `root`, `n`, `n_near` and `form_n` for each distinct `word`.

    Only words with at least `min_length` code points and `min_count` occurrences (`n`) are included. Two words are
    neighbours if their Levenshtein distance in code points is exactly 1. A word's `form` is its most frequent neighbour
    (ties broken by code-point order) if that is at least `ratio` times as frequent, and null otherwise. `root` is the
    end of the chain of forms. Null and empty words are dropped, there is no maximum word length, other columns are
    ignored, and empty input yields an empty result.
    """
    if ratio <= 1:
        raise ValueError(
            "a form must be more frequent than its variants, so the ratio must be above 1"
        )
    spark = occurrences.sparkSession
    eligible_words = occurrences.select("word").where(
        F.length("word") >= max(min_length, 1)
    )
    word_counts = (
        eligible_words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count)
    )
    with scratch_tables(spark) as materialize, short_lived_shuffles(spark):
        meets_ratio = F.col("best_n") >= F.col("n") * ratio
        best_match = F.min(
            F.when(meets_ratio, F.struct((-F.col("best_n")).alias("rarity"), "best"))
        )
        aggs = [
            F.sum("n_near").alias("n_near"),
            best_match.best.alias("form"),
            (-best_match.rarity).alias("form_n"),
        ]
        words = materialize(
            _find_neighbours(materialize(word_counts), materialize)
            .groupBy("word", "n")
            .agg(*aggs)
        )
        with_roots = words.join(
            _resolve_roots(words, materialize), "word", "left"
        ).withColumn("root", F.coalesce("root", "word"))
        return written(
            with_roots.select("word", "form", "root", "n", "n_near", "form_n")
        )


class _ShardLayout(NamedTuple):
    """The trie's partitioning: the letter-to-group mapping, the trunk nodes by depth and the shards below the trunk."""

    groups: np.ndarray
    trunk: list[np.ndarray]
    shards: Shards

    @classmethod
    def plan(cls, words: DataFrame) -> Self:
        """Plan the layout from a length-weighted sample. Nodes that exceed one shard's share of it form the trunk."""
        spark = words.sparkSession
        total_chars = words.agg(F.sum(F.length("word"))).first()[0] or 1
        shards = Shards.for_bytes(
            spark,
            total_chars,
            max(block_bytes(spark) / _INDEX_LETTER_BYTES, total_chars / MAX_SHARDS),
        )
        sample_probability = F.length("word") * (
            _SAMPLED_WORDS_PER_SHARD * shards.count / total_chars
        )
        sample = words.where(
            deterministic_uniform("word", seed=12) < sample_probability
        ).select("word")
        letters = sample.select(
            F.explode(F.regexp_extract_all("word", F.lit("(?s)."), 0)).alias("letter")
        )
        letter_counts = (
            letters.groupBy("letter").count().orderBy(F.desc("count"), "letter")
        )
        groups = assign_letter_groups(letter_counts.take(_GROUPED_LETTERS))

        def emit_path_nodes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for depth, node_ids in enumerate(
                    EncodedWords(batch["word"], groups).paths
                ):
                    yield pa.record_batch(
                        {
                            "depth": np.full(len(node_ids), depth),
                            "node": node_ids.astype(np.int64),
                        }
                    )

        node_counts = (
            sample.mapInArrow(emit_path_nodes, "depth bigint, node bigint")
            .groupBy("depth", "node")
            .count()
        )
        trunk_nodes = node_counts.where(
            F.col("count") > _SAMPLED_WORDS_PER_SHARD
        ).toArrow()
        depths = numbers(trunk_nodes["depth"])
        node_ids = numbers(trunk_nodes["node"]).astype(np.uint64)
        return cls(
            groups,
            [
                np.sort(node_ids[depths == depth])
                for depth in range(NUM_LETTER_GROUPS + 1)
            ],
            shards,
        )

    def route(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield probe rows for the searches of a batch of words, tagged with the shard where each search resumes."""
        words = EncodedWords(batch["word"], self.groups)
        for terminal in traverse_trie(
            self.trunk, words, 0, SearchFrontier.start(words)
        ):
            searches, shards = self._destinations(words, terminal)
            probes = batch.take(searches.word).append_column(
                "shard", pa.array(shards, pa.int32())
            )
            search_state = {
                "depth": np.full(len(probes), terminal.depth, np.int8),
                "deficit": searches.deficit,
                "surplus": searches.surplus,
                "in_split_leaf": np.full(len(probes), terminal.at_leaf),
            }
            if len(probes):
                yield pa.record_batch(
                    [*probes.columns, *search_state.values()],
                    [*probes.schema.names, *search_state],
                )

    def _destinations(
        self, words: EncodedWords, terminal: TerminalSearches
    ) -> tuple[SearchFrontier, np.ndarray]:
        """Assign searches to shards. A subtree maps to one shard; an oversized leaf is partitioned by edit key."""
        searches = terminal.searches
        if not terminal.at_leaf:
            return searches, self.shards.of(
                mix64(searches.node + np.uint64(terminal.depth))
            )
        probe_edits = generate_probe_edits(words, searches)
        exact_indices = np.flatnonzero(searches.deficit == BUDGET_UNSPENT)
        keys = np.concatenate(
            [
                probe_edits.key,
                generate_index_edits(words).key[searches.word[exact_indices]],
            ]
        )
        search_indices, shards = np.unique(
            [np.concatenate([probe_edits.owner, exact_indices]), self.shards.of(keys)],
            axis=1,
        )
        return searches.take(search_indices), shards

    def meet(self, shard: int, probes: pa.Table) -> pa.Table:
        """Finish one shard's searches and return each word's neighbour count and most frequent neighbour in it."""
        probes = probes.sort_by([("n", "descending"), ("word", "ascending")])
        n_neighbours = np.zeros(len(probes), np.int64)
        best_rows = np.full(len(probes), len(probes))
        for pair in self._pairs(shard, probes):
            for word_rows, neighbour_rows in (pair, pair[::-1]):
                np.add.at(n_neighbours, word_rows, 1)
                np.minimum.at(best_rows, word_rows, neighbour_rows)
        words = probes.select(["word", "n"])
        best_neighbours = words.take(pa.array(best_rows, mask=n_neighbours == 0))
        summary = pa.table(
            [*words.columns, n_neighbours, *best_neighbours.columns],
            ["word", "n", "n_near", "best", "best_n"],
        )
        return summary.filter(
            (n_neighbours > 0)
            | (numbers(probes["deficit"]) == BUDGET_UNSPENT)
            & numbers(probes["searches"])
        )

    def _pairs(
        self, shard: int, probes: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices of word pairs at edit distance 1. Words with an unspent edit budget are indexed here."""
        depths, deficits, surpluses = (
            numbers(probes[name]) for name in ("depth", "deficit", "surplus")
        )
        index_rows = np.flatnonzero(deficits == BUDGET_UNSPENT)
        probe_rows = np.flatnonzero(numbers(probes["searches"]))
        index_words = EncodedWords(probes["word"].take(index_rows), self.groups)
        index_edits = generate_index_edits(index_words)
        is_local = ~numbers(probes["in_split_leaf"])[index_rows[index_edits.owner]] | (
            self.shards.of(index_edits.key) == shard
        )
        leaf_index = LeafIndex(
            index_words, Edits._make(column[is_local] for column in index_edits)
        )
        trie = [np.unique(nodes) for nodes in index_words.paths]
        texts = probes["word"].take(probe_rows)
        for chunk in text_slices(texts):
            probe_words = EncodedWords(texts[chunk], self.groups)
            rows = probe_rows[chunk]
            for depth in np.unique(depths[rows]).tolist():
                at_depth = np.flatnonzero(depths[rows] == depth)
                searches = SearchFrontier.resume(
                    probe_words,
                    depth,
                    at_depth,
                    deficits[rows[at_depth]],
                    surpluses[rows[at_depth]],
                )
                for terminal in traverse_trie(trie, probe_words, depth, searches):
                    if terminal.at_leaf:
                        probe_matches, index_matches = leaf_index.verify(
                            probe_words, terminal.searches
                        )
                        yield rows[probe_matches], index_rows[index_matches]


def _find_neighbours(words: DataFrame, materialize: Materializer) -> DataFrame:
    """Return at least one row per word, each with a partial neighbour count (`n_near`) and its `best` neighbour.

    A shard that receives too many probes is replicated, and its probes are split across the replicas.
    """
    spark = words.sparkSession
    layout = _ShardLayout.plan(words)
    num_partitions = shuffle_partitions(spark)
    broadcast_layout = spark.sparkContext.broadcast((layout.groups, layout.trunk))
    shards = layout.shards
    chars_per_replica = math.ceil(block_bytes(spark) / _PROBE_LETTER_BYTES)

    def route_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["word"]):
                yield from _ShardLayout(*broadcast_layout.value, shards).route(
                    batch[chunk]
                )

    def search_shard(key, probes):
        return _ShardLayout(*broadcast_layout.value, shards).meet(
            key[0].as_py(), probes
        )

    probes = materialize(
        words.repartition(min(num_partitions, shards.count), "word").mapInArrow(
            route_probes, _PROBES_SCHEMA
        )
    )
    num_replicas = F.ceil(F.sum(F.length("word")) / chars_per_replica).alias("parts")
    shard_stats = probes.groupBy("shard").agg(
        num_replicas,
        F.bool_or(F.col("deficit") == BUDGET_UNSPENT).alias("is_inhabited"),
    )
    salt = F.pmod(F.xxhash64("word"), "parts")
    all_salts = F.when(
        F.col("deficit") == BUDGET_UNSPENT, F.sequence(F.lit(0), F.col("parts") - 1)
    )
    # Safe to broadcast: one row per shard.
    salted = probes.join(
        F.broadcast(shard_stats.where("is_inhabited").drop("is_inhabited")), "shard"
    )
    salted = salted.withColumn("part", F.explode(all_salts.otherwise(F.array(salt))))
    partition_id = F.expr(
        f"int((shard * {max(num_partitions // shards.count, 1)} + part) % {num_partitions})"
    )
    salted = salted.withColumns(
        {"searches": F.col("part") == salt, "task": partition_id}
    ).drop("parts")
    return (
        salted.repartitionById(num_partitions, "task")
        .groupBy("shard", "part", "task")
        .applyInArrow(search_shard, _NEIGHBOURS_SCHEMA)
    )


def _resolve_roots(words: DataFrame, materialize: Materializer) -> DataFrame:
    """Resolve the `root` of each `word` that has a form by pointer jumping.

    Each iteration doubles the distance covered. Word counts increase along every link, so there are no cycles.
    """
    links = words.where("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_links = links.selectExpr("word AS root", "root AS further")
        joined = materialize(skew_join(links, next_links, ["root"], "left", "word"))
        links = joined.selectExpr("word", "coalesce(further, root) AS root")
        if joined.where("further IS NOT NULL").isEmpty():
            return links
