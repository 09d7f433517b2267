"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, "The Power of Amnesia", 1996).

Contexts and their next-symbol counts grow with the corpus, so they are stored in a sharded table that is pruned per
shard and joined to the texts. Only the *trunk*, the few contexts too frequent for a single shard, is replicated to
every task. The boundary between the trunk and the sharded *branches* affects partitioning but never the scores. The
trunk's structure is therefore built from a sample, while all counts, including the trunk's, use the full corpus.
Trunk size is capped. Beyond about 700 GB of text the branches grow instead, each to at most about a millionth of it.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.arrays import to_list_array, from_list_array, list_sums, numbers
from paymart.llm.blocks import PAYLOAD_SCHEMA, Block, NumberedBlocks, Shards, unpack
from paymart.llm.branches import (
    Histories,
    PairIndex,
    compute_branch_probabilities,
    distinct_pairs,
    grow_branches,
    prune_branches,
    count_rare_pairs,
    deserialize_shard,
    select_retained_contexts,
    serialize_levels,
    to_storage_table,
)
from paymart.llm.context_tree import ROOT, ContextTree
from paymart.llm.corpus import select_text_columns
from paymart.llm.planes import pack_planes
from paymart.llm.symbols import (
    NOTHING,
    Corpus,
    Symbols,
    write_symbol_blocks,
    wave_count,
)
from paymart.llm.words import mix64
from paymart.operators.frames import union_by_name
from paymart.sources.workspace import (
    Materializer,
    scratch_tables,
    short_lived_shuffles,
    written,
)

# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1

# Leave-one-out estimation needs at least two occurrences of a context.
MIN_COUNT = 2

_SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"

# Estimated size of one occurrence. A context belongs in the trunk if its occurrences would fill a block.
_OCCURRENCE_BYTES = 32

# The sample used to build the trunk is sized to contain this many occurrences of such a context.
SAMPLED_OCCURRENCES = 1 << 14

# Maximum number of trunk contexts, excluding the root. Takes 70 MB in a task closure.
MAX_TRUNK_CONTEXTS = 1 << 21

# Histories are several times larger than their source text, so large corpora are shuffled in multiple passes.
_PRUNING_PASSES = 3
_SCORING_PASSES = 4


def _build_shard_payload(
    shard: int, rows: pa.Table, **extra_columns: list | pa.Array
) -> pa.Table:
    shard_id = pa.array([shard], pa.int32())
    return pa.table(
        {"target": shard_id, "sender": shard_id, "parcel": [pack_planes(rows)]}
        | extra_columns
    )


def _iter_shard_trunk_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield each shard's ID with the contexts, symbols and counts of its trunk pairs."""
    for batch in batches:
        for row, shard in enumerate(batch["target"].to_pylist()):
            yield shard, deserialize_shard(unpack(batch[row : row + 1]))[0]


def _compute_shard_keys(
    contexts: np.ndarray, symbols: np.ndarray, tree: ContextTree
) -> np.ndarray:
    """Co-locate a symbol's counts for a context and its suffixes, salting frequent symbols by the last context word."""
    last_words = tree.keys[tree.suffixes[min(1, tree.depth)][contexts]]
    return mix64(symbols + last_words * (tree.frequent_counts(symbols) > 0))


def _get_suffix_counts(
    contexts: np.ndarray,
    symbols: np.ndarray,
    trunk_counts: list[np.ndarray],
    tree: ContextTree,
) -> list[np.ndarray]:
    """Return, for each depth, how often each symbol followed its context's suffix of that depth."""
    index = PairIndex(*trunk_counts[:2])
    values = np.append(trunk_counts[2], 0)
    depths = tree.depths[contexts]
    counts = [np.zeros(len(symbols), np.int64) for _ in tree.suffixes]
    for depth, suffixes in enumerate(tree.suffixes):
        rows = np.flatnonzero(depths >= depth)
        counts[depth][rows] = values[
            index.find(suffixes[contexts[rows]], symbols[rows])
        ]
    counts[0] += tree.frequent_counts(symbols)
    return counts


class _ModelLookupRequest:
    """Model lookups for one block: its (context, symbol) pairs in the trunk, followed by its histories.

    The request table is built lazily, as it is only needed to send the requests, not to process the responses.
    """

    def __init__(
        self, docs: pa.Table, tree: ContextTree, retained: np.ndarray, max_depth: int
    ):
        symbols = Symbols(*from_list_array(docs["symbols"]))
        self.bounds = symbols.bounds
        self.histories = Histories(symbols, tree, max_depth)
        states = retained[self.histories.states]
        self._contexts, self._symbols, self.pair_places = distinct_pairs(
            states, symbols.values
        )
        self.n_pairs = len(self._symbols)
        self.hashes = np.append(
            _compute_shard_keys(self._contexts, self._symbols, tree),
            self.histories.homes,
        )

    @property
    def questions(self) -> pa.Table:
        history_rows = self.histories.table()
        pair_columns = {"symbol": self._symbols, "context": self._contexts}
        pairs = pa.table(
            dict.fromkeys(history_rows.column_names, np.full(self.n_pairs, NOTHING))
            | pair_columns
        )
        is_trunk = np.repeat([True, False], [len(pairs), len(history_rows)])
        return (
            pa.concat_tables([pairs, history_rows])
            .append_column("of_trunk", pa.array(is_trunk))
            .combine_chunks()
        )


@dataclass(frozen=True)
class SuffixModel:
    """A trained model: the trunk, the longest retained suffix of each trunk context, and per-depth discounts.

    `counts` holds the next-symbol counts, with one trunk payload and one retained-branch payload per shard.
    `n_contexts` is the number of retained contexts across the trunk and branches, including the root.
    """

    tree: ContextTree
    retained: np.ndarray
    discounts: np.ndarray
    lexicon: Broadcast
    shards: Shards
    counts: DataFrame
    n_contexts: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` for each document.

        `score` is the log10 probability of the words and end-of-text token, each given its longest retained context.
        `base_score` is the unigram equivalent with add-0.1 smoothing. `n_known` counts the tokens seen in training.

        Null or blank texts contain only the end-of-text token, and long texts are not truncated. Each input row yields
        one output row, including duplicates and null IDs. Other columns are ignored, and empty input produces empty
        output. A model trained on an empty corpus has only the unknown symbol and scores every text 0.
        """
        with scratch_tables(docs.sparkSession) as materialize, short_lived_shuffles(
            docs.sparkSession
        ):
            # Lookup requests are about half of a pass's shuffle data, and each extra shuffle step stores another copy.
            max_passes = _SCORING_PASSES * (self.shards.steps + 1) // 2
            blocks_by_pass = write_symbol_blocks(
                docs, self.lexicon, self.shards, max_passes, materialize
            )
            return union_by_name(
                [written(self._scores(blocks)) for blocks in blocks_by_pass]
            )

    def _scores(self, blocks: NumberedBlocks) -> DataFrame:
        tree = self.tree
        retained = self.retained
        discounts = self.discounts
        max_depth = len(self.discounts) - 1
        train_tokens = int(tree.totals[ROOT])
        vocab_size = int(tree.followers[ROOT])

        def build_request(docs: pa.Table) -> _ModelLookupRequest:
            return _ModelLookupRequest(docs, tree, retained, max_depth)

        def look_up_probabilities(
            requests: pa.Table, shard_data: pa.Table | None
        ) -> pa.Table:
            trunk_counts, levels = deserialize_shard(shard_data, max_depth)
            probs, backoff_weights = compute_branch_probabilities(
                requests, levels, tree, discounts
            )
            trunk_rows = np.flatnonzero(numbers(requests["of_trunk"]))
            unigram_counts = np.zeros(len(requests), np.int64)
            contexts, symbols = (
                numbers(requests[name])[trunk_rows] for name in ("context", "symbol")
            )
            counts = _get_suffix_counts(contexts, symbols, trunk_counts, tree)
            probs[trunk_rows], unigram_counts[trunk_rows] = (
                tree.probabilities(contexts, counts),
                counts[0],
            )
            return pa.table(
                {"own": probs, "left": backoff_weights, "seen": unigram_counts}
            )

        def aggregate_scores(
            block: Block, request: _ModelLookupRequest, responses: pa.Table
        ) -> pa.Table:
            trunk_probs, _, unigram_counts = map(
                numbers, responses[: request.n_pairs].columns
            )
            branch_responses = responses[request.n_pairs :]
            branch_probs, backoff_weights = (
                numbers(branch_responses[name])[request.histories.places]
                for name in ("own", "left")
            )
            base_probs = (unigram_counts + BASE_SMOOTHING) / (
                train_tokens + BASE_SMOOTHING * (vocab_size + 1)
            )
            pair_indices = request.pair_places
            offsets = request.bounds
            return pa.table(
                {
                    "doc_id": block.docs["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "n_known": list_sums((unigram_counts > 0)[pair_indices], offsets),
                    "train_tokens": np.full(len(block.docs), train_tokens),
                    "base_score": list_sums(
                        np.log10(base_probs)[pair_indices], offsets, np.float64
                    ),
                    "score": list_sums(
                        np.log10(
                            branch_probs + backoff_weights * trunk_probs[pair_indices]
                        ),
                        offsets,
                        np.float64,
                    ),
                }
            )

        return blocks.look_up(
            build_request,
            look_up_probabilities,
            aggregate_scores,
            _SCORES_SCHEMA,
            (self.shards, self.counts),
        )


def _grow_tree(
    corpus: Corpus, lexicon: Broadcast, tree: ContextTree, min_count: int
) -> ContextTree:
    """Extend the tree by one level, adding the contexts that occur at least `min_count` times."""

    def sum_by_key(
        keys: np.ndarray, parents: np.ndarray, counts: np.ndarray | None
    ) -> pa.Table:
        keys, inverse = np.unique(keys, return_inverse=True)
        key_parents = np.zeros(len(keys), np.int32)
        key_parents[inverse] = parents
        return pa.table(
            {
                "key": keys,
                "parent": key_parents,
                "count": np.bincount(inverse, counts).astype(np.int64),
            }
        )

    def count_candidates(symbols: Symbols) -> tuple[pa.Table, np.ndarray]:
        states, _, keys = tree.walk(symbols)
        is_deepest = tree.depths[states] == tree.depth
        # Apriori pruning: a context can only be frequent if both its suffix and its prefix are frequent.
        follows_deepest = np.roll(is_deepest, 1)
        follows_deepest[symbols.bounds[:-1]] = True
        positions = np.flatnonzero(is_deepest & follows_deepest)
        rows = sum_by_key(keys[positions].view(np.int64), states[positions], None)
        return rows, numbers(rows["key"]).view(np.uint64)

    def filter_frequent(_: int, rows: pa.Table) -> pa.Table:
        totals = sum_by_key(
            *(numbers(rows[name]) for name in ("key", "parent", "count"))
        )
        return totals.filter(numbers(totals["count"]) >= min_count)

    frequent_contexts = corpus.shards.apply(
        corpus.sent(count_candidates, lexicon),
        filter_frequent,
        "key bigint, parent int, count bigint",
    )
    keys, parents, _ = map(numbers, frequent_contexts.toArrow().sort_by("key").columns)
    return tree.grown(keys.view(np.uint64), parents)


def _build_lexicon_and_trunk(
    docs: DataFrame,
    corpus: Corpus,
    max_depth: int,
    min_count: int,
    materialize: Materializer,
) -> tuple[Broadcast, ContextTree]:
    """Build the lexicon and trunk from a sample. Each trunk context occurs at least `min_count` times in the sample."""

    def min_count_for_size_limit(texts: Corpus) -> int:
        """Return the count threshold that caps trunk size, given 2+ bytes and one context per depth for each symbol."""
        return math.ceil(
            max_depth * texts.shards.count * texts.run_bytes / 2 / MAX_TRUNK_CONTEXTS
        )

    corpus_threshold = max(
        min_count,
        corpus.run_bytes // _OCCURRENCE_BYTES,
        min_count_for_size_limit(corpus),
    )
    sample_threshold = min(corpus_threshold, max(min_count, SAMPLED_OCCURRENCES))
    sample = Corpus(
        materialize(
            select_text_columns(docs).sample(
                sample_threshold / corpus_threshold, seed=0
            )
        )
    )
    lexicon = sample.lexicon()
    tree = ContextTree.of_root()
    for depth in range(max_depth):
        if tree.depth == depth:
            tree = _grow_tree(
                sample,
                lexicon,
                tree,
                max(sample_threshold, min_count_for_size_limit(sample)),
            )
    return lexicon, tree


def _build_branches(
    corpus: Corpus,
    lexicon: Broadcast,
    tree: ContextTree,
    max_depth: int,
    min_count: int,
) -> Iterator[DataFrame]:
    """Yield DataFrames with each shard's trunk pairs (`parcel`), branch `levels` and `rare` pair counts.

    Each shuffle step stores a copy of the histories on disk, so the shards are split into as many passes as steps.
    """

    def count_histories(symbols: Symbols) -> tuple[pa.Table, np.ndarray]:
        histories = Histories(symbols, tree, max_depth)
        counts = pa.array(np.bincount(histories.places).astype(np.int32))
        return histories.table().append_column("count", counts), histories.homes

    def build_shard_branches(shard: int, histories: pa.Table) -> pa.Table:
        pairs, levels = grow_branches(histories, min_count)
        rare_counts = count_rare_pairs(levels, tree).ravel()
        return _build_shard_payload(
            shard,
            pairs,
            levels=[pack_planes(serialize_levels(levels))],
            rare=[rare_counts],
        )

    payloads = corpus.sent(count_histories, lexicon)
    n_passes = corpus.shards.steps
    for pass_index in range(n_passes):
        pass_payloads = payloads.where(F.col("target") % n_passes == pass_index)
        yield corpus.shards.apply(
            pass_payloads,
            build_shard_branches,
            f"{PAYLOAD_SCHEMA}, levels binary, rare array<bigint>",
        )


def _count_next_symbols(
    shards: Shards, pairs: DataFrame, tree: ContextTree, n_passes: int
) -> DataFrame:
    """Count how often each symbol follows each trunk context, returning one payload per shard.

    Additional payloads, with a non-null `wave`, send the counts of their `pairs` back to the branches in that pass.
    """

    def partition_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, (contexts, symbols, counts) in _iter_shard_trunk_counts(batches):
            rows = pa.table(
                {
                    "context": contexts,
                    "symbol": symbols,
                    "count": counts,
                    "place": np.arange(len(counts)),
                }
            )
            yield from shards.send(
                rows, shards.of(_compute_shard_keys(contexts, symbols, tree)), shard
            ).to_batches()

    def roll_up_to_suffixes(
        contexts: np.ndarray, symbols: np.ndarray, counts: np.ndarray
    ) -> list[np.ndarray]:
        # Skip frequent symbols at the root: they span many shards, and the tree already holds their unigram counts.
        levels = [np.flatnonzero(tree.frequent_counts(symbols) == 0)]
        levels += [
            np.flatnonzero(tree.depths[contexts] >= depth)
            for depth in range(1, tree.depth + 1)
        ]
        suffixes = np.concatenate(
            [
                tree.suffixes[depth][contexts[level]]
                for depth, level in enumerate(levels)
            ]
        )
        rows = np.concatenate(levels)
        *unique_pairs, inverse = distinct_pairs(suffixes, symbols[rows])
        return [*unique_pairs, np.bincount(inverse, counts[rows]).astype(np.int64)]

    def aggregate_and_respond(shard: int, rows: pa.Table) -> pa.Table:
        *requested_pairs, inverse = distinct_pairs(
            numbers(rows["context"]), numbers(rows["symbol"])
        )
        trunk_counts = roll_up_to_suffixes(
            *requested_pairs, np.bincount(inverse, numbers(rows["count"]))
        )
        counts = {
            str(depth): depth_counts[inverse]
            for depth, depth_counts in enumerate(
                _get_suffix_counts(*requested_pairs, trunk_counts, tree)
            )
        }
        responses = pa.table(counts | {"place": rows["place"]})
        senders = numbers(rows["sender"])
        payloads = [
            _build_shard_payload(
                shard, to_storage_table(0, *trunk_counts), wave=pa.nulls(1, pa.int64())
            )
        ]
        for pass_index in range(n_passes):
            in_pass = senders * n_passes // shards.count == pass_index
            pass_payloads = shards.send(
                responses.filter(in_pass), senders[in_pass], shard
            )
            payloads.append(
                pass_payloads.append_column(
                    "wave", pa.array(np.full(len(pass_payloads), pass_index))
                )
            )
        return pa.concat_tables(payloads)

    return shards.apply(
        pairs.mapInArrow(partition_pairs, PAYLOAD_SCHEMA),
        aggregate_and_respond,
        f"{PAYLOAD_SCHEMA}, wave int",
    )


def _sum_by_context(
    pairs: DataFrame, size: int, compute_terms: Callable[..., list], n_terms: int
) -> np.ndarray:
    """Evaluate `compute_terms` on the stored pairs and sum each term by context into an (`n_terms`, `size`) array."""
    term_columns = [f"term{i}" for i in range(n_terms)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_terms, size))
        for _, trunk_counts in _iter_shard_trunk_counts(batches):
            sums += [
                np.bincount(trunk_counts[0], term, size)
                for term in compute_terms(*trunk_counts)
            ]
        contexts = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [contexts, *sums[:, contexts]], ["context", *term_columns]
        )

    partial_sums = pairs.mapInArrow(
        sum_partition,
        ", ".join(["context bigint", *(f"{name} double" for name in term_columns)]),
    )
    contexts, *totals = map(
        numbers, partial_sums.groupBy("context").sum(*term_columns).toArrow().columns
    )
    sums = np.zeros((n_terms, size))
    sums[:, contexts] = totals
    return sums


def _smooth_trunk(
    tree: ContextTree, counts: DataFrame, branches: DataFrame, max_depth: int
) -> tuple[ContextTree, np.ndarray]:
    """Return the trunk with its distinct next-symbol counts, and discounts estimated from pairs seen once and twice."""
    followers, singletons, doubletons = _sum_by_context(
        counts, len(tree), lambda _, __, n: [n > 0, n == 1, n == 2], 3
    )
    frequent_counts = tree.totals[tree.depths == 1]
    for sums, mask in (
        (followers, frequent_counts > 0),
        (singletons, frequent_counts == 1),
        (doubletons, frequent_counts == 2),
    ):
        sums[ROOT] += mask.sum()
    trunk_rare_counts = [
        np.bincount(tree.depths, sums, max_depth + 1)
        for sums in (singletons, doubletons)
    ]
    branch_rare_counts = branches.agg(
        *(F.zeroifnull(F.sum(F.col("rare")[i])) for i in range(2 * max_depth + 2))
    ).first()
    singletons, doubletons = (
        np.reshape(tuple(branch_rare_counts), (2, -1)) + trunk_rare_counts + 1
    )
    discounts = singletons / (singletons + 2 * doubletons)
    return (
        replace(tree, followers=followers, discounts=discounts[: tree.depth + 1]),
        discounts,
    )


def _weighted_kl_divergences(tree: ContextTree, counts: DataFrame) -> np.ndarray:
    """Return the count-weighted Kullback-Leibler divergence of each context's distribution from its parent's.

    Uses leave-one-out estimates, as sampling noise alone would otherwise put every context above the threshold.
    """

    def compute_gains(
        contexts: np.ndarray, symbols: np.ndarray, pair_counts: np.ndarray
    ) -> list[np.ndarray]:
        suffix_counts = _get_suffix_counts(
            contexts, symbols, [contexts, symbols, pair_counts], tree
        )
        probs, parent_probs = (
            tree.probabilities(nodes, suffix_counts, left_out=1)
            for nodes in (contexts, tree.parents[contexts])
        )
        return [pair_counts * np.log(probs / parent_probs)]

    return _sum_by_context(counts, len(tree), compute_gains, 1)[0]


def _prune_branches(
    shards: Shards,
    branches: DataFrame,
    responses: DataFrame,
    tree: ContextTree,
    discounts: np.ndarray,
    min_divergence: float,
) -> DataFrame:
    """Prune the branches, keeping contexts that diverge by at least `min_divergence` nats and their suffixes.

    Each shard also reports `n_contexts` and `stems`, the trunk contexts its remaining branches are attached to.
    """

    def prune_shard(key, branch_payloads, response_payloads):
        (contexts, symbols, _), levels = deserialize_shard(
            unpack(branch_payloads), len(discounts) - 1
        )
        response_rows = unpack(response_payloads)
        trunk_probs = np.empty(len(symbols))
        pair_indices, *counts = (
            numbers(response_rows[name])
            for name in ("place", *map(str, range(tree.depth + 1)))
        )
        trunk_probs[pair_indices] = tree.probabilities(
            contexts[pair_indices], counts, left_out=1
        )
        levels = prune_branches(
            levels,
            select_retained_contexts(
                levels, trunk_probs, tree, discounts, min_divergence
            ),
            symbols,
            tree,
        )
        trunk_parents = (
            np.unique(levels[0].parents) if levels else np.zeros(0, np.int64)
        )
        metadata = {
            "n_contexts": [sum(len(level.words) for level in levels)],
            "stems": to_list_array(trunk_parents, [0, len(trunk_parents)]),
        }
        return _build_shard_payload(
            key[0].as_py(), serialize_levels(levels), **metadata
        )

    payloads = branches.select(
        "target", F.explode(F.array("parcel", "levels")).alias("parcel")
    )
    cogrouped = shards.grouped(payloads).cogroup(shards.deliver(responses))
    return cogrouped.applyInArrow(
        prune_shard, f"{PAYLOAD_SCHEMA}, n_contexts bigint, stems array<bigint>"
    )


def train_suffix_model(
    docs: DataFrame,
    max_depth: int = 3,
    min_share: float = 0.0,
    min_divergence: float = 2.0,
) -> SuffixModel:
    """Train a model on the `text` column of `docs`. Nulls are treated as empty, and rows are not deduplicated.

    A context of up to `max_depth` words is a candidate if it occurs at least twice, regardless of corpus size. It is
    retained if its total divergence from its parent reaches `min_divergence` nats, or it is a suffix of such a context.
    Every word, however rare, is counted as a next symbol. For a smaller, coarser model, set `min_share` to also require
    that candidates precede at least that fraction of all tokens.
    """
    spark, corpus = docs.sparkSession, Corpus(docs)
    min_count = (
        max(MIN_COUNT, math.ceil(min_share * corpus.symbol_total()))
        if min_share
        else MIN_COUNT
    )
    shards = corpus.shards
    n_passes = wave_count(spark, corpus.shards.count, _PRUNING_PASSES)
    with scratch_tables(spark) as materialize, short_lived_shuffles(spark):
        lexicon, tree = _build_lexicon_and_trunk(
            docs, corpus, max_depth, min_count, materialize
        )
        branches = union_by_name(
            map(
                materialize,
                _build_branches(corpus, lexicon, tree, max_depth, min_count),
            )
        )
        pairs = branches.select("target", "parcel")
        tree = tree.counted(
            _sum_by_context(pairs, len(tree), lambda _, __, n: [n], 1)[0]
        )
        payloads = materialize(_count_next_symbols(shards, pairs, tree, n_passes))
        counts = written(payloads.where(F.isnull("wave")).drop("wave"))
        tree, discounts = _smooth_trunk(tree, counts, branches, max_depth)
        branches = branches.withColumn(
            "wave", F.expr(f"target * {n_passes} DIV {shards.count}")
        )
        inputs_by_pass = (
            [df.where(F.col("wave") == pass_index) for df in (branches, payloads)]
            for pass_index in range(n_passes)
        )
        branches = union_by_name(
            [
                written(
                    _prune_branches(shards, *inputs, tree, discounts, min_divergence)
                )
                for inputs in inputs_by_pass
            ]
        )
    keep_mask = _weighted_kl_divergences(tree, counts) >= min_divergence
    keep_mask[numbers(branches.select(F.explode("stems")).distinct().toArrow()[0])] = (
        True
    )
    retained = tree.longest_retained(keep_mask)
    n_contexts = len(np.unique(retained)) + (
        branches.agg(F.sum("n_contexts")).first()[0] or 0
    )
    model_counts = union_by_name([counts, branches.select(counts.columns)])
    return SuffixModel(
        tree, retained, discounts, lexicon, shards, model_counts, n_contexts
    )
