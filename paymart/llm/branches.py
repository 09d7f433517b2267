"""Per-task operations for building, pruning and querying the branches of a suffix tree.

The *trunk* holds the contexts that are too frequent for a single task. A *branch* starts one word beyond the trunk and
holds all longer contexts with that suffix, so it is rare enough to be counted, tested and looked up in a single shard.

A *pair* is a context and a symbol that followed it. A shard stores its branches as one `Level` per word beyond the
trunk. Each level's contexts and pairs reference those of the previous level, so they are grouped only at build time.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from paymart.llm.arrays import numbers, find_run_offsets
from paymart.llm.context_tree import ContextTree, extend_context_key
from paymart.llm.symbols import END, NOTHING, Symbols
from paymart.llm.words import GOLDEN_GAMMA, mix64

# Part 0 holds the trunk's pairs. Each level's contexts and pairs follow as parts 1 and 2, 3 and 4, and so on.
_STORAGE_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "context": pa.int32(),
        "symbol": pa.uint64(),
        "count": pa.int64(),
    }
)


def _compute_pair_keys(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    keys = contexts.astype(np.uint64)
    keys *= GOLDEN_GAMMA
    keys += symbols.view(np.uint64)
    return keys


def distinct_pairs(
    contexts: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate pairs, returning their contexts, their symbols and each input pair's index into the result."""
    inverse, keys = pd.factorize(_compute_pair_keys(contexts, symbols))
    pair_contexts = np.empty(len(keys), np.int32)
    pair_contexts[inverse] = contexts
    return pair_contexts, keys - pair_contexts.astype(np.uint64) * GOLDEN_GAMMA, inverse


class PairIndex:
    """Hash index over distinct (context, symbol) pairs."""

    def __init__(self, contexts: np.ndarray, symbols: np.ndarray):
        self._keys = pd.Index(_compute_pair_keys(contexts, symbols), copy=False)

    def find(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the index of each pair, or -1 if it is not found."""
        return self._keys.get_indexer(_compute_pair_keys(contexts, symbols))


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of unsigned keys, using a plain sort (3x faster) if row indices fit in the low bits."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 64:
        return np.argsort(keys, kind="stable")
    packed = keys << index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed.view(np.int64)


def _factorize_runs(
    keys: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first row of each run of equal keys in `order`, and the run index of every row."""
    sorted_keys = keys[order]
    is_run_start = np.ones(len(keys), bool)
    run_ids = np.empty(len(keys), np.int32)
    np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=is_run_start[1:])
    run_ids[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return order[is_run_start], run_ids


class Histories:
    """The symbols of a batch of texts with their preceding words, mostly deduplicated and sorted by branch.

    `states` holds each symbol's longest trunk context, `places` its history index, and `homes` each history's branch.
    """

    def __init__(self, symbols: Symbols, trunk: ContextTree, max_depth: int):
        self._values = symbols.values
        self._room = max_depth - trunk.depths
        self.states, self._beyond, branch_keys = trunk.walk(symbols)
        keys = mix64(symbols.values)
        for distance in range(1, max_depth + 1):
            keys = extend_context_key(keys, symbols.before(distance))
        # Histories that lie entirely within the trunk have no branch, so their partition key includes the symbol.
        np.copyto(branch_keys, keys, where=(self._room == 0)[self.states])
        bits = (64 - len(keys).bit_length()) // 2
        self._firsts, self.places = _factorize_runs(
            keys, _stable_argsort(branch_keys >> 64 - bits << bits | keys >> 64 - bits)
        )
        self.homes = branch_keys[self._firsts]

    def table(self) -> pa.Table:
        """Return each `symbol`, its trunk `context`, and earlier words `word1`, `word2`, ... padded with `NOTHING`."""
        columns = {
            "symbol": self._values[self._firsts],
            "context": self.states[self._firsts],
        }
        positions = self._beyond[self._firsts]
        remaining_depth = self._room[columns["context"]]
        for level in range(1, self._room.max() + 1):
            words = columns[f"word{level}"] = self._values[positions]
            positions -= words != END
            words[remaining_depth < level] = NOTHING
        return pa.table(columns)


class Level(NamedTuple):
    """One branch level. Contexts prepend `words` to `parents`; pairs have a context index (`owners`) and `counts`.

    `links` holds the index of the parent context's pair with the same symbol. In the first level of pruned
    branches, which are stored without the trunk's pairs, it holds the symbol itself.
    """

    parents: np.ndarray
    words: np.ndarray
    owners: np.ndarray
    links: np.ndarray
    counts: np.ndarray

    def sizes(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the occurrence count and the number of distinct next symbols for each of `contexts`."""
        return (
            np.bincount(self.owners, self.counts)[contexts],
            np.bincount(self.owners)[contexts],
        )


def to_storage_table(
    part: int, contexts: np.ndarray, symbols: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Build a table with the shard storage schema."""
    columns = [
        np.full(len(counts), part, np.int32),
        contexts.astype(np.int32),
        symbols,
        counts.astype(np.int64),
    ]
    return pa.table(columns, _STORAGE_SCHEMA)


def serialize_levels(levels: list[Level]) -> pa.Table:
    """Serialize levels into a single table with the shard storage schema."""
    parts = [_STORAGE_SCHEMA.empty_table()]
    for i, (parents, words, *pairs) in enumerate(levels):
        parts.append(to_storage_table(2 * i + 1, parents, words, np.zeros(len(words))))
        parts.append(to_storage_table(2 * i + 2, *pairs))
    return pa.concat_tables(parts)


def deserialize_shard(
    rows: pa.Table | None, max_depth: int = 0
) -> tuple[list[np.ndarray], list[Level]]:
    """Deserialize stored rows into the trunk's pairs (contexts, symbols and counts) and the branch levels."""
    part_ids, *columns = map(
        numbers, (_STORAGE_SCHEMA.empty_table() if rows is None else rows).columns
    )
    offsets = find_run_offsets(part_ids)
    slices = dict(
        zip(
            part_ids[offsets[:-1]].tolist(),
            map(slice, offsets, offsets[1:]),
            strict=True,
        )
    )
    trunk, *parts = (
        [column[slices.get(part_id, slice(0))] for column in columns]
        for part_id in range(2 * max_depth + 1)
    )
    return trunk, [
        Level(*contexts[:2], *pairs)
        for contexts, pairs in zip(parts[::2], parts[1::2], strict=True)
    ]


def _words(histories: pa.Table) -> list[np.ndarray]:
    return [
        numbers(histories[name])
        for name in histories.column_names
        if name.startswith("word")
    ]


def _iter_levels_with_depths(
    levels: list[Level], trunk: ContextTree
) -> Iterator[tuple[Level, np.ndarray]]:
    depths = trunk.depths
    for level in levels:
        depths = depths[level.parents] + 1
        yield level, depths


def grow_branches(histories: pa.Table, min_count: int) -> tuple[pa.Table, list[Level]]:
    """Aggregate a shard's history counts into trunk pairs and levels of contexts seen at least `min_count` times."""
    contexts = numbers(histories["context"])
    counts = numbers(histories["count"]).astype(float)
    levels = []
    *trunk_pairs, pair_ids = distinct_pairs(contexts, numbers(histories["symbol"]))
    trunk_table = to_storage_table(0, *trunk_pairs, np.bincount(pair_ids, counts))
    rows = np.arange(len(histories))
    for column in _words(histories):
        parents, words, inverse = distinct_pairs(contexts, column[rows])
        is_candidate = (np.bincount(inverse, counts) >= min_count) & (words != NOTHING)
        active = np.flatnonzero(is_candidate[inverse])
        candidates = np.flatnonzero(is_candidate)
        rows = rows[active]
        counts = counts[active]
        links = pair_ids[active].astype(np.uint64)
        contexts = (np.cumsum(is_candidate, dtype=np.int32) - 1)[inverse[active]]
        keys = contexts.astype(np.uint64) * (links.max(initial=0) + 1) + links
        first_rows, pair_ids = _factorize_runs(keys, _stable_argsort(keys))
        level_pairs = (
            contexts[first_rows],
            links[first_rows],
            np.bincount(pair_ids, counts),
        )
        levels.append(Level(parents[candidates], words[candidates], *level_pairs))
    return trunk_table, levels


def count_rare_pairs(levels: list[Level], trunk: ContextTree) -> np.ndarray:
    """Count the branch pairs that occur exactly once and exactly twice at each depth."""
    rare_counts = np.zeros((2, len(levels) + 1), np.int64)
    for level, depths in _iter_levels_with_depths(levels, trunk):
        for freq in (1, 2):
            rare_counts[freq - 1] += np.bincount(
                depths[level.owners[level.counts == freq]], minlength=len(levels) + 1
            )
    return rare_counts


def select_retained_contexts(
    levels: list[Level],
    probs: np.ndarray,
    trunk: ContextTree,
    discounts: np.ndarray,
    min_divergence: float,
) -> list[np.ndarray]:
    """Return a boolean mask of the contexts to retain in each level.

    A context is retained if it diverges from its parent by at least `min_divergence` nats, or is a suffix of one that
    does. `probs` holds the probability of each trunk pair. Trunk and branch probabilities are both leave-one-out.
    """
    retained = []
    for level, depths in _iter_levels_with_depths(levels, trunk):
        discount, (totals, followers) = discounts[depths][level.owners], level.sizes(
            level.owners
        )
        loo_counts = level.counts - 1
        parent_probs = probs[level.links]
        probs = (
            np.maximum(loo_counts - discount, 0)
            + discount * (followers - (loo_counts == 0)) * parent_probs
        ) / (totals - 1)
        retained.append(
            np.bincount(level.owners, level.counts * np.log(probs / parent_probs))
            >= min_divergence
        )
    for i in reversed(range(1, len(levels))):
        retained[i - 1][levels[i].parents[retained[i]]] = True
    return retained


def prune_branches(
    levels: list[Level],
    context_masks: list[np.ndarray],
    symbols: np.ndarray,
    trunk: ContextTree,
) -> list[Level]:
    """Filter the levels by `context_masks` and reindex them. `symbols` holds the symbols of the trunk's pairs."""
    new_contexts = np.arange(len(trunk))
    new_links = symbols
    pruned = []
    for level, context_mask in zip(levels, context_masks, strict=True):
        pair_mask = context_mask[level.owners]
        parents = new_contexts[level.parents[context_mask]]
        new_contexts = np.cumsum(context_mask) - 1
        pairs = (
            new_contexts[level.owners[pair_mask]],
            new_links[level.links[pair_mask]],
            level.counts[pair_mask],
        )
        pruned.append(Level(parents, level.words[context_mask], *pairs))
        new_links = (np.cumsum(pair_mask) - 1).view(np.uint64)
    return pruned


def compute_branch_probabilities(
    histories: pa.Table, levels: list[Level], trunk: ContextTree, discounts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each history's symbol probability from its pruned branch, and the backoff weight for the trunk."""
    probs = np.zeros(len(histories))
    trunk_weights = np.ones(len(histories))
    rows = np.arange(len(histories))
    contexts = numbers(histories["context"])
    links = numbers(histories["symbol"])
    for (level, depths), words in zip(
        _iter_levels_with_depths(levels, trunk), _words(histories), strict=True
    ):
        contexts = PairIndex(level.parents, level.words).find(contexts, words[rows])
        active = np.flatnonzero(contexts >= 0)
        rows, contexts = rows[active], contexts[active]
        links = PairIndex(level.owners, level.links).find(contexts, links[active])
        discount, (totals, followers) = discounts[depths][contexts], level.sizes(
            contexts
        )
        backoff_weights = discount * followers / totals
        probs[rows] = (
            np.where(links < 0, 0, level.counts[links] - discount) / totals
            + backoff_weights * probs[rows]
        )
        trunk_weights[rows] *= backoff_weights
    return probs, trunk_weights
