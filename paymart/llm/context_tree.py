"""Contexts of a probabilistic suffix tree and their smoothed next-symbol distributions."""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd

from paymart.llm.symbols import END, Symbols
from paymart.llm.words import GOLDEN_GAMMA, mix64

ROOT = 0


def extend_context_key(keys: np.ndarray, prev_symbols: np.ndarray) -> np.ndarray:
    """Return the hash key of each context after prepending one symbol. The root's key is 0."""
    return mix64(keys * GOLDEN_GAMMA + prev_symbols)


@dataclass(frozen=True)
class ContextTree:
    """Array-backed tree of contexts. The root is the empty context, and a context's parent drops its earliest symbol.

    `totals` holds each context's training count, and `followers` its number of distinct next symbols.
    `discounts` holds the absolute discount for each depth.
    """

    keys: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    totals: np.ndarray | None = None
    followers: np.ndarray | None = None
    discounts: np.ndarray | None = None

    @classmethod
    def of_root(cls) -> "ContextTree":
        return cls(np.zeros(1, np.uint64), np.zeros(1, np.int32), np.zeros(1, np.int8))

    def __len__(self) -> int:
        return len(self.keys)

    @property
    def depth(self) -> int:
        return int(self.depths[-1])

    def grown(self, keys: np.ndarray, parents: np.ndarray) -> "ContextTree":
        """Return a copy of the tree with one more level of contexts."""
        depths = np.full(len(keys), self.depth + 1, np.int8)
        level = {"keys": keys, "parents": parents, "depths": depths}
        return replace(
            self,
            **{
                name: np.concatenate([getattr(self, name), values])
                for name, values in level.items()
            }
        )

    def counted(self, longest_match_counts: np.ndarray) -> "ContextTree":
        """Return a copy with `totals` rolled up from the number of times each context was a history's longest match."""
        totals = longest_match_counts.astype(np.int64)
        for depth in range(self.depth, 0, -1):
            np.add.at(
                totals, self.parents[self.depths == depth], totals[self.depths == depth]
            )
        return replace(self, totals=totals)

    @cached_property
    def _numbers(self) -> pd.Index:
        return pd.Index(self.keys)

    def walk(self, symbols: Symbols) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return, for each symbol, the longest context that is a suffix of the preceding text, the position of the
        word before that context, and the key of the context extended by that word.
        """
        values = symbols.values
        active = np.arange(len(symbols.values))
        states = np.zeros(len(values), np.int32)
        prev_positions = active - 1
        keys = mix64(symbols.before(1))
        for _ in range(self.depth):
            child_ids = self._numbers.get_indexer(keys[active])
            matched = np.flatnonzero(child_ids >= 0)
            active = active[matched]
            states[active] = child_ids[matched]
            prev_positions[active] -= values[prev_positions[active]] != END
            keys[active] = extend_context_key(
                keys[active], values[prev_positions[active]]
            )
        return states, prev_positions, keys

    @cached_property
    def suffixes(self) -> np.ndarray:
        """Lookup table from [depth, context] to the suffix of that depth, or to the context itself if it is shorter."""
        rows = [np.arange(len(self), dtype=np.int32)]
        for depth in reversed(range(self.depth)):
            rows.insert(
                0,
                np.where(self.depths[rows[0]] > depth, self.parents[rows[0]], rows[0]),
            )
        return np.array(rows)

    def frequent_counts(self, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's training count if it is frequent enough to be a context itself, otherwise 0."""
        contexts = self._numbers.get_indexer(mix64(symbols))
        return np.where(contexts >= 0, self.totals[contexts], 0)

    def probabilities(
        self, contexts: np.ndarray, counts: list[np.ndarray], left_out: int = 0
    ) -> np.ndarray:
        """Compute P(symbol | context) from each symbol's `counts` after the context's suffix at every depth.

        Uses interpolated absolute discounting: each context passes its discounted mass to its parent's distribution.
        The root backs off to a uniform distribution over its symbols plus one unknown symbol. Set `left_out` to
        exclude each symbol's own occurrence (leave-one-out).
        """
        probs = np.full(len(contexts), 1 / (self.followers[ROOT] + 1))
        for depth, (count, discount) in enumerate(
            zip(counts, self.discounts, strict=True)
        ):
            suffix = self.suffixes[depth][contexts]
            rows = np.flatnonzero(
                (self.depths[suffix] == depth) & (self.totals[suffix] > left_out)
            )
            suffix = suffix[rows]
            count = count[rows] - left_out
            backoff_mass = discount * (self.followers[suffix] - left_out * (count == 0))
            probs[rows] = (
                np.maximum(count - discount, 0) + backoff_mass * probs[rows]
            ) / (self.totals[suffix] - left_out)
        return probs

    def longest_retained(self, selected: np.ndarray) -> np.ndarray:
        """Return each context's longest suffix that is either `selected` or a suffix of a selected context."""
        retained = np.zeros(len(self), bool)
        retained[self.suffixes[:, selected]] = True
        longest = np.zeros(len(self), np.int32)
        for suffix in self.suffixes:
            longest = np.where(retained[suffix], suffix, longest)
        return longest
