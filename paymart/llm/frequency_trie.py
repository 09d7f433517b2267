"""Task-local operations on a frequency-vector trie: depth-first search and candidate verification at the leaves.

Letters are assigned to a few groups, and a word's *frequency vector* holds its letter count per group. Level g of the
trie branches on the count of group g. A single edit removes at most one letter and adds at most one, so a search may
deviate from its word's path twice: by a *deficit* of one in some group, and by a *surplus* of one in another. When two
words have different vectors, only the one with the deficit in the earlier group searches for the other, so each pair is
generated once.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paymart.llm.arrays import (
    lengths_to_offsets,
    find,
    list_sums,
    numbers,
    offsets_to_parent_indices,
    ranges,
)
from paymart.llm.words import GOLDEN_GAMMA, mix64, text_bytes

NUM_LETTER_GROUPS = 16

# Sentinel group index for a deficit or surplus that a search has not used yet.
BUDGET_UNSPENT = NUM_LETTER_GROUPS

# A node id is the weighted sum of the counts on its path, so deriving a child or neighbour id takes one addition.
_WEIGHTS = np.append(
    mix64(np.arange(1, NUM_LETTER_GROUPS + 1, dtype=np.uint64) * GOLDEN_GAMMA)
    | np.uint64(1),
    np.uint64(0),
)

# Number of searches advanced per vectorised step. The stack holds at most three batches per level.
_SEARCH_BATCH_SIZE = 1 << 15


def assign_letter_groups(frequencies: Sequence[tuple[str, int]]) -> np.ndarray:
    """Map each code point modulo 65,536 to a group, given (letter, count) pairs in descending order of frequency.

    Earlier groups get larger shares of the text, so the first few levels already distinguish most words. Unlisted
    letters are assigned round-robin. The grouping does not affect which pairs are found.
    """
    groups = (np.arange(1 << 16) % NUM_LETTER_GROUPS).astype(np.uint8)
    loads = np.zeros(NUM_LETTER_GROUPS)
    for letter, count in frequencies:
        group = np.argmin((loads + count) * (np.arange(NUM_LETTER_GROUPS) + 4))
        groups[ord(letter) % len(groups)] = group
        loads[group] += count
    return groups


class EncodedWords:
    """A batch of words stored as a flat array of code points, with their frequency vectors."""

    def __init__(self, words: pa.Array | pa.ChunkedArray, groups: np.ndarray):
        self.letters = np.frombuffer(
            text_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self.lengths = numbers(pc.utf8_length(words))
        self.bounds = lengths_to_offsets(self.lengths)
        self.owners = offsets_to_parent_indices(self.bounds)
        self._cells = (
            self.owners.astype(np.int64) * NUM_LETTER_GROUPS
            + groups[self.letters % len(groups)]
        )
        self.vectors = np.bincount(
            self._cells, minlength=len(words) * NUM_LETTER_GROUPS
        ).reshape(len(words), NUM_LETTER_GROUPS)

    def __len__(self) -> int:
        return len(self.lengths)

    @cached_property
    def paths(self) -> np.ndarray:
        """The node id of each word at each depth from 0 to `NUM_LETTER_GROUPS`."""
        weighted_counts = (
            self.vectors.T.astype(np.uint64) * _WEIGHTS[:NUM_LETTER_GROUPS, None]
        )
        return np.cumulative_sum(weighted_counts, axis=0, include_initial=True)

    @cached_property
    def places(self) -> np.ndarray:
        """The zero-based position of each letter within its word."""
        return np.arange(len(self.letters)) - self.bounds[self.owners]

    @cached_property
    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """The polynomial hash of each word and, for each letter, the hash of its word with that letter deleted."""
        powers = np.cumprod(np.full(self.lengths.max(initial=0), GOLDEN_GAMMA))
        prefix_sums = np.cumulative_sum(
            mix64(self.letters + GOLDEN_GAMMA) * powers[self.places],
            include_initial=True,
        )
        start_sums = prefix_sums[self.bounds[:-1]]
        end_sums = prefix_sums[self.bounds[1:]]
        shifted_suffixes = (end_sums[self.owners] - prefix_sums[1:]) * np.uint64(
            pow(int(GOLDEN_GAMMA), -1, 1 << 64)
        )
        return (
            end_sums - start_sums,
            prefix_sums[:-1] - start_sums[self.owners] + shifted_suffixes,
        )

    def letters_in(
        self, words: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (input indices, letter indices) of each word's letters in its group, or all for `BUDGET_UNSPENT`."""
        sort_order, offsets = self._by_group
        is_wildcard = groups == BUDGET_UNSPENT
        cells = words * NUM_LETTER_GROUPS + np.where(is_wildcard, 0, groups)
        counts = (
            offsets[cells + np.where(is_wildcard, NUM_LETTER_GROUPS, 1)]
            - offsets[cells]
        )
        return (
            np.repeat(np.arange(len(words)), counts),
            sort_order[ranges(offsets[cells], counts)],
        )

    @cached_property
    def _by_group(self) -> tuple[np.ndarray, np.ndarray]:
        return np.argsort(self._cells, kind="stable"), lengths_to_offsets(
            self.vectors.ravel()
        )


class SearchFrontier(NamedTuple):
    """Search states at one depth: the query word, current node, and groups where the deficit and surplus were used."""

    word: np.ndarray
    node: np.ndarray
    deficit: np.ndarray
    surplus: np.ndarray

    @classmethod
    def resume(
        cls,
        words: EncodedWords,
        depth: int,
        word_idx: np.ndarray,
        deficit: np.ndarray,
        surplus: np.ndarray,
    ) -> Self:
        """Rebuild the frontier at `depth` from each search's deficit and surplus groups."""
        return cls(
            word_idx,
            words.paths[depth][word_idx] - _WEIGHTS[deficit] + _WEIGHTS[surplus],
            deficit,
            surplus,
        )

    @classmethod
    def start(cls, words: EncodedWords) -> Self:
        """Start one search per word at the root."""
        return cls.resume(
            words,
            0,
            np.arange(len(words)),
            *np.full((2, len(words)), BUDGET_UNSPENT, np.int8)
        )

    def take(self, selection: np.ndarray | slice) -> Self:
        """Select searches by mask, indices or slice."""
        return self._make(column[selection] for column in self)

    def step(self, group: int, counts: np.ndarray) -> Self:
        """Expand to the child nodes within the edit budget, given each word's letter count in the next group."""
        exact = self._replace(
            node=self.node + counts.astype(np.uint64) * _WEIGHTS[group]
        )
        with_deficit = exact.take((self.deficit == BUDGET_UNSPENT) & (counts > 0))
        with_surplus = exact.take(
            (self.deficit != BUDGET_UNSPENT) & (self.surplus == BUDGET_UNSPENT)
        )
        with_deficit = with_deficit._replace(
            node=with_deficit.node - _WEIGHTS[group],
            deficit=np.full_like(with_deficit.deficit, group),
        )
        with_surplus = with_surplus._replace(
            node=with_surplus.node + _WEIGHTS[group],
            surplus=np.full_like(with_surplus.surplus, group),
        )
        return self._make(
            map(np.concatenate, zip(exact, with_deficit, with_surplus, strict=True))
        )


class TerminalSearches(NamedTuple):
    """Searches that ended at `depth`, either at a leaf or at a node missing from the trie."""

    depth: int
    at_leaf: bool
    searches: SearchFrontier


def traverse_trie(
    trie: Sequence[np.ndarray],
    words: EncodedWords,
    depth: int,
    frontier: SearchFrontier,
) -> Iterator[TerminalSearches]:
    """Continue a depth-first search from `frontier`. The trie is given as the sorted node ids at each depth."""
    stack = [(depth, frontier)]
    while stack:
        depth, frontier = stack.pop()
        in_trie = find(trie[depth], frontier.node) >= 0
        yield TerminalSearches(depth, False, frontier.take(~in_trie))
        active = frontier.take(in_trie)
        if depth == NUM_LETTER_GROUPS:
            yield TerminalSearches(depth, True, active)
        else:
            children = active.step(depth, words.vectors[active.word, depth])
            stack += [
                (depth + 1, children.take(slice(i, i + _SEARCH_BATCH_SIZE)))
                for i in range(0, len(children.word), _SEARCH_BATCH_SIZE)
            ]


class Edits(NamedTuple):
    """Candidate single edits: the source word or search index, the edited letter's index or -1, and the join key."""

    owner: np.ndarray
    letter: np.ndarray
    key: np.ndarray


def _compute_edit_keys(
    leaves: np.ndarray, hashes: np.ndarray, substitution_positions: np.ndarray
) -> np.ndarray:
    return mix64(
        mix64(hashes)
        + leaves
        + (substitution_positions + 1).astype(np.uint64) * GOLDEN_GAMMA
    )


def generate_index_edits(words: EncodedWords) -> Edits:
    """Generate each word's index entries: the unedited word to match deletions, and one per letter for substitutions."""
    leaves, (word_hashes, deletion_hashes), no_letter = (
        words.paths[NUM_LETTER_GROUPS],
        words.hashes,
        np.full(len(words), -1),
    )
    unedited = Edits(
        np.arange(len(words)),
        no_letter,
        _compute_edit_keys(leaves, word_hashes, no_letter),
    )
    keys = _compute_edit_keys(leaves[words.owners], deletion_hashes, words.places)
    substitutions = Edits(words.owners, np.arange(len(keys)), keys)
    return Edits._make(map(np.concatenate, zip(unedited, substitutions, strict=True)))


def generate_probe_edits(words: EncodedWords, leaf_searches: SearchFrontier) -> Edits:
    """Generate the edits that can reach each search's leaf by deleting or substituting a letter of its deficit group."""
    search_idx, letter_idx = words.letters_in(leaf_searches.word, leaf_searches.deficit)
    is_deletion = (
        (leaf_searches.deficit != BUDGET_UNSPENT)
        & (leaf_searches.surplus == BUDGET_UNSPENT)
    )[search_idx]
    # Deduplicate: deleting either of two identical adjacent letters gives the same word.
    is_distinct = (
        ~is_deletion
        | (words.places[letter_idx] == 0)
        | (words.letters[letter_idx] != words.letters[letter_idx - 1])
    )
    search_idx, letter_idx, positions = (
        search_idx[is_distinct],
        letter_idx[is_distinct],
        np.where(is_deletion, -1, words.places[letter_idx])[is_distinct],
    )
    return Edits(
        search_idx,
        letter_idx,
        _compute_edit_keys(
            leaf_searches.node[search_idx], words.hashes[1][letter_idx], positions
        ),
    )


class LeafIndex:
    """An index of the words in a trie's leaves. A leaf may hold many anagrams, so words are looked up by edit key."""

    def __init__(self, words: EncodedWords, index_edits: Edits):
        sort_order = np.argsort(index_edits.key)
        self._words = words
        self._owner = index_edits.owner[sort_order]
        self._letter = index_edits.letter[sort_order]
        self._keys, self._starts, self._counts = np.unique(
            index_edits.key[sort_order], return_index=True, return_counts=True
        )

    def verify(
        self, queries: EncodedWords, leaf_searches: SearchFrontier
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, leaf word) index pairs at edit distance exactly 1, verified letter by letter."""
        words = self._words
        probes = generate_probe_edits(queries, leaf_searches)
        key_idx = find(self._keys, probes.key)
        hits = np.flatnonzero(key_idx >= 0)
        counts = self._counts[key_idx[hits]]
        probe_idx = np.repeat(hits, counts)
        entry_idx = ranges(self._starts[key_idx[hits]], counts)
        # Matches within one leaf include self-matches and both orderings of each pair, so filter them by letter order.
        is_cross_leaf = leaf_searches.deficit[probes.owner[probe_idx]] != BUDGET_UNSPENT
        is_candidate = is_cross_leaf | (
            queries.letters[probes.letter[probe_idx]]
            < words.letters[self._letter[entry_idx]]
        )
        letter_idx = probes.letter[probe_idx[is_candidate]]
        entry_idx = entry_idx[is_candidate]

        query_idx = queries.owners[letter_idx]
        word_idx = self._owner[entry_idx]
        offsets = lengths_to_offsets(queries.lengths[query_idx] - 1)
        pair_idx = offsets_to_parent_indices(offsets)
        positions = np.arange(len(pair_idx)) - offsets[pair_idx]
        is_after_edit = positions >= queries.places[letter_idx][pair_idx]
        query_letters = queries.letters[
            queries.bounds[query_idx][pair_idx] + positions + is_after_edit
        ]
        word_letters = words.letters[
            words.bounds[word_idx][pair_idx]
            + positions
            + (is_after_edit & (self._letter[entry_idx] >= 0)[pair_idx])
        ]
        is_match = list_sums(query_letters != word_letters, offsets) == 0
        return query_idx[is_match], word_idx[is_match]
