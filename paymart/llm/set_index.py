"""Index-level and answer-level skipping for the Jaccard join.

Both follow Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join" (VLDB 2017).
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from paymart.llm.arrays import (
    find,
    from_list_array,
    list_sums,
    numbers,
    offsets_to_parent_indices,
    iter_batch_slices,
    ranges,
    find_run_offsets,
)

_PAIRS_PER_BATCH = 1 << 19
_SIZE_LIMIT = 1 << 36


def probe_posting_lists(
    list_ids: np.ndarray,
    sizes: np.ndarray,
    max_match_sizes: np.ndarray,
    is_indexed: np.ndarray,
    is_probe: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (probe, indexed) entry pairs that share a posting list and pass the position filter.

    The indexed set is never larger than the probe set. `max_match_sizes` is the largest set size that each entry's set
    can still match from the entry's position onwards, so it decreases with position. Each posting list is split into
    blocks by set size, ordered by position. A probe skips blocks of oversized sets, and stops scanning any other block
    at the first entry that fails the position filter.
    """
    list_ids = np.unique(list_ids, return_inverse=True)[1]
    entries = np.flatnonzero(is_indexed & (max_match_sizes >= sizes))
    entries = entries[
        np.lexsort((-max_match_sizes[entries], sizes[entries], list_ids[entries]))
    ]
    block_offsets = find_run_offsets(list_ids[entries], sizes[entries])
    block_keys = (list_ids * _SIZE_LIMIT + sizes)[entries[block_offsets[:-1]]]
    entry_keys = (
        offsets_to_parent_indices(block_offsets).astype(np.int64) * _SIZE_LIMIT
        - max_match_sizes[entries]
    )

    probes = np.flatnonzero(is_probe)
    starts = np.searchsorted(block_keys, list_ids[probes] * _SIZE_LIMIT)
    ends = np.searchsorted(
        block_keys,
        (list_ids * _SIZE_LIMIT + np.minimum(sizes, max_match_sizes))[probes],
        "right",
    )
    for batch in iter_batch_slices(
        block_offsets[ends] - block_offsets[starts], _PAIRS_PER_BATCH
    ):
        block_ids = ranges(starts[batch], ends[batch] - starts[batch])
        block_probes = np.repeat(probes[batch], ends[batch] - starts[batch])
        n_matches = (
            np.searchsorted(
                entry_keys, block_ids * _SIZE_LIMIT - sizes[block_probes], "right"
            )
            - block_offsets[block_ids]
        )
        yield np.repeat(block_probes, n_matches), entries[
            ranges(block_offsets[block_ids], n_matches)
        ]


class SetGroup:
    """A group of similar sets, delta-encoded as additions to and removals from one reference set, the leader."""

    def __init__(self, leader: pa.Array, members: pa.StructArray):
        self.leader = numbers(leader)
        self.digests = members.field("digest")
        self.ids, self.sizes, self.copies = (
            numbers(members.field(name)) for name in ("set_id", "size", "copies")
        )
        self.added = from_list_array(members.field("added"))
        self.removed = from_list_array(members.field("removed"))

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted elements and an element-by-member membership matrix, with a last row for unknown elements."""
        elements = np.unique(np.concatenate([self.leader, self.added[0]]))
        membership = np.zeros((len(elements) + 1, len(self.ids)), bool)
        membership[find(elements, self.leader)] = True
        for (delta, offsets), is_present in ((self.added, True), (self.removed, False)):
            membership[find(elements, delta), offsets_to_parent_indices(offsets)] = (
                is_present
            )
        return elements, membership

    def overlaps(self, other: "SetGroup") -> np.ndarray:
        """Return the intersection size of each member of `other` (rows) with each member of this group (columns).

        Only the leader of `other` is looked up in full. The results for its members are computed incrementally from
        the leader's result and their small deltas.
        """
        elements, membership = self._index
        added_overlap, removed_overlap = (
            list_sums(membership[find(elements, delta)], offsets, np.int32)
            for delta, offsets in (other.added, other.removed)
        )
        return (
            membership[find(elements, other.leader)].sum(axis=0)
            + added_overlap
            - removed_overlap
        )
