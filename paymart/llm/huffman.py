"""Canonical length-limited Huffman codes over token ids."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from paymart.llm.arrays import lengths_to_offsets, find_run_offsets

# Capped because the decoding table has 2**bits entries.
MAX_CODE_LENGTH = 24


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits` using package-merge. Unused ids get length 0."""
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot have codes of at most {max_bits} bits (1 to {MAX_CODE_LENGTH})"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaf_weights = counts[used_ids]
    level_weights, leaf_masks = leaf_weights[:0], []
    for _ in range(max_bits):
        weights = np.concatenate(
            [leaf_weights, level_weights[:-1:2] + level_weights[1::2]]
        )
        sort_order = np.argsort(weights, kind="stable")
        level_weights = weights[sort_order]
        leaf_masks.append(sort_order < len(leaf_weights))
    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_masks):
        num_selected_leaves = int(is_leaf[:num_selected].sum())
        lengths[used_ids[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical Huffman code defined by each id's code length. Codes are ordered by length, then by id.

    Ids are encoded as a single bitstream, most significant bit first. The bit offset of every `block_ids`-th id is
    stored as a checkpoint, so that each block can be decoded independently.
    """

    lengths: np.ndarray
    block_ids: int = 256

    @cached_property
    def _width(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _ordered(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids in code order, and the number of `_width`-bit values prefixed by each code."""
        used_ids = np.flatnonzero(self.lengths)
        used_ids = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        return used_ids, 1 << (self._width - self.lengths[used_ids].astype(np.int64))

    @cached_property
    def codes(self) -> np.ndarray:
        """The code of each id, left-aligned in 64 bits."""
        ids, spans = self._ordered
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[ids] = lengths_to_offsets(spans)[:-1].astype(np.uint64) << (
            64 - self._width
        )
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, mapping the next `_width` bits to the id whose code is their prefix."""
        ids, spans = self._ordered
        return np.resize(np.repeat(ids.astype(np.int32), spans), 1 << self._width)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode `ids` and return the bitstream, padded to a byte boundary, and its checkpoints."""
        lengths = self.lengths.take(ids)
        if not lengths.all():
            raise ValueError("an id has no code")
        bit_offsets = lengths_to_offsets(lengths)
        starts = bit_offsets[:-1]
        first_code_idx = find_run_offsets(starts >> 5)[:-1]
        # Each sum packs the codes that start in one 32-bit word, including any bits that overflow into the next.
        packed = np.add.reduceat(
            self.codes.take(ids) >> (starts & 31).view(np.uint64), first_code_idx
        )
        words = np.append(packed >> 32, np.uint64(0))
        words[1:] |= packed & 0xFFFFFFFF
        return (
            words.astype(">u4").tobytes()[: (bit_offsets[-1] + 7) // 8],
            starts[:: self.block_ids].copy(),
        )

    def decode(
        self, bitstream: bytes, checkpoints: np.ndarray, count: int
    ) -> np.ndarray:
        """Decode the first `count` ids of the blocks at `checkpoints`. Each step decodes one id from every block."""
        words = np.frombuffer(bitstream + bytes(8 - len(bitstream) % 4), ">u4").astype(
            np.uint64
        )
        word_pairs = words[:-1] << 32 | words[1:]
        bit_offsets = np.array(checkpoints, np.int64)
        ids = np.empty((min(self.block_ids, count), len(bit_offsets)), np.int32)
        for step_ids in ids:
            lookahead = word_pairs.take(bit_offsets >> 5, mode="clip") << (
                bit_offsets & 31
            ).view(np.uint64)
            step_ids[:] = self._table.take(
                (lookahead >> (64 - self._width)).view(np.int64)
            )
            bit_offsets += self.lengths.take(step_ids)
        return ids.T.ravel()[:count]
