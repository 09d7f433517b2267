"""Vectorized tokenization of text columns, with 64-bit hashing of words and word n-grams."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paymart.llm.arrays import (
    lengths_to_offsets,
    list_sums,
    numbers,
    offsets_to_parent_indices,
    iter_batch_slices,
    ranges,
    whole,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Process texts in batches of roughly this size to keep intermediate arrays small.
SLICE_BYTES = 1 << 19

# An odd multiplier: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * byte_count) - 1 for byte_count in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which each output bit depends on all input bits."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def text_slices(
    texts: pa.Array | pa.ChunkedArray, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield column slices of roughly `target_bytes` each, without splitting any text."""
    return iter_batch_slices(
        numbers(pc.binary_length(texts).fill_null(0)) + 16, target_bytes
    )


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and their offsets. Nulls are treated as empty strings."""
    _, offsets_buffer, data = (
        texts := whole(texts.fill_null("").cast(pa.large_string()))
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build an Arrow string array from UTF-8 bytes and offsets (the inverse of `text_bytes`)."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded at the end."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def argsort_by_prefix(strings: pa.Array) -> np.ndarray:
    """Return indices that sort strings in approximate lexicographic order, using an eight-byte prefix."""
    data, offsets = text_bytes(strings)
    return np.argsort(_uint64_windows(data)[offsets[:-1]].byteswap(), kind="stable")


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span, reading it in eight-byte chunks."""
    windows = _uint64_windows(data)

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = windows[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return mix64(mix64(chunks) + remaining_bytes.astype(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_chunks(starts, ends - starts)
    long_spans = np.flatnonzero(ends - starts > 8)
    tail_counts = (ends[long_spans] - starts[long_spans] - 1) // 8
    positions = np.repeat(starts[long_spans], tail_counts) + 8 * ranges(
        np.ones_like(tail_counts), tail_counts
    )
    tail_hashes = hash_chunks(
        positions, np.repeat(ends[long_spans], tail_counts) - positions
    )
    hashes[long_spans] += list_sums(
        tail_hashes, lengths_to_offsets(tail_counts), np.uint64
    )
    return hashes


def hash_strings(strings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    data, offsets = text_bytes(strings)
    return hash_spans(data, offsets[:-1], offsets[1:])


class Words:
    """A batch of tokenized texts, with words indexed from 0 across the batch. Null texts have no words."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.byte_bounds = text_bytes(texts)
        self.solid = ~is_whitespace(self.data)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self.solid[1:] & self.solid[:-1]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(self.solid & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.solid & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return offsets_to_parent_indices(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self) -> pa.StringArray:
        """Return the words as an Arrow string array."""
        return string_array(
            self.data[self.solid], lengths_to_offsets(self.ends - self.starts)
        )

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of each window of `length` words that does not cross a text boundary."""
        return ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def window_hashes(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Return the rolling hash of each word window, in constant time per window regardless of length."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[starts + length] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words covered by at least one of the given word spans."""
        deltas = np.bincount(starts, minlength=len(self) + 1) - np.bincount(
            ends, minlength=len(self) + 1
        )
        return np.cumsum(deltas[:-1]) > 0

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums of the word hashes weighted by powers of an odd base, and those powers' modular inverses."""
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(
            self.hashes * np.cumprod(np.full(len(self), GOLDEN_GAMMA)),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.cumprod(
            np.full(len(self), pow(int(GOLDEN_GAMMA), -1, 1 << 64), np.uint64)
        )
