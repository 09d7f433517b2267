"""A DataFrame-backed Bloom filter for pre-filtering a large table by a key set that is too large to broadcast.

Like Parquet, it uses a split-block design (Putze, Sanders and Singler, 2007): each key hashes to a block of eight words
and sets one bit in each. Blocks are stored as rows, so building the filter is one aggregation and probing it is a
broadcast semi-join that stays in whole-stage codegen. It uses two bytes per key, versus about 50 for the key itself.
"""

import math
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Gives a false positive rate of about 0.1%.
BITS_PER_KEY = 16

# Below this, the false positive rate reaches about a third and the filter is not worth broadcasting.
MIN_BITS_PER_KEY = 4

# Caps the bitset broadcast to each executor at 128 MB.
MAX_BLOCKS = 2**21

_WORD_COLUMNS = [f"_word{i}" for i in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)


class BloomFilter(NamedTuple):
    """A Bloom filter with `block_count` blocks, of which only the non-empty ones are stored."""

    blocks: DataFrame
    block_count: int
    key_types: dict[str, str]

    @classmethod
    def of(cls, keys: DataFrame, count: int) -> Self | None:
        """Build a filter for about `count` distinct `keys`, or return None if there are too many for the size limit.

        Keys may be composite. An inaccurate count can raise the false positive rate but never causes false negatives.
        """
        if count * MIN_BITS_PER_KEY > MAX_BLOCKS * _BLOCK_BITS:
            return None
        block_count = min(
            max(math.ceil(count * BITS_PER_KEY / _BLOCK_BITS), 1), MAX_BLOCKS
        )
        block_index, masks = _place(dict(keys.dtypes), block_count)
        words = (
            F.bit_or(mask).alias(word)
            for word, mask in zip(_WORD_COLUMNS, masks, strict=True)
        )
        return cls(
            keys.dropna().groupBy(block_index.alias("_block")).agg(*words),
            block_count,
            dict(keys.dtypes),
        )

    def admit(self, rows: DataFrame) -> DataFrame:
        """Return all `rows` whose key is in the filter, plus any false positives, without shuffling them."""
        block_index, masks = _place(self.key_types, self.block_count)
        bit_checks = [
            F.col(word).bitwiseAND(mask) != 0
            for word, mask in zip(_WORD_COLUMNS, masks, strict=True)
        ]
        return rows.join(
            F.broadcast(self.blocks),
            [block_index == F.col("_block"), *bit_checks],
            "left_semi",
        )


def _place(key_types: dict[str, str], block_count: int) -> tuple[Column, list[Column]]:
    """Return expressions for a key's block index and its bitmask for each word."""
    key_sql = ", ".join(
        f"TRY_CAST(`{name}` AS {dtype})" for name, dtype in key_types.items()
    )
    shifts = (
        f"int(shiftright(xxhash64(xxhash64({key_sql})), {6 * i}) & 63)"
        for i in range(len(_WORD_COLUMNS))
    )
    return F.expr(f"pmod(xxhash64({key_sql}), {block_count})"), [
        F.expr(f"shiftleft(1L, {shift})") for shift in shifts
    ]
