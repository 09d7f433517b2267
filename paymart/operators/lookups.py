"""Look up a batch's keys in a large table without shuffling the full table."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.operators.bloom import BloomFilter
from paymart.operators.skew import fits_broadcast

# Roughly tens of megabytes of IDs.
MAX_BROADCAST_KEYS = 1_000_000

_MAX_KEY_RANGES = 32
_PREFIX_LENGTHS = (*range(9), 12, 16, 24)


def having_keys(rows: DataFrame, keys: DataFrame, at_most: int) -> DataFrame:
    """Semi-join `rows` to `keys`. `at_most` is the caller's upper bound on the number of keys.

    Small key sets are broadcast to avoid a shuffle. Larger sets use a regular join, with a Bloom filter applied
    first so that only likely matches are shuffled.
    """
    if at_most > MAX_BROADCAST_KEYS:
        rows = probably_having_keys(rows, keys, at_most)
    return rows.join(
        _prepare_join_keys(keys, at_most), keys.columns, "left_semi"
    ).select(*rows.columns)


def probably_having_keys(rows: DataFrame, keys: DataFrame, count: int) -> DataFrame:
    """Filter `rows` with a Bloom filter sized for about `count` keys. The result may include false positives.

    Return all rows if there are too many keys for the filter's size limit.
    """
    bloom_filter = BloomFilter.of(keys, count)
    return rows if bloom_filter is None else bloom_filter.admit(rows)


def exclude_keys(rows: DataFrame, keys: DataFrame, at_most: int) -> DataFrame:
    """Anti-join `rows` to `keys`, returning the complement of `having_keys`."""
    return rows.join(
        _prepare_join_keys(keys, at_most), keys.columns, "left_anti"
    ).select(*rows.columns)


def _prepare_join_keys(keys: DataFrame, at_most: int) -> DataFrame:
    return F.broadcast(keys) if at_most <= MAX_BROADCAST_KEYS else keys.distinct()


def compute_key_ranges(keys: DataFrame) -> tuple[list[tuple[str, str]], int]:
    """Return a short, sorted list of inclusive ranges covering a string column's values, and the row count.

    Keys are grouped by the longest prefix that keeps the number of groups small, so consecutive IDs form a
    narrow range and an outlier gets its own range.
    """
    (key,) = keys.columns
    prefix_exprs = [
        f"left({key}, length({key}) - {suffix_length})"
        for suffix_length in _PREFIX_LENGTHS
    ] + ["''"]
    key_count, *prefix_counts = keys.selectExpr(
        "count(*)",
        *(f"approx_count_distinct({prefix_expr}, 0.2)" for prefix_expr in prefix_exprs),
    ).first()
    prefix_expr = next(
        prefix_expr
        for prefix_expr, prefix_count in zip(prefix_exprs, prefix_counts, strict=True)
        if prefix_count <= _MAX_KEY_RANGES
    )
    ranges_df = (
        keys.groupBy(F.expr(prefix_expr).alias("stem"))
        .agg(F.min(key), F.max(key))
        .drop("stem")
    )
    return sorted(map(tuple, ranges_df.collect())), key_count


def _in_ranges(key: str, ranges: list[tuple[str, str]]) -> Column:
    """Build a binary search tree of comparisons that checks whether `key` falls in any of the sorted `ranges`."""
    in_bounds = F.col(key).between(
        ranges[0][0], max(upper_bound for _, upper_bound in ranges)
    )
    mid = len(ranges) // 2
    return (
        in_bounds & (_in_ranges(key, ranges[:mid]) | _in_ranges(key, ranges[mid:]))
        if mid
        else in_bounds
    )


def prefilter_for_join(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prune `table` with inexpensive filters, retaining every row that could join to `batch` on `key`.

    When IDs increase over time, a batch's keys fall in a few ranges, and filtering on them lets Parquet skip other
    row groups. For any ID distribution, rows are then filtered exactly if the batch's keys can be broadcast,
    or approximately with a Bloom filter otherwise. A table small enough to broadcast is returned unchanged.
    """
    if fits_broadcast(table):
        return table
    keys = batch.select(key).dropna()
    ranges, key_count = compute_key_ranges(keys)
    if not ranges:
        return table.limit(0)
    pruned_df = table.where(_in_ranges(key, ranges))
    return (having_keys if key_count <= MAX_BROADCAST_KEYS else probably_having_keys)(
        pruned_df, keys, key_count
    )


def range_index(
    key: Column, boundaries: Sequence[str] | Sequence[int], key_type: str
) -> Column:
    """Count the ascending `boundaries` that are less than or equal to `key`, using binary search."""
    boundary_array = F.from_json(
        F.lit(json.dumps(list(boundaries))), f"array<{key_type}>"
    )
    steps = F.expr(
        f"array({', '.join(str(1 << power) for power in range(len(boundaries).bit_length(), -1, -1))})"
    )

    def advance_search(count: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, count + step - 1) <= key, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance_search) if boundaries else F.lit(0)
