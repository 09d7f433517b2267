"""Deduplication helpers that select one row per key.

These use aggregations instead of window functions: with map-side partial aggregation, even a hot key
sends only one row per task into the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick_row_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_func: str,
    *extra_aggs: Column,
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    aggregated = df.groupBy(*key_cols).agg(
        F.expr(
            f"{agg_func}(struct({', '.join([*order_cols, *other_cols])})) AS _picked"
        ),
        *extra_aggs,
    )
    extra_cols = aggregated.columns[len(key_cols) + 1 :]
    return aggregated.selectExpr(
        *[name if name in key_cols else f"_picked.{name}" for name in df.columns],
        *extra_cols,
    )


def latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the latest row per key by `order_cols`, plus per-key `extra_aggs`. Remaining columns break ties."""
    return _pick_row_per_key(df, key_cols, order_cols, "max", *extra_aggs)


def earliest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the earliest row per key by `order_cols`, plus per-key `extra_aggs`. Remaining columns break ties."""
    return _pick_row_per_key(df, key_cols, order_cols, "min", *extra_aggs)


def drop_earliest_per_key(
    df: DataFrame, key_cols: Sequence[str], time_col: str, id_col: str
) -> DataFrame:
    """Drop the earliest row per key, ordered by `time_col` and then the unique `id_col`.

    The anti join uses `id_col` because the key columns may be skewed.
    """
    earliest = earliest_per_key(
        df.select(*key_cols, time_col, id_col), key_cols, [time_col, id_col]
    )
    return df.join(earliest.select(id_col), id_col, "left_anti").select(*df.columns)


def find_new_records(
    existing: DataFrame, incoming: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return `incoming` rows whose key is not in `existing`, deduplicated deterministically by key."""
    return (
        earliest_per_key(incoming, key_cols, [])
        .join(existing.select(*key_cols), list(key_cols), "left_anti")
        .select(*incoming.columns)
    )
