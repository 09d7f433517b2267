"""Helpers for combining and sampling DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paymart.sources import workspace


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_on_keys(dfs: Iterable[DataFrame], key_cols: Sequence[str] = ()) -> DataFrame:
    """Merge DataFrames that are each unique on `key_cols`, like a null-safe full outer join."""
    combined = union_by_name(dfs)
    return combined.groupBy(*key_cols).agg(
        *[
            F.expr(f"max({name}) AS {name}")
            for name in combined.columns
            if name not in key_cols
        ]
    )


def extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    """Return the schema of `df` with the columns in `columns_ddl` appended."""
    return StructType([*df.schema, *StructType.fromDDL(columns_ddl)])


def sample_rows(df: DataFrame, n: int, row_count: int) -> DataFrame:
    """Sample `n` of the `row_count` rows in `df`. Downsampling first keeps each task from returning its own top `n`."""
    return (
        df.sample(min(1.0, 64 * n / max(row_count, 1)), seed=1)
        .orderBy(F.rand(seed=2))
        .limit(n)
    )


def with_totals(df: DataFrame, **totals: Column) -> DataFrame:
    """Add global aggregates to every row without shuffling the data into a single window partition."""
    checkpointed = workspace.checkpoint(df)
    return checkpointed.withColumns(
        {name: checkpointed.select(total).scalar() for name, total in totals.items()}
    )
