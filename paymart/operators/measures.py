"""Aggregate a fact table by any of its columns or dimension attributes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.operators.skew import skew_join
from paymart.operators.star import Star, unique_names

# Grouping by any of these keys barely reduces the fact table's row count.
_HIGH_CARDINALITY_KEYS = ("payment_intent_id", "transaction_id", "customer_id")


@dataclass(frozen=True)
class Slice:
    """The filters and grouping columns for a metric.

    `by` lists fact columns or dimension attributes to group by. `where` maps such columns to one or more allowed values.
    Rows with no match in a requested merchant, customer, method or date dimension are dropped unless `keep_unmatched` is set.
    """

    by: Sequence[str] = ()
    where: Mapping[str, object] = field(default_factory=dict)
    keep_unmatched: bool = False
    _also: tuple[tuple[str, object], ...] = ()

    @property
    def columns(self) -> list[str]:
        """The columns used for grouping or filtering."""
        return unique_names(self.by, self.where, dict(self._also))

    def per(self, *columns: str) -> Self:
        """Return a copy that also groups by `columns`."""
        return replace(self, by=unique_names(self.by, columns))

    def only(self, column: str, *values: object) -> Self:
        """Return a copy with an additional filter restricting `column` to `values`."""
        return replace(self, _also=(*self._also, (column, values)))

    def filter(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Apply only the filters defined on `columns`."""
        for name, allowed_values in (*self.where.items(), *self._also):
            if name in columns:
                df = df.where(F.col(name).isin(_as_list(allowed_values)))
        return df


ALL_FACTS = Slice()


def _as_list(value: object) -> list:
    return list(value) if isinstance(value, list | tuple | set) else [value]


class Measure(NamedTuple):
    """A multi-stage SQL aggregate: `partial` aggregates fact rows and `combine` merges the partial results.

    `ignores_copies` is true if duplicate rows do not affect the result.
    """

    reads: Sequence[str]
    partial: str
    combine: str
    ignores_copies: bool = False


_SUM_COUNTS_SQL = "coalesce(sum({}), 0)"


def row_count() -> Measure:
    """Return a measure that counts fact rows."""
    return Measure((), "count(*)", _SUM_COUNTS_SQL)


def count_where(column: str, condition: str) -> Measure:
    """Return a measure that counts rows where `column` satisfies a SQL condition such as ``<= 3``."""
    return Measure((column,), f"count_if({column} {condition})", _SUM_COUNTS_SQL)


def count_in(column: str, *values: str) -> Measure:
    """Return a measure that counts rows where `column` is in `values`."""
    return count_where(column, f"IN ({', '.join(map(repr, values))})")


def total(column: str) -> Measure:
    """Return a measure that sums `column`. The sum is null if there are no non-null values."""
    return Measure((column,), f"sum({column})", "sum({})")


def sum_for_status(column: str, status_column: str, status: str) -> Measure:
    """Return a measure that sums `column` over rows with the given status."""
    return Measure(
        (column, status_column),
        f"sum({column}) FILTER (WHERE {status_column} = {status!r})",
        "sum({})",
    )


def max_of(column: str) -> Measure:
    """Return a measure for the maximum of `column`."""
    return Measure((column,), f"max({column})", "max({})", ignores_copies=True)


def min_of(column: str) -> Measure:
    """Return a measure for the minimum of `column`."""
    return Measure((column,), f"min({column})", "min({})", ignores_copies=True)


def first_row(*columns: str) -> Measure:
    """Return a measure that selects the first row ordered by `columns`, as a struct of those columns."""
    return Measure(
        columns, f"min(struct({', '.join(columns)}))", "min({})", ignores_copies=True
    )


def distinct_sketch(column: str) -> Measure:
    """Return a HyperLogLog sketch measure over non-null values. Its 2^14 registers give a standard error of 0.8%."""
    # Hash values first because the sketch would otherwise ignore empty strings.
    hash_sql = f"IF({column} IS NULL, NULL, xxhash64({column}))"
    return Measure(
        (column,),
        f"hll_sketch_agg({hash_sql}, 14)",
        "hll_union_agg({})",
        ignores_copies=True,
    )


def roll_up(star: Star, fact: str, fact_slice: Slice, **measures: Measure) -> DataFrame:
    """Compute the named measures for each group in `fact_slice`. An ungrouped slice always returns one row.

    Facts are pre-aggregated by foreign key before any dimension join and re-aggregated after each one,
    so a hot merchant or transaction key contributes only a few partial aggregates to a join.
    High-cardinality groupings, such as by intent, still leave many rows per hot key, so those joins are salted.
    """
    fact_columns, edges = star.route(fact, fact_slice.columns)

    def get_grouping_columns(df: DataFrame, completed_joins: int) -> list[str]:
        required_columns = unique_names(
            fact_slice.by, (edge.key for edge in edges[completed_joins:])
        )
        return [name for name in required_columns if name in df.columns]

    input_columns = unique_names(
        fact_columns, *(measure.reads for measure in measures.values())
    )
    allow_duplicates = all(measure.ignores_copies for measure in measures.values())
    df = fact_slice.filter(
        star.joinable_rows(
            fact,
            input_columns,
            () if fact_slice.keep_unmatched else edges,
            allow_duplicates,
        ),
        fact_columns,
    )
    partial_exprs = [
        F.expr(f"{measure.partial} AS {name}") for name, measure in measures.items()
    ]
    totals = df.groupBy(*get_grouping_columns(df, 0)).agg(*partial_exprs)
    for completed_joins, edge in enumerate(edges, start=1):
        join_type = "left" if fact_slice.keep_unmatched else edge.how
        if salt_columns := [
            name
            for name in _HIGH_CARDINALITY_KEYS
            if name in totals.columns and name != edge.key
        ]:
            probe = star.scan(fact) if edge.key in fact_columns else None
            joined_df = skew_join(
                totals, star.lookup(edge), [edge.key], join_type, salt_columns[0], probe
            )
        else:
            joined_df = totals.join(star.lookup(edge), edge.key, join_type)
        combine_exprs = [
            F.expr(f"{measure.combine.format(name)} AS {name}")
            for name, measure in measures.items()
        ]
        totals = (
            fact_slice.filter(joined_df, edge.attributes)
            .groupBy(*get_grouping_columns(joined_df, completed_joins))
            .agg(*combine_exprs)
        )
    return totals


def select_slice_rows(
    star: Star, fact: str, fact_slice: Slice, *columns: str
) -> DataFrame:
    """Return a slice's fact rows with its grouping columns and `columns`, for aggregates that need row-level data."""
    df = star.select(
        fact, unique_names(fact_slice.columns, columns), fact_slice.keep_unmatched
    )
    return fact_slice.filter(df, df.columns).select(
        *unique_names(fact_slice.by, columns)
    )
