"""Star schema access for reports, including fact-to-dimension joins.

A report requests columns from a `Star` by name. It runs unchanged on a materialized warehouse
(`CuratedStar`) or directly on the operational tables (`DerivedStar`), in which case only the joins and
deduplication required for those columns are performed.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import cached_property
from typing import NamedTuple, Self

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart import schema
from paymart.functions.dates import in_date_range
from paymart.functions.fees import get_country_currency
from paymart.operators import dimensions, facts
from paymart.operators.facts import (
    ATTEMPTS,
    FACT_COLUMNS,
    REFUNDS,
    SETTLEMENTS,
    TRANSACTIONS,
)
from paymart.operators.skew import skew_join
from paymart.operators.versions import latest_per_key
from paymart.rules import REPORTING_CALENDAR
from paymart.sources.catalog import quoted
from paymart.sources.raw import RawZone, TableSource


class Edge(NamedTuple):
    """A many-to-one join from a fact table to `table`, and the attributes it provides."""

    table: str
    key: str
    how: str
    attributes: Sequence[str]


_MERCHANT_EDGE = Edge(
    "dim_merchant",
    "merchant_id",
    "inner",
    """merchant_name merchant_category merchant_city merchant_state merchant_country merchant_currency risk_tier
    onboarding_date is_active""".split(),
)
_CUSTOMER_EDGE = Edge(
    "dim_customer",
    "customer_id",
    "inner",
    ("customer_city", "customer_state", "customer_country", "customer_segment"),
)
_METHOD_EDGE = Edge(
    "dim_payment_method", "payment_method_id", "inner", ("method_name", "method_group")
)
_BANK_EDGE = Edge(
    "dim_bank", "bank_id", "left", ("bank_name", "bank_type", "bank_country")
)
_FAILURE_EDGE = Edge(
    "dim_failure_code",
    "failure_code",
    "left",
    ("failure_category", "failure_description", "is_retryable"),
)
_DATE_EDGE = Edge(
    "dim_date",
    "date_key",
    "inner",
    "full_date year quarter month month_name week_of_year day_of_week day_name is_weekend day_type".split(),
)
_INTENT_EDGE = Edge(
    schema.PAYMENT_INTENTS.name, "payment_intent_id", "left", ("intent_status",)
)
_TRANSACTION_EDGE = Edge(
    TRANSACTIONS, "transaction_id", "left", facts.INHERITED_BY_ATTEMPTS
)

# Order matters: a join key may come from an earlier join. Banks and failure codes are optional, hence left joins.
EDGES = {
    TRANSACTIONS: (
        _INTENT_EDGE,
        _CUSTOMER_EDGE,
        _MERCHANT_EDGE,
        _METHOD_EDGE,
        _BANK_EDGE,
        _DATE_EDGE,
    ),
    ATTEMPTS: (
        _TRANSACTION_EDGE,
        _CUSTOMER_EDGE,
        _MERCHANT_EDGE,
        _METHOD_EDGE,
        _BANK_EDGE,
        _FAILURE_EDGE,
        _DATE_EDGE,
    ),
    REFUNDS: (
        _TRANSACTION_EDGE,
        _CUSTOMER_EDGE,
        _MERCHANT_EDGE,
        _METHOD_EDGE,
        _BANK_EDGE,
        _DATE_EDGE,
    ),
    SETTLEMENTS: (_MERCHANT_EDGE, _DATE_EDGE),
}

DIMENSIONS = tuple(
    edge.table
    for edge in (
        _MERCHANT_EDGE,
        _CUSTOMER_EDGE,
        _METHOD_EDGE,
        _BANK_EDGE,
        _FAILURE_EDGE,
        _DATE_EDGE,
    )
)
FACTS = tuple(FACT_COLUMNS)
STAR_TABLES = (*DIMENSIONS, *FACTS)

# Attributes computed from a dimension's columns rather than stored.
_DERIVED_ATTRIBUTES = {
    "merchant_currency": lambda: get_country_currency("merchant_country"),
    "day_type": lambda: F.when(F.col("is_weekend"), "Weekend").otherwise("Weekday"),
}


def unique_names(*groups: Iterable[str]) -> list[str]:
    """Concatenate and deduplicate groups of names, preserving order."""
    return list(dict.fromkeys(name for group in groups for name in group))


class Star(ABC):
    """Base class for querying the six dimension tables and four fact tables."""

    spark: SparkSession

    @abstractmethod
    def scan(self, table: str) -> DataFrame:
        """Read the columns of `table` that are available without joins. The result may contain duplicates."""

    def rows(
        self, table: str, columns: Sequence[str], allow_duplicates: bool = False
    ) -> DataFrame:
        """Select `columns` from `scan`, with one row per ID unless `allow_duplicates` is set."""
        return self.scan(table).selectExpr(*columns)

    @abstractmethod
    def in_calendar(self, fact: str) -> tuple[str, Column]:
        """Return the name of the date column of `fact` and a predicate limiting it to the date dimension's range."""

    def joinable_rows(
        self,
        fact: str,
        columns: Sequence[str],
        inner_edges: Iterable[Edge],
        allow_duplicates: bool = False,
    ) -> DataFrame:
        """Return `rows`, pushing a date range filter down to the scan if `inner_edges` includes the date dimension."""
        if all(edge.table != _DATE_EDGE.table for edge in inner_edges):
            return self.rows(fact, columns, allow_duplicates)
        date_col, date_filter = self.in_calendar(fact)
        return (
            self.rows(fact, unique_names(columns, [date_col]), allow_duplicates)
            .where(date_filter)
            .selectExpr(*columns)
        )

    def table(self, name: str) -> DataFrame:
        """Return a complete dimension or fact table."""
        return (
            self.select(name, FACT_COLUMNS[name])
            if name in FACT_COLUMNS
            else self.scan(name)
        )

    def select(
        self, fact: str, columns: Sequence[str], keep_unmatched: bool = False
    ) -> DataFrame:
        """Select `columns` from a fact table and its dimensions, returning one row per fact.

        Rows with no match in a requested inner-joined dimension are dropped unless `keep_unmatched` is set.
        """
        id_col = FACT_COLUMNS[fact][0]
        fact_cols, edges = self.route(fact, columns)
        df = self.joinable_rows(
            fact, unique_names([id_col], fact_cols), () if keep_unmatched else edges
        )
        for edge in edges:
            probe = self.scan(fact) if edge.key in fact_cols else None
            how = "left" if keep_unmatched else edge.how
            df = skew_join(df, self.lookup(edge), [edge.key], how, id_col, probe)
        return df.selectExpr(*columns)

    def with_transactions(
        self,
        fact: str,
        fact_cols: list[str],
        transaction_cols: list[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join attempts or refunds to their transactions. `fact_cols` must include the fact and transaction IDs."""
        transactions = self.rows(TRANSACTIONS, ["transaction_id", *transaction_cols])
        probe = None if how == "right" else self.scan(fact)
        return skew_join(
            self.rows(fact, fact_cols),
            transactions,
            ["transaction_id"],
            how,
            FACT_COLUMNS[fact][0],
            probe,
        )

    def route(self, fact: str, columns: Sequence[str]) -> tuple[list[str], list[Edge]]:
        """Resolve `columns` to the required fact table columns and edges, in join order."""
        stored_cols = self.scan(fact).columns
        required_cols, edges = unique_names(columns), []
        for edge in reversed(EDGES[fact]):
            lookup_cols = [
                name
                for name in required_cols
                if name in edge.attributes and name not in stored_cols
            ]
            if lookup_cols:
                edges.insert(0, edge._replace(attributes=lookup_cols))
                required_cols = unique_names(
                    (name for name in required_cols if name not in lookup_cols),
                    [edge.key],
                )
        if missing_cols := [name for name in required_cols if name not in stored_cols]:
            raise ValueError(
                f"neither {fact} nor its dimensions have {', '.join(missing_cols)}"
            )
        return required_cols, edges

    def lookup(self, edge: Edge) -> DataFrame:
        """Select the join key and attributes from an edge's lookup table."""
        attributes = [
            (
                _DERIVED_ATTRIBUTES[name]().alias(name)
                if name in _DERIVED_ATTRIBUTES
                else name
            )
            for name in edge.attributes
        ]
        return self.scan(edge.table).select(edge.key, *attributes)

    @contextmanager
    def shared(self) -> Iterator[Self]:
        """Provide a context in which multiple reports can reuse intermediate results. No-op by default."""
        yield self


class CuratedStar(Star):
    """Star schema backed by materialized warehouse tables registered in the catalog."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database

    def scan(self, table: str) -> DataFrame:
        return self.spark.table(quoted(self.database, table))

    @cached_property
    def _calendar_keys(self) -> tuple[int, int]:
        return (
            self.scan(_DATE_EDGE.table)
            .agg(F.min("date_key"), F.max("date_key"))
            .first()
        )

    def in_calendar(self, fact: str) -> tuple[str, Column]:
        return "date_key", F.col("date_key").between(*self._calendar_keys)


class DerivedStar(Star):
    """Star schema computed on demand from the operational tables.

    Attempts are deduplicated, and only the most recently updated record of each refund is kept.
    """

    _DERIVATIONS = {
        "dim_merchant": (schema.MERCHANTS, dimensions.dim_merchant),
        "dim_customer": (schema.CUSTOMERS, dimensions.dim_customer),
        "dim_payment_method": (schema.PAYMENT_METHODS, dimensions.dim_payment_method),
        "dim_bank": (schema.BANKS, dimensions.dim_bank),
        "dim_failure_code": (schema.FAILURE_CODES, dimensions.dim_failure_code),
        _INTENT_EDGE.table: (schema.PAYMENT_INTENTS, lambda intents: intents),
        TRANSACTIONS: (schema.PAYMENT_TRANSACTIONS, facts.timed_transactions),
        ATTEMPTS: (schema.PAYMENT_ATTEMPTS, facts.timed_attempts),
        REFUNDS: (schema.REFUNDS, facts.timed_refunds),
        SETTLEMENTS: (schema.SETTLEMENTS, facts.timed_settlements),
    }

    _TIMESTAMPS = {
        TRANSACTIONS: "transaction_timestamp",
        ATTEMPTS: "attempted_at",
        REFUNDS: "refund_timestamp",
    }

    def __init__(
        self, source: TableSource, calendar: tuple[date, date] = REPORTING_CALENDAR
    ):
        self.spark = source.spark
        self.source = source
        self.calendar = calendar
        self._scans: dict[str, DataFrame] = {}
        self._shared: dict[str, DataFrame] = {}

    def scan(self, table: str) -> DataFrame:
        if table not in self._scans:
            if table == _DATE_EDGE.table:
                self._scans[table] = dimensions.dim_date(self.spark, *self.calendar)
            else:
                source_table, transform = self._DERIVATIONS[table]
                self._scans[table] = transform(self.source.read(source_table))
        return self._scans[table]

    def rows(
        self, table: str, columns: Sequence[str], allow_duplicates: bool = False
    ) -> DataFrame:
        df = self.scan(table)
        if table in self._shared:
            df = self._shared[table]
        elif table == ATTEMPTS and not allow_duplicates:
            df = df.selectExpr(*unique_names(["attempt_id"], columns)).distinct()
        elif table == REFUNDS:
            df = latest_per_key(
                df.selectExpr(*unique_names(["refund_id", "updated_at"], columns)),
                ["refund_id"],
                ["updated_at"],
            )
        return df.selectExpr(*columns)

    def table(self, name: str) -> DataFrame:
        """Return a complete table. Facts joined to a parent are shuffled once, with derived columns added afterwards."""
        if name not in (TRANSACTIONS, ATTEMPTS) or name in self._shared:
            return super().table(name)
        (source_table, transform), columns = self._DERIVATIONS[name], FACT_COLUMNS[name]
        fact_cols, (edge,) = self.route(name, columns)
        df = self.scan(name).select(
            [column for column in fact_cols if column in source_table.columns]
        )
        joined = skew_join(
            df,
            self.lookup(edge),
            [edge.key],
            edge.how,
            columns[0],
            distinct=name == ATTEMPTS,
        )
        return transform(joined).select(columns)

    def in_calendar(self, fact: str) -> tuple[str, Column]:
        if fact == SETTLEMENTS:
            return "settlement_date", F.col("settlement_date").between(*self.calendar)
        return self._TIMESTAMPS[fact], in_date_range(
            self._TIMESTAMPS[fact], *self.calendar
        )

    @contextmanager
    def shared(self) -> Iterator[Self]:
        """Cache deduplicated attempts and the latest refund records until exit. Lost cache blocks are recomputed."""
        self._shared = {
            table: self.rows(
                table, self.scan(table).drop("created_at").columns
            ).persist(StorageLevel.MEMORY_AND_DISK)
            for table in (ATTEMPTS, REFUNDS)
        }
        try:
            yield self
        finally:
            while self._shared:
                self._shared.popitem()[1].unpersist()


def load_star(
    spark: SparkSession, data_dir: str, calendar: tuple[date, date] = REPORTING_CALENDAR
) -> DerivedStar:
    """Create a `DerivedStar` over the operational tables in `data_dir`."""
    return DerivedStar(RawZone(spark, data_dir), calendar)
