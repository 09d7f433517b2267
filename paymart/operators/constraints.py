"""Queries that find rows violating the constraints declared in `paymart.schema`.

As in SQL, nulls pass every constraint except ``required``.
"""

from collections.abc import Iterable, Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.functions.dates import timestamp_ntz_literal
from paymart.operators.frames import union_by_name
from paymart.operators.lookups import MAX_BROADCAST_KEYS
from paymart.operators.skew import fits_broadcast, skew_join
from paymart.schema import LOAD_TIME, OPERATIONAL_TABLES, PAYMENT_TABLES, Field, Table
from paymart.session import create_local_dataframe
from paymart.sources import workspace
from paymart.sources.raw import TableSource


def row_key(table: Table) -> Column:
    """Return the primary key as a single `row_key` column, joining composite key parts with slashes."""
    return (
        F.col(table.key[0]) if len(table.key) == 1 else F.concat_ws("/", *table.key)
    ).alias("row_key")


def column_default(field: Field, load_time: datetime) -> Column:
    """Return the default value for a column missing from the input."""
    return (
        timestamp_ntz_literal(load_time)
        if field.default is LOAD_TIME
        else F.lit(field.default)
    ).cast(field.type)


def apply_defaults(df: DataFrame, table: Table, load_time: datetime) -> DataFrame:
    """Conform `df` to the table schema. Missing columns get their defaults; explicit nulls are preserved."""

    def resolve_column(field: Field) -> Column:
        return (
            F.col(field.name).cast(field.type)
            if field.name in df.columns
            else column_default(field, load_time)
        )

    return df.select(
        *[resolve_column(field).alias(field.name) for field in table.fields]
    )


def _violation_conditions(field: Field, actual_type: str) -> Iterator[tuple[str, str]]:
    """Yield the name and SQL violation condition of each rule on a column."""
    value_sql = field.name
    if field.required:
        yield "required", f"{value_sql} IS NULL"
    if actual_type != field.type:
        value_sql = f"try_cast({field.name} AS {field.type})"
        yield "wrong_type", f"{field.name} IS NOT NULL AND {value_sql} IS NULL"
    if field.max_length:
        yield "too_long", f"length({value_sql}) > {field.max_length}"
    if field.allowed:
        yield "not_allowed", f"{value_sql} NOT IN ({', '.join(map(repr, field.allowed))})"
    if field.bound:
        yield "out_of_range", f"NOT {value_sql} {field.bound}"


def column_rule_violations(df: DataFrame, table: Table) -> Column:
    """Return an array of ``column:rule`` entries for a row's length, required, enum, range and type violations.

    The array is null for valid rows. All rules are evaluated in one generated function, in a single scan.
    """
    dtypes = dict(df.dtypes)
    violation_exprs = [
        f"IF({condition}, '{field.name}:{rule}', NULL)"
        for field in table.fields
        for rule, condition in _violation_conditions(field, dtypes[field.name])
    ]
    return F.expr(
        f"split(nullif(concat_ws(' ', {', '.join(violation_exprs)}), ''), ' ')"
    )


def find_orphans(df: DataFrame, table: Table, source: TableSource) -> DataFrame:
    """Return `row_key`, `column_name` and `missing_value` for each foreign key in `df` with no parent in `source`.

    Keys referencing broadcastable parents are checked in one scan. Each large parent needs its own column scan and join.
    """
    parent_keys = {}
    for foreign_key in table.foreign_keys:
        parent = OPERATIONAL_TABLES[foreign_key.parent]
        parent_keys[foreign_key.name] = source.read(parent).selectExpr(
            f"{parent.key[0]} AS {foreign_key.name}"
        )
    broadcast_cols = [
        name for name, keys in parent_keys.items() if fits_broadcast(keys)
    ]
    violations = []
    if broadcast_cols:
        flagged = df.select(row_key(table), *broadcast_cols)
        for name in broadcast_cols:
            flagged = flagged.join(
                parent_keys[name].selectExpr(name, f"true AS has_{name}"), name, "left"
            )
        stack_args = ", ".join(
            f"'{name}', IF(has_{name}, NULL, {name})" for name in broadcast_cols
        )
        unpivoted = flagged.selectExpr(
            "row_key",
            f"stack({len(broadcast_cols)}, {stack_args}) AS (column_name, missing_value)",
        )
        violations.append(unpivoted.dropna(subset="missing_value"))
    for name in (name for name in parent_keys if name not in broadcast_cols):
        child_rows = df.select(row_key(table), name).dropna(subset=name)
        orphans = skew_join(
            child_rows, parent_keys[name], [name], "left_anti", "row_key"
        )
        violations.append(
            orphans.selectExpr(
                "row_key", f"'{name}' AS column_name", f"{name} AS missing_value"
            )
        )
    return union_by_name(violations)


def check_column_rules(
    source: TableSource, tables: Iterable[Table] = PAYMENT_TABLES
) -> DataFrame:
    """Return one row per table, row key, column and violated column rule."""

    def find_violations(table: Table) -> DataFrame:
        df = source.read(table)
        violation = F.explode(column_rule_violations(df, table)).alias("finding")
        return df.select(
            F.lit(table.name).alias("table_name"), row_key(table), violation
        )

    split_exprs = [
        "split_part(finding, ':', 1) AS column_name",
        "split_part(finding, ':', 2) AS rule",
    ]
    return (
        union_by_name(map(find_violations, tables))
        .distinct()
        .selectExpr("table_name", "row_key", *split_exprs)
    )


def check_foreign_keys(
    source: TableSource, tables: Iterable[Table] = PAYMENT_TABLES
) -> DataFrame:
    """Return one row per table, row key and foreign key with no matching parent row."""
    violations = [
        find_orphans(source.read(table), table, source).withColumn(
            "table_name", F.lit(table.name)
        )
        for table in tables
        if table.foreign_keys
    ]
    empty_df = create_local_dataframe(
        source.spark,
        [],
        "table_name string, row_key string, column_name string, missing_value string",
    )
    return union_by_name([empty_df, *violations]).distinct()


def check_primary_keys(
    source: TableSource, tables: Iterable[Table] = PAYMENT_TABLES
) -> DataFrame:
    """Return one row per duplicate primary key. `distinct_rows` is 1 if its rows are exact duplicates.

    Keys are counted first. Full rows are compared only in tables with duplicate keys and, when those keys
    are few enough to broadcast, only for those keys.
    """
    keyed_dfs = {
        table.name: source.read(table).select(
            F.lit(table.name).alias("table_name"), row_key(table), "*"
        )
        for table in tables
    }
    key_cols = ["table_name", "row_key"]
    counts = (
        union_by_name(df.select(*key_cols) for df in keyed_dfs.values())
        .groupBy(*key_cols)
        .count()
    )
    duplicate_keys = workspace.checkpoint(counts.where("count > 1").select(*key_cols))

    violations = [
        create_local_dataframe(
            source.spark,
            [],
            "table_name string, row_key string, row_count long, distinct_rows long",
        )
    ]
    for name, key_count in duplicate_keys.groupBy("table_name").count().collect():
        df = keyed_dfs[name]
        if key_count <= MAX_BROADCAST_KEYS:
            keys = duplicate_keys.where(F.col("table_name") == name).selectExpr(
                "row_key AS repeated_key"
            )
            df = df.join(
                F.broadcast(keys), F.expr("row_key <=> repeated_key"), "left_semi"
            )
        row_counts = df.groupBy(*df.columns).count()
        violations.append(
            row_counts.groupBy(*key_cols).agg(
                F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows")
            )
        )
    return union_by_name(violations).where("row_count > 1")
