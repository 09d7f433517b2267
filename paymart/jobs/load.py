"""Load operational tables while enforcing database-style constraints."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.operators.audits import check_single_success
from paymart.operators.constraints import (
    apply_defaults,
    column_rule_violations,
    column_default,
    find_orphans,
    row_key,
)
from paymart.operators.frames import union_by_name
from paymart.operators.skew import skew_join
from paymart.operators.versions import find_new_records, latest_per_key
from paymart.schema import (
    OPERATIONAL_TABLES,
    PAYMENT_TABLES,
    PAYMENT_TRANSACTIONS,
    Table,
    group_by_dependency_level,
)
from paymart.session import map_concurrently, create_local_dataframe
from paymart.sources.jdbc import Database
from paymart.sources.partitioned import PartitionedTable
from paymart.sources.raw import RawZone, TableSource
from paymart.sources.workspace import Materializer, checkpoint, scratch_tables


@dataclass(frozen=True)
class ValidatedStore:
    """A directory of tables that satisfy all declared constraints, each with a quarantine for rejected rows.

    Valid and rejected rows are partitions of ``<folder>/<table>`` produced by one staged write, so a failed write
    changes neither. The store can be used as the source of any other job.
    """

    spark: SparkSession
    folder: str

    def has(self, table: Table) -> bool:
        """Return whether the table has any loaded or rejected rows."""
        return bool(self._stored(table).partitions())

    def read(self, table: Table) -> DataFrame:
        """Return the rows that passed validation."""
        return self._stored(table).read({("loaded",)}).select(*table.columns)

    def quarantine(self, table: Table) -> DataFrame:
        """Return the rejected rows, with `broken_rules` as an array of ``column:rule``."""
        return (
            self._stored(table)
            .read({("rejected",)})
            .select(*table.columns, "broken_rules")
        )

    def load(
        self, source: TableSource, tables: Iterable[Table] = PAYMENT_TABLES
    ) -> DataFrame:
        """Overwrite `tables` with valid rows from `source` in dependency order and return reconciliation counts.

        Rows are deduplicated by primary key, keeping the most recently updated. A row is rejected if it violates a
        column rule, if its parent is missing or was rejected, or if it is a duplicate success for its payment intent.
        Invalid rows are not repaired. The source is read several times, so extract a live database first.
        """
        tables = list(tables)
        with scratch_tables(self.spark) as materialize:
            deduped_dfs = map_concurrently(
                self.spark,
                lambda table: _deduplicate_by_key(source, table, materialize),
                tables,
            )
            table_dfs = dict(zip(tables, deduped_dfs, strict=True))
            for level in group_by_dependency_level(tables):
                map_concurrently(
                    self.spark,
                    lambda table: self._load_table(
                        table, table_dfs[table], materialize
                    ),
                    level,
                )
        return union_by_name(map(self._account, tables))

    def _stored(self, table: Table) -> PartitionedTable:
        schema = f"{table.ddl}, source_rows bigint, broken_rules array<string>, verdict string"
        return PartitionedTable(
            self.spark, f"{self.folder}/{table.name}", schema, ["verdict"]
        )

    def _load_table(
        self, table: Table, df: DataFrame, materialize: Materializer
    ) -> None:
        """Validate and write one table, checking cross-row constraints on keys only and joining violations back.

        Violations are materialized first so the planner knows their size and, if small, avoids shuffling full rows.
        """
        checked_df = df.select(
            "*", row_key(table), column_rule_violations(df, table).alias("broken_rules")
        )
        if table.foreign_keys:
            checked_df = _with_rule_violations(
                checked_df, materialize(self._missing_parents(table, df)), "row_key"
            )
        if table == PAYMENT_TRANSACTIONS:
            first_success_df = check_single_success(
                checked_df.where("broken_rules IS NULL")
            ).selectExpr(
                "payment_intent_id",
                "first_transaction_id",
                "array('transaction_status:second_success') AS found",
            )
            is_duplicate_success = "broken_rules IS NULL AND transaction_status = 'SUCCESS' AND row_key <> first_transaction_id"
            checked_df = _with_rule_violations(
                checked_df,
                materialize(first_success_df),
                "payment_intent_id",
                is_duplicate_success,
                probe=df,
            )
        load_status = F.when(F.isnull("broken_rules"), "loaded").otherwise("rejected")
        self._stored(table).replace(checked_df.withColumn("verdict", load_status))

    def _missing_parents(self, table: Table, df: DataFrame) -> DataFrame:
        violations_df = find_orphans(df, table, self).selectExpr(
            "row_key", "column_name || ':missing_parent' AS rule"
        )
        return violations_df.groupBy("row_key").agg(
            F.sort_array(F.collect_set("rule")).alias("found")
        )

    def _account(self, table: Table) -> DataFrame:
        written_df = self._stored(table).read()
        return written_df.selectExpr(
            f"'{table.name}' AS table_name",
            "coalesce(sum(source_rows), 0) AS read_rows",
            "coalesce(sum(source_rows - 1), 0) AS repeated_rows",
            "count_if(verdict = 'rejected') AS rejected_rows",
            "count_if(verdict = 'loaded') AS loaded_rows",
        )


def _deduplicate_by_key(
    source: TableSource, table: Table, materialize: Materializer
) -> DataFrame:
    """Return the latest row per key with a `source_rows` count. Full rows are shuffled only if duplicates exist."""
    df = source.read(table).select(*table.columns)
    if df.groupBy(*table.key).count().where("count > 1").isEmpty():
        return df.selectExpr("*", "1L AS source_rows")
    version_columns = ["updated_at"] if "updated_at" in table.columns else []
    return materialize(
        latest_per_key(
            df, table.key, version_columns, F.count("*").alias("source_rows")
        )
    )


def _with_rule_violations(
    df: DataFrame,
    violations_df: DataFrame,
    join_key: str,
    condition: str = "true",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Append each key's violations (`found`) to `broken_rules` on the rows that satisfy `condition`."""
    joined_df = skew_join(df, violations_df, [join_key], "left", "row_key", probe)
    rules_expr = f"IF({condition}, coalesce(concat(broken_rules, found), broken_rules, found), broken_rules)"
    return joined_df.withColumn("broken_rules", F.expr(rules_expr)).select(*df.columns)


def insert_if_absent(
    store: RawZone | Database, table: Table, incoming_df: DataFrame
) -> DataFrame:
    """Insert one row for each incoming key that is not already stored, leaving existing rows unchanged.

    Return the resulting table, with `inserted` flagging the rows added by this call.
    """
    is_first_load = not store.has(table)
    existing_df = (
        create_local_dataframe(store.spark, [], table.ddl)
        if is_first_load
        else store.read(table)
    )
    new_df = checkpoint(
        find_new_records(existing_df, incoming_df.to(existing_df.schema), table.key)
    )
    if is_first_load or not new_df.isEmpty():
        store.append(table, new_df)
    inserted_keys_df = new_df.selectExpr(*table.key, "true AS inserted")
    return (
        store.read(table)
        .join(inserted_keys_df, table.key, "left")
        .fillna(False, "inserted")
    )


def load_deliveries(
    spark: SparkSession,
    table: Table,
    deliveries: Mapping[str, str],
    target_path: str,
    load_time: datetime,
) -> DataFrame:
    """Load named Parquet directories into one table with the full declared schema and return the written table.

    Columns missing from a delivery's schema take their declared defaults. Each delivery is a partition
    of the table, so reloading it overwrites only that partition.
    """
    conformed_df = union_by_name(
        apply_defaults(spark.read.parquet(path), table, load_time).withColumn(
            "delivery", F.lit(name)
        )
        for name, path in deliveries.items()
    )
    target_table = PartitionedTable(
        spark, target_path, f"{table.ddl}, delivery string", ["delivery"]
    )
    target_table.replace(conformed_df, {(name,) for name in deliveries})
    return target_table.read()


class TypedLoadResult(NamedTuple):
    """A delivery's loaded rows, cast to their declared types, and its quarantined rows with their raw values."""

    loaded: DataFrame
    quarantined: DataFrame


def load_untyped(
    delivery_df: DataFrame,
    table_name: str,
    folder: str,
    delivery_name: str,
    load_time: datetime | None = None,
) -> TypedLoadResult:
    """Load a delivery whose values may be strings (e.g. from CSV) into ``loaded`` and ``quarantine`` under `folder`.

    A value that cannot be cast to its declared type violates ``wrong_type`` instead of becoming null or failing
    the load. Amounts are rounded to cents. Cast values are checked against the other column rules, and missing
    columns take their defaults. Reloading a delivery under the same name overwrites its rows.
    """
    spark = delivery_df.sparkSession
    table = OPERATIONAL_TABLES[table_name]
    missing_fields = [
        field for field in table.fields if field.name not in delivery_df.columns
    ]
    defaults = {
        field.name: column_default(field, load_time or datetime.now())
        for field in missing_fields
    }
    conformed_df = delivery_df.withColumns(defaults).select(*table.columns)
    checked_df = conformed_df.withColumn(
        "broken_rules", column_rule_violations(conformed_df, table)
    )
    cast_exprs = [
        f"try_cast({field.name} AS {field.type}) AS {field.name}"
        for field in table.fields
    ]
    string_exprs = [f"string({name}) AS {name}" for name in table.columns]
    outputs = {
        "loaded": checked_df.where("broken_rules IS NULL").selectExpr(*cast_exprs),
        "quarantine": checked_df.where("broken_rules IS NOT NULL").selectExpr(
            *string_exprs, "broken_rules"
        ),
    }

    def write_output(output_name: str) -> DataFrame:
        df = outputs[output_name].withColumn("delivery", F.lit(delivery_name))
        target_table = PartitionedTable(
            spark, f"{folder}/{table.name}/{output_name}", df.schema, ["delivery"]
        )
        target_table.replace(df, {(delivery_name,)})
        return target_table.read({(delivery_name,)}).drop("delivery")

    return TypedLoadResult(*map_concurrently(spark, write_output, outputs))
