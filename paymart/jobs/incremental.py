"""Incrementally load the transaction and attempt facts from deliveries, handling late-arriving parent rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart import schema
from paymart.jobs.warehouse import Warehouse
from paymart.operators.facts import (
    ATTEMPTS,
    FACT_COLUMNS,
    INHERITED_BY_ATTEMPTS,
    TRANSACTIONS,
    timed_attempts,
    timed_transactions,
)
from paymart.operators.frames import union_by_name
from paymart.operators.lookups import prefilter_for_join
from paymart.operators.skew import estimate_size_bytes, skew_join
from paymart.operators.versions import find_new_records
from paymart.sources import catalog, files
from paymart.sources.partitioned import PartitionedTable, is_small_write
from paymart.sources.raw import TableSource
from paymart.sources.workspace import Materializer, scratch_tables

# Sentinel batch number for rows whose parent has not arrived yet.
_PENDING_BATCH = 0

# Sentinel batch number for the partition into which compaction merges earlier deliveries.
_COMPACTED_BATCH = -1


class Delivery(NamedTuple):
    """A batch of incoming intents, transactions and attempts, with their declared schemas."""

    intents: DataFrame
    transactions: DataFrame
    attempts: DataFrame

    @classmethod
    def read(cls, source: TableSource) -> "Delivery":
        """Read all intents, transactions and attempts from `source`."""
        return cls(
            *map(
                source.read,
                (
                    schema.PAYMENT_INTENTS,
                    schema.PAYMENT_TRANSACTIONS,
                    schema.PAYMENT_ATTEMPTS,
                ),
            )
        )


def apply_delivery(
    warehouse: Warehouse, delivery: Delivery, delivery_number: int
) -> None:
    """Load a delivery, numbered from 1, into the transaction and attempt facts and register the changed partitions.

    Each fact row records the delivery that inserted it (`inserted_in`) and the one that enriched it from its parent
    (`completed_in`, 0 while pending). The facts are partitioned by currency and `batch`, which equals `completed_in`
    until compaction, so a delivery writes only its own rows and the pending ones. Existing rows are skipped, and a
    replay writes no data.
    """
    if delivery_number <= _PENDING_BATCH:
        raise ValueError("deliveries are numbered from 1")
    intent_schema = "payment_intent_id string, intent_status string, inserted_in int"
    intents = PartitionedTable(
        warehouse.spark,
        f"{warehouse.folder}/intent_statuses",
        intent_schema,
        ["inserted_in"],
    )
    with scratch_tables(warehouse.spark) as materialize:
        new_intents = materialize(
            _get_new_rows(
                intents,
                delivery.intents.select("payment_intent_id", "intent_status"),
                delivery_number,
            )
        )
        if not new_intents.isEmpty():
            intents.append(new_intents)
        transactions = timed_transactions(delivery.transactions)
        statuses = intents.read().drop("inserted_in")
        all_transactions = _append_to_fact(
            warehouse,
            TRANSACTIONS,
            transactions,
            statuses,
            delivery_number,
            materialize,
        )
        parents = all_transactions.select("transaction_id", *INHERITED_BY_ATTEMPTS)
        _append_to_fact(
            warehouse,
            ATTEMPTS,
            timed_attempts(delivery.attempts),
            parents,
            delivery_number,
            materialize,
        )
    catalog.create_database(
        warehouse.spark, warehouse.database, f"{warehouse.folder}/database"
    )
    for fact in (TRANSACTIONS, ATTEMPTS):
        path = warehouse.path(fact)
        changed_paths = files.glob(
            warehouse.spark,
            f"{path}/currency=*/batch={{{_PENDING_BATCH},{delivery_number}}}",
        )
        catalog.sync_partitions(
            warehouse.spark, warehouse.database, fact, path, changed_paths
        )


def with_compacted_batches(df: DataFrame) -> DataFrame:
    """Reassign all fact rows to the compacted batch, except pending rows, which keep their own batch."""
    if "batch" not in df.columns:
        return df
    return df.withColumn(
        "batch",
        F.when(F.col("batch") == _PENDING_BATCH, _PENDING_BATCH).otherwise(
            _COMPACTED_BATCH
        ),
    )


def _get_new_rows(
    table: PartitionedTable, incoming: DataFrame, delivery_number: int
) -> DataFrame:
    key = incoming.columns[0]
    existing_keys = prefilter_for_join(table.read().select(key), incoming, key)
    return find_new_records(existing_keys, incoming, [key]).withColumn(
        "inserted_in", F.lit(delivery_number)
    )


def _append_to_fact(
    warehouse: Warehouse,
    fact: str,
    incoming: DataFrame,
    parents: DataFrame,
    delivery_number: int,
    materialize: Materializer,
) -> DataFrame:
    """Insert new `incoming` rows, enrich new and pending rows from `parents`, and return the full fact table."""
    primary_key, (join_key, *parent_columns) = FACT_COLUMNS[fact][0], parents.columns
    child_columns = [name for name in FACT_COLUMNS[fact] if name not in parent_columns]
    tracking_exprs = [
        f"0 AS {name}" for name in ("inserted_in", "completed_in", "batch")
    ]
    fact_schema = (
        incoming.join(parents, join_key)
        .selectExpr(*FACT_COLUMNS[fact], *tracking_exprs)
        .schema
    )
    table = PartitionedTable(
        warehouse.spark,
        warehouse.path(fact),
        fact_schema.toNullable(),
        ["currency", "batch"],
    )
    if not catalog.is_written(table.spark, table.path):
        catalog.write_layout(table.spark, table.path, table.schema, table.by)
    elif catalog.read_layout(table.spark, table.path)["partition_by"] != table.by:
        raise ValueError(
            f"{table.path} was built by a full refresh or in an older layout, and takes no deliveries"
        )

    partitions = table.partitions()
    pending_partitions = {
        partition for partition in partitions if int(partition[1]) == _PENDING_BATCH
    }
    delivery_partitions = {
        partition for partition in partitions if int(partition[1]) == delivery_number
    }
    new_rows = _get_new_rows(
        table, incoming.select(*child_columns), delivery_number
    ).withColumn("is_new", F.lit(True))
    unresolved = materialize(
        union_by_name(
            [
                new_rows,
                table.read(pending_partitions).select(*child_columns, "inserted_in"),
            ]
        )
    )
    is_small = is_small_write(size_bytes := estimate_size_bytes(unresolved))
    # Skip prefiltering for a large delivery near the parent row count, such as an initial load: it needs most parents.
    if is_small or 2 * unresolved.count() < parents.count():
        parents = prefilter_for_join(parents, unresolved, join_key)
    joined = skew_join(
        unresolved,
        parents.withColumn("completed_in", F.lit(delivery_number)),
        [join_key],
        "left",
        primary_key,
    )
    # New rows in a new delivery are written directly. Otherwise, materialize the join to check for changes first.
    if delivery_partitions or unresolved.where("is_new").isEmpty():
        joined = materialize(joined)
        if joined.where("is_new OR completed_in IS NOT NULL").isEmpty():
            return table.read()
    output = joined.fillna(_PENDING_BATCH, "completed_in").withColumn(
        "batch", F.col("completed_in")
    )
    if delivery_partitions:
        # An interrupted run of this delivery may have left some rows in both the completed and pending partitions.
        output = union_by_name(
            [
                table.read(delivery_partitions).join(
                    joined.select(primary_key), primary_key, "left_anti"
                ),
                output,
            ]
        )
    table.replace(
        table.by_folder(output, size_bytes) if is_small else output,
        pending_partitions | delivery_partitions,
        sort_by=[primary_key],
    )
    return table.read()
