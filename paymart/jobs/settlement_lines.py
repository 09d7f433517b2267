"""Load the bridge table that links each settled transaction to its booked payout."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.dates import timestamp_ntz_literal
from paymart.jobs.extract import profile, snapshot
from paymart.jobs.load import ValidatedStore
from paymart.operators.frames import union_by_name
from paymart.operators.ledger import STANDARD_TARIFF, Tariff, booked_lines
from paymart.schema import (
    OPERATIONAL_TABLES,
    PAYMENT_TRANSACTIONS,
    SETTLEMENT_TRANSACTIONS,
    SETTLEMENTS,
)
from paymart.sources.raw import RawZone, TableSource, save

# Rejection reason for each rule. The first rule that a line violates takes precedence.
_OUTCOMES = {
    "settlement_id:required": "no_settlement",
    "settlement_id:missing_parent": "settlement_rejected",
    "transaction_id:missing_parent": "transaction_rejected",
}


def load_with_settlement_lines(
    source: TableSource,
    folder: str,
    load_time: datetime,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Load the payment tables, then the settlement lines derived from them, and snapshot all eleven tables.

    Under `folder`, ``derived`` holds the lines before validation, ``validated`` the loaded tables with their
    quarantines, ``raw`` the snapshot and ``profile`` its table sizes. A rerun overwrites them all. Return every line
    with its `outcome`: ``loaded``, ``no_settlement``, ``settlement_rejected`` or ``transaction_rejected``.
    """
    spark = source.spark
    table = SETTLEMENT_TRANSACTIONS
    derived_zone = RawZone(spark, f"{folder}/derived")
    raw_zone = RawZone(spark, f"{folder}/raw")
    lines_df = booked_lines(
        source.read(PAYMENT_TRANSACTIONS), source.read(SETTLEMENTS), tariff
    )
    derived_zone.write(
        table, lines_df.withColumn("created_at", timestamp_ntz_literal(load_time))
    )

    store = ValidatedStore(spark, f"{folder}/validated")
    store.load(source)
    store.load(derived_zone, [table])
    snapshot(store, raw_zone, OPERATIONAL_TABLES.values())
    save(profile(raw_zone, f"{folder}/previews"), f"{folder}/profile")

    outcome = F.coalesce(
        *(
            F.when(F.array_contains("broken_rules", rule), reason)
            for rule, reason in _OUTCOMES.items()
        )
    )
    rejected_df = (
        store.quarantine(table).withColumn("outcome", outcome).drop("broken_rules")
    )
    return union_by_name(
        [raw_zone.read(table).withColumn("outcome", F.lit("loaded")), rejected_df]
    )
