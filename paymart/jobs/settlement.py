"""Run the monthly settlement."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from paymart.functions.dates import get_month_bounds, in_date_range
from paymart.operators.ledger import (
    STANDARD_TARIFF,
    Tariff,
    settlement_headers,
    settlement_lines,
)
from paymart.sources.partitioned import PartitionedTable

_PERIOD_COLUMN = "settlement_period_start"


class SettlementResult(NamedTuple):
    """The output of a run: one header per merchant and month, and one line per settled transaction."""

    headers: DataFrame
    lines: DataFrame


def run_settlement(
    transactions_df: DataFrame,
    folder: str,
    tariff: Tariff = STANDARD_TARIFF,
    month: date | None = None,
) -> SettlementResult:
    """Settle all months, or only the one containing `month`, into ``headers`` and ``lines`` under `folder`.

    Both tables are partitioned by month and a run overwrites whole partitions, so reruns are idempotent.
    Headers are aggregated from the written lines, so their gross amounts always reconcile.
    """
    partitions = None
    if month:
        first_day, last_day = get_month_bounds(month)
        transactions_df = transactions_df.where(
            in_date_range("completed_at", first_day, last_day)
        )
        partitions = {(first_day.isoformat(),)}

    def write_table(name: str, df: DataFrame) -> DataFrame:
        table = PartitionedTable(
            df.sparkSession, f"{folder}/{name}", df.schema, [_PERIOD_COLUMN]
        )
        table.replace(df, partitions)
        return table.read(partitions)

    lines_df = write_table("lines", settlement_lines(transactions_df, tariff))
    return SettlementResult(
        write_table("headers", settlement_headers(lines_df, tariff)), lines_df
    )
