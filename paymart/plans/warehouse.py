"""Plans that load the operational tables, build and validate the warehouse, and publish its metrics."""

import math
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from paymart.jobs.adhoc import export_sql
from paymart.jobs.bucketing import bucket_facts
from paymart.jobs.compaction import ROWS_PER_FILE
from paymart.jobs.extract import profile
from paymart.jobs.journeys import write_journeys
from paymart.jobs.load import ValidatedStore
from paymart.jobs.publish import publish_metrics
from paymart.jobs.refresh import compute_fact_totals, refresh_warehouse
from paymart.jobs.settlement_lines import load_with_settlement_lines
from paymart.jobs.verify import verify_warehouse
from paymart.jobs.warehouse import Warehouse
from paymart.operators import joins
from paymart.operators.facts import ATTEMPTS, REFUNDS, TRANSACTIONS
from paymart.operators.star import FACTS, load_star
from paymart.schema import PAYMENT_INTENTS
from paymart.sources.raw import RawZone
from paymart.sources.workspace import new_folder

CARD_USE_BY_SEGMENT_SQL = """
SELECT coalesce(customer_segment, 'NONE') AS customer_segment,
       currency,
       count(*) AS total_transactions,
       count_if(transaction_status = 'SUCCESS') AS successful,
       count(DISTINCT customer_id) AS customers,
       CAST(sum(IF(transaction_status = 'SUCCESS', amount, 0)) AS DECIMAL(24, 2)) AS gmv
FROM fact_transactions
JOIN dim_payment_method USING (payment_method_id)
JOIN dim_customer USING (customer_id)
WHERE method_group = 'CARD'
GROUP BY 1, 2
"""

# Split even a small fact table into this many files, so each covers at most a few months of one currency.
_MIN_CLUSTERED_FILES = 64


def _warehouse(
    spark: SparkSession, output_dir: str | None, database: str | None
) -> Warehouse:
    return Warehouse(
        spark,
        output_dir or new_folder(spark, "warehouse"),
        database or f"paymart_{uuid.uuid4().hex}",
    )


def operational_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the payment tables, enforcing all declared constraints, and return a reconciliation of the input rows."""
    return ValidatedStore(spark, output_dir or new_folder(spark, "validated")).load(
        RawZone(spark, data_dir)
    )


def settlement_transactions_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = datetime(2025, 7, 1),
) -> DataFrame:
    """Match settled transactions to booked payouts, load and snapshot the lines, and return each line's outcome."""
    return load_with_settlement_lines(
        RawZone(spark, data_dir), output_dir or new_folder(spark, "lines"), load_time
    )


def raw_zone_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each raw table's size and shape and save a preview. Unreadable tables do not fail the job."""
    return profile(
        RawZone(spark, data_dir), output_dir or new_folder(spark, "previews")
    )


def star_schema_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write and register the six dimension and four fact tables, and return their sizes per currency."""
    warehouse = _warehouse(spark, output_dir, database)
    warehouse.build(load_star(spark, data_dir))
    return warehouse.inventory()


def warehouse_verification(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Build a warehouse, validate its registered tables, and return the validation metrics."""
    warehouse = _warehouse(spark, output_dir, database)
    warehouse.build(load_star(spark, data_dir))
    return verify_warehouse(warehouse.star, f"{warehouse.folder}/verification")


def warehouse_refresh_with_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Test recovery by interrupting and restarting a refresh, and return the fact tables' control totals."""
    warehouse = _warehouse(spark, output_dir, database)
    for stop_after in ("transactions", None):
        result = refresh_warehouse(
            RawZone(spark, data_dir), warehouse, stop_after=stop_after
        )
        if result.status == "failed":
            raise RuntimeError(f"the refresh failed: {result.reason}")
    return compute_fact_totals(warehouse.star)


def clustered_transactions_in_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = 2024,
    month: int = 7,
) -> DataFrame:
    """Write the transaction fact table clustered by day and merchant, and read one month using data skipping."""
    source = load_star(spark, data_dir)
    warehouse = _warehouse(spark, output_dir, None)
    rows_per_file = min(
        math.ceil((source.scan(TRANSACTIONS).count() or 1) / _MIN_CLUSTERED_FILES),
        ROWS_PER_FILE,
    )
    warehouse.build(source, [TRANSACTIONS], rows_per_file)
    return joins.transactions_in_month(warehouse.star, year, month)


def bucketed_transaction_attempts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write the fact tables bucketed by transaction, and join transactions to attempts without a shuffle."""
    warehouse = _warehouse(spark, output_dir, None)
    warehouse.build(load_star(spark, data_dir), [TRANSACTIONS, ATTEMPTS, REFUNDS])
    return joins.transaction_attempts(bucket_facts(warehouse, buckets))


def payment_journey_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Build the four fact tables, then write and register a table of the funnel stage each checkout reached."""
    warehouse = _warehouse(spark, output_dir, database)
    warehouse.build(load_star(spark, data_dir), FACTS)
    return write_journeys(RawZone(spark, data_dir).read(PAYMENT_INTENTS), warehouse)


def adhoc_sql_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    statement: str = CARD_USE_BY_SEGMENT_SQL,
) -> DataFrame:
    """Run SQL against the star schema and export the result. Defaults to card usage by segment and currency."""
    return export_sql(
        load_star(spark, data_dir), statement, output_dir or new_folder(spark, "answer")
    )


def metric_catalog_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and publish all metrics, and return the scalar ones."""
    return publish_metrics(
        load_star(spark, data_dir), output_dir or new_folder(spark, "metrics")
    )["headline_metrics"]
