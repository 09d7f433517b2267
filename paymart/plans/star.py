"""Plans for the tables of the star schema and the joins between them."""

from pyspark.sql import DataFrame, SparkSession

from paymart.operators import joins
from paymart.operators.facts import ATTEMPTS, REFUNDS, SETTLEMENTS, TRANSACTIONS
from paymart.operators.star import load_star
from paymart.rules import FAILED_ATTEMPT_STATUSES
from paymart.schema import PAYMENT_ATTEMPTS, PAYMENT_TRANSACTIONS
from paymart.sources.raw import RawZone


def dim_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merchant dimension."""
    return load_star(spark, data_dir).table("dim_merchant")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension."""
    return load_star(spark, data_dir).table("dim_customer")


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transaction fact table with intent status, processing time and date key."""
    return load_star(spark, data_dir).table(TRANSACTIONS)


def fact_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deduplicated gateway attempt fact table with each parent transaction's keys and currency."""
    return load_star(spark, data_dir).table(ATTEMPTS)


def failed_attempt_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows for failed and timed-out attempts, keeping most unrelated transactions out of the shuffle."""
    attempts, transactions = map(
        RawZone(spark, data_dir).read, (PAYMENT_ATTEMPTS, PAYMENT_TRANSACTIONS)
    )
    return joins.attempt_facts(
        attempts.where(attempts.attempt_status.isin(*FAILED_ATTEMPT_STATUSES)),
        transactions,
    )


def fact_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the refund fact table from the latest record per refund, with processing time and date key."""
    return load_star(spark, data_dir).table(REFUNDS)


def fact_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the settlement fact table from recorded settlements, with payout delay and payout date key."""
    return load_star(spark, data_dir).table(SETTLEMENTS)


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, extended to cover every date in the fact tables."""
    return joins.covering_calendar(load_star(spark, data_dir))


def transactions_in_month(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 7
) -> DataFrame:
    """Filter the transaction fact table to one calendar month."""
    return joins.transactions_in_month(load_star(spark, data_dir), year, month)


def transaction_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return `n` transactions as a preview of the data."""
    return joins.transaction_preview(load_star(spark, data_dir), n)


def transactions_with_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich transactions with merchant, customer, payment method, bank and date attributes."""
    return joins.transactions_with_dimensions(load_star(spark, data_dir))


def attempts_with_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich attempts with their transaction's amount and attributes, plus failure and date attributes."""
    return joins.attempts_with_dimensions(load_star(spark, data_dir))


def refunds_with_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich refunds with merchant and date attributes."""
    return joins.refunds_with_dimensions(load_star(spark, data_dir))


def settlements_with_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich settlements with merchant, merchant currency and payout date attributes."""
    return joins.settlements_with_dimensions(load_star(spark, data_dir))


def transaction_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join transactions to their gateway attempts."""
    return joins.transaction_attempts(load_star(spark, data_dir))


def transactions_with_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join transactions to their refunds, keeping transactions that have none."""
    return joins.transactions_with_refunds(load_star(spark, data_dir))


def refund_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each refund to its merchant and original transaction."""
    return joins.refund_origins(load_star(spark, data_dir))


def settlement_period_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each settlement to its merchant's transactions within the settlement period."""
    return joins.settlement_period_transactions(load_star(spark, data_dir))
