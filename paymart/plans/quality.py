"""Data quality checks for the operational tables. Each returns its violations, so an empty result is a pass."""

from pyspark.sql import DataFrame, SparkSession

from paymart.operators import audits, constraints
from paymart.schema import (
    MERCHANTS,
    PAYMENT_ATTEMPTS,
    PAYMENT_INTENTS,
    PAYMENT_TRANSACTIONS,
    REFUNDS,
    SETTLEMENTS,
)
from paymart.sources.raw import RawZone


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that violate a declared length, not-null, allowed-value or range constraint."""
    return constraints.check_column_rules(RawZone(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys, from either exact duplicates or conflicting rows."""
    return constraints.check_primary_keys(RawZone(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned rows whose foreign key has no match in the parent table."""
    return constraints.check_foreign_keys(RawZone(spark, data_dir))


def check_single_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payment intents that were charged more than once."""
    return audits.check_single_success(
        RawZone(spark, data_dir).read(PAYMENT_TRANSACTIONS)
    )


def check_refund_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refunds of unsuccessful transactions, partial refunds, over-refunds and duplicate refunds."""
    raw = RawZone(spark, data_dir)
    return audits.check_refund_rules(raw.read(REFUNDS), raw.read(PAYMENT_TRANSACTIONS))


def check_merchant_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that are not in the currency of their merchant's country."""
    raw = RawZone(spark, data_dir)
    return audits.check_merchant_currency(
        raw.read(PAYMENT_TRANSACTIONS), raw.read(MERCHANTS)
    )


def check_failure_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful attempts with a failure code and failed attempts without one."""
    return audits.check_failure_codes(RawZone(spark, data_dir).read(PAYMENT_ATTEMPTS))


def check_settlement_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recorded settlements whose period, fee, tax or net amount violates the settlement rules."""
    return audits.check_settlement_formula(RawZone(spark, data_dir).read(SETTLEMENTS))


def payment_lifecycle_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that are inconsistent with their gateway attempts or intent, such as double charges."""
    tables = (PAYMENT_INTENTS, PAYMENT_TRANSACTIONS, PAYMENT_ATTEMPTS)
    return audits.reconcile_lifecycle(*map(RawZone(spark, data_dir).read, tables))
