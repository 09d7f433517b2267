"""Plans for the payment lifecycle and merchant settlement."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from paymart.jobs.settlement import run_settlement
from paymart.operators import ledger
from paymart.rules import FEE_RATE, TAX_RATE
from paymart.schema import (
    MERCHANTS,
    PAYMENT_INTENTS,
    PAYMENT_TRANSACTIONS,
    REFUNDS,
    SETTLEMENTS,
)
from paymart.sources.raw import RawZone
from paymart.sources.workspace import new_folder


def merchant_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's trading currency."""
    return ledger.merchant_currency(RawZone(spark, data_dir).read(MERCHANTS))


def intent_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each payment intent's outcome and expiry from its transactions."""
    raw = RawZone(spark, data_dir)
    return ledger.intent_outcomes(
        raw.read(PAYMENT_INTENTS), raw.read(PAYMENT_TRANSACTIONS)
    )


def refund_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert refund requests to ledger entries, allowing one full refund per successful transaction."""
    raw = RawZone(spark, data_dir)
    return ledger.refund_ledger(raw.read(REFUNDS), raw.read(PAYMENT_TRANSACTIONS))


def settlement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fee, tax and net amount for each settled transaction."""
    return ledger.settlement_lines(
        RawZone(spark, data_dir).read(PAYMENT_TRANSACTIONS)
    ).drop("settlement_id")


def settlement_net_of_deductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly payouts net of refunds, chargebacks, fees and tax."""
    raw = RawZone(spark, data_dir)
    return ledger.settlement_net_of_deductions(
        raw.read(PAYMENT_TRANSACTIONS), raw.read(REFUNDS), raw.read(SETTLEMENTS)
    )


def settlement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each merchant's recorded monthly gross amount against its transactions."""
    raw = RawZone(spark, data_dir)
    return ledger.settlement_reconciliation(
        raw.read(PAYMENT_TRANSACTIONS), raw.read(SETTLEMENTS)
    )


def monthly_settlement_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fee_rate: Decimal = FEE_RATE,
    tax_rate: Decimal = TAX_RATE,
) -> DataFrame:
    """Settle every merchant by calendar month, write the headers and line items, and return the headers."""
    transactions = RawZone(spark, data_dir).read(PAYMENT_TRANSACTIONS)
    settlement_dir = output_dir or new_folder(spark, "settlements")
    return run_settlement(
        transactions, settlement_dir, ledger.Tariff(fee_rate, tax_rate)
    ).headers
