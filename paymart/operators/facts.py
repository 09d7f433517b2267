"""Column lists and row-level derived columns for the four fact tables of the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.dates import date_key, seconds_between

TRANSACTIONS = "fact_transactions"
ATTEMPTS = "fact_attempts"
REFUNDS = "fact_refunds"
SETTLEMENTS = "fact_settlements"

# The columns of each fact table, with the primary key first.
FACT_COLUMNS = {
    TRANSACTIONS: """
        transaction_id payment_intent_id merchant_id customer_id payment_method_id bank_id amount currency
        transaction_status intent_status transaction_timestamp completed_at processing_time_seconds
        transaction_date date_key
    """.split(),
    ATTEMPTS: """
        attempt_id transaction_id payment_intent_id merchant_id customer_id payment_method_id bank_id
        gateway_provider attempt_status failure_code latency_ms currency attempted_at attempt_date date_key
    """.split(),
    REFUNDS: """
        refund_id transaction_id merchant_id refund_amount currency refund_status refund_reason refund_timestamp
        processed_at refund_processing_time_seconds refund_date date_key
    """.split(),
    SETTLEMENTS: """
        settlement_id merchant_id settlement_period_start settlement_period_end settlement_date
        gross_payment_amount refund_deductions chargeback_deductions platform_fee tax_amount net_settlement_amount
        settlement_status settlement_delay_days date_key
    """.split(),
}

# Transaction columns denormalized onto attempts so that attempt reports avoid a fact-to-fact join.
INHERITED_BY_ATTEMPTS = (
    "payment_intent_id",
    "merchant_id",
    "customer_id",
    "payment_method_id",
    "bank_id",
    "currency",
)


def timed_transactions(transactions: DataFrame) -> DataFrame:
    """Add the processing time, transaction start date and date key."""
    return transactions.withColumns(
        {
            "processing_time_seconds": seconds_between(
                "transaction_timestamp", "completed_at"
            ),
            "transaction_date": F.to_date("transaction_timestamp"),
            "date_key": date_key("transaction_timestamp"),
        }
    )


def timed_attempts(attempts: DataFrame) -> DataFrame:
    """Add the attempt date and date key."""
    return attempts.withColumns(
        {
            "attempt_date": F.to_date("attempted_at"),
            "date_key": date_key("attempted_at"),
        }
    )


def timed_refunds(refunds: DataFrame) -> DataFrame:
    """Add the processing time, refund request date and date key."""
    return refunds.withColumns(
        {
            "refund_processing_time_seconds": seconds_between(
                "refund_timestamp", "processed_at"
            ),
            "refund_date": F.to_date("refund_timestamp"),
            "date_key": date_key("refund_timestamp"),
        }
    )


def timed_settlements(settlements: DataFrame) -> DataFrame:
    """Add the delay in days from period end to payout, and the payout date key."""
    return settlements.withColumns(
        {
            "settlement_delay_days": F.datediff(
                "settlement_date", "settlement_period_end"
            ),
            "date_key": date_key("settlement_date"),
        }
    )
