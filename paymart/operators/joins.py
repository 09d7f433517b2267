"""Row-level views of the star schema: fact-to-dimension and fact-to-fact joins."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.dates import get_month_bounds, month_start, in_date_range
from paymart.operators.dimensions import dim_date_covering
from paymart.operators.facts import (
    ATTEMPTS,
    FACT_COLUMNS,
    INHERITED_BY_ATTEMPTS,
    REFUNDS,
    SETTLEMENTS,
    TRANSACTIONS,
    timed_attempts,
)
from paymart.operators.frames import union_by_name
from paymart.operators.ledger import explode_periods_by_month
from paymart.operators.lookups import probably_having_keys
from paymart.operators.skew import skew_join
from paymart.operators.star import Star
from paymart.rules import REPORTING_CALENDAR

_PAYMENT_COLUMNS = ("amount", "currency", "transaction_status")
_REFUND_COLUMNS = (
    "refund_amount",
    "refund_status",
    "refund_reason",
    "refund_timestamp",
)
_ATTEMPT_COLUMNS = (
    "attempt_id",
    "transaction_id",
    "gateway_provider",
    "attempt_status",
    "latency_ms",
)
_MERCHANT_COLUMNS = (
    "merchant_name",
    "merchant_category",
    "merchant_country",
    "risk_tier",
)

_FACT_DATE_COLUMNS = {
    TRANSACTIONS: "transaction_date",
    ATTEMPTS: "attempt_date",
    REFUNDS: "refund_date",
    SETTLEMENTS: "settlement_date",
}


def covering_calendar(
    star: Star, min_date_range: tuple[date, date] = REPORTING_CALENDAR
) -> DataFrame:
    """Build the date dimension, extending `min_date_range` to cover every date in the fact tables."""
    fact_dates = union_by_name(
        star.scan(fact).select(F.col(date_col).alias("day"))
        for fact, date_col in _FACT_DATE_COLUMNS.items()
    )
    return dim_date_covering(fact_dates, *min_date_range)


def transactions_in_month(star: Star, year: int, month: int) -> DataFrame:
    """Return one calendar month of transactions, using range filters on stored columns for predicate pushdown."""
    start_date_key = year * 10_000 + month * 100 + 1
    in_month = in_date_range(
        "transaction_timestamp", *get_month_bounds(date(year, month, 1))
    )
    return star.table(TRANSACTIONS).where(
        in_month & F.col("date_key").between(start_date_key, start_date_key + 30)
    )


def transaction_preview(star: Star, n: int = 5) -> DataFrame:
    """Return the `n` transactions with the smallest IDs as a deterministic preview."""
    columns = [
        "transaction_id",
        "payment_method_id",
        *_PAYMENT_COLUMNS,
        "processing_time_seconds",
    ]
    return star.rows(TRANSACTIONS, columns).orderBy("transaction_id").limit(n)


def transactions_with_dimensions(star: Star) -> DataFrame:
    """Inner join transactions to the merchant, customer, method and date dimensions, and left join the bank."""
    return star.select(
        TRANSACTIONS,
        [
            *("transaction_id", *_PAYMENT_COLUMNS, *_MERCHANT_COLUMNS),
            *(
                "customer_city",
                "customer_country",
                "customer_segment",
                "method_name",
                "method_group",
            ),
            *(
                "bank_name",
                "bank_type",
                "bank_country",
                "date_key",
                "quarter",
                "month_name",
                "is_weekend",
            ),
        ],
    )


def attempts_with_dimensions(star: Star) -> DataFrame:
    """Enrich attempts with their transaction's amount and dimensions, date attributes and any known failure details.

    Dimensions are joined to transactions first, so a transaction with many attempts does not also
    skew the merchant and customer joins.
    """
    transaction_columns = [
        *_PAYMENT_COLUMNS,
        "merchant_name",
        "customer_segment",
        "method_name",
        "bank_name",
    ]
    attempt_attributes = [
        "failure_code",
        "failure_category",
        "is_retryable",
        "date_key",
        "day_name",
    ]
    attempts = star.select(ATTEMPTS, [*_ATTEMPT_COLUMNS, *attempt_attributes])
    transactions = star.select(TRANSACTIONS, ["transaction_id", *transaction_columns])
    joined_df = skew_join(
        attempts,
        transactions,
        ["transaction_id"],
        "inner",
        "attempt_id",
        star.scan(ATTEMPTS),
    )
    return joined_df.select(
        *_ATTEMPT_COLUMNS, *transaction_columns, *attempt_attributes
    )


def refunds_with_dimensions(star: Star) -> DataFrame:
    """Inner join refunds to the merchant and date dimensions."""
    return star.select(
        REFUNDS,
        [
            "refund_id",
            *_REFUND_COLUMNS,
            "currency",
            *_MERCHANT_COLUMNS,
            "date_key",
            "quarter",
            "month_name",
        ],
    )


def settlements_with_dimensions(star: Star) -> DataFrame:
    """Inner join settlements to their merchant and payout date, adding the currency of the merchant's country."""
    settlement_columns = [
        "settlement_id",
        "settlement_status",
        "net_settlement_amount",
        "settlement_delay_days",
    ]
    return star.select(
        SETTLEMENTS,
        [
            *settlement_columns,
            *_MERCHANT_COLUMNS,
            "merchant_currency",
            "date_key",
            "quarter",
            "month_name",
        ],
    )


def transaction_attempts(star: Star) -> DataFrame:
    """Join transactions to their attempts. The amount repeats for each attempt, so it must not be summed."""
    return star.with_transactions(
        ATTEMPTS, [*_ATTEMPT_COLUMNS, "attempted_at"], [*_PAYMENT_COLUMNS]
    )


def attempt_facts(attempts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Build fact rows for a batch of attempts whose transactions may be spread across a much larger table.

    A Bloom filter on the attempts' transaction IDs removes nearly all unrelated transactions before the join.
    """
    transaction_ids = attempts.select("transaction_id")
    parent_transactions = transactions.select("transaction_id", *INHERITED_BY_ATTEMPTS)
    parent_transactions = probably_having_keys(
        parent_transactions,
        transaction_ids,
        transaction_ids.agg(F.approx_count_distinct("transaction_id")).first()[0],
    )
    deduped_attempts = timed_attempts(attempts.drop("created_at").distinct())
    return skew_join(
        deduped_attempts,
        parent_transactions,
        ["transaction_id"],
        "left",
        "attempt_id",
        transaction_ids,
    ).select(FACT_COLUMNS[ATTEMPTS])


def transactions_with_refunds(star: Star) -> DataFrame:
    """Return every transaction with one row per refund, or a single row if it has no refunds."""
    transaction_columns = ["merchant_id", *_PAYMENT_COLUMNS]
    refund_columns = ["refund_id", *_REFUND_COLUMNS]
    joined_df = star.with_transactions(
        REFUNDS, ["transaction_id", *refund_columns], transaction_columns, "right"
    )
    return joined_df.select("transaction_id", *transaction_columns, *refund_columns)


def refund_origins(star: Star) -> DataFrame:
    """Join refunds to their original transactions, excluding refunds with an unknown merchant."""
    transaction_columns = [
        "payment_intent_id",
        "customer_id",
        "payment_method_id",
        *_PAYMENT_COLUMNS,
        "transaction_timestamp",
    ]
    refund_transactions = star.with_transactions(
        REFUNDS,
        ["refund_id", "transaction_id", "merchant_id", *_REFUND_COLUMNS],
        transaction_columns,
    )
    merchant_names = star.rows("dim_merchant", ["merchant_id", "merchant_name"])
    joined_df = skew_join(
        refund_transactions,
        merchant_names,
        ["merchant_id"],
        "inner",
        "refund_id",
        star.scan(REFUNDS),
    )
    return joined_df.select(
        "refund_id",
        "transaction_id",
        "merchant_name",
        *_REFUND_COLUMNS,
        *transaction_columns,
    )


def settlement_period_transactions(star: Star) -> DataFrame:
    """Join each settlement to its merchant's transactions that started within its period, regardless of status.

    Joining on merchant alone would compare each transaction with all of that merchant's settlements.
    Settlements are therefore exploded to one row per month of their period, and month is used as a second
    join key. Periods may overlap and have any length; they are clipped to the transactions' date range.
    """
    period_columns = ["settlement_period_start", "settlement_period_end"]
    transaction_columns = [
        "transaction_date",
        "transaction_status",
        "amount",
        "currency",
    ]
    transactions = star.rows(
        TRANSACTIONS, ["transaction_id", "merchant_id", *transaction_columns]
    )
    transactions = transactions.withColumn("month", month_start("transaction_date"))
    start_date, end_date = transactions.agg(
        F.min("transaction_date"), F.max("transaction_date")
    ).first()
    settlements = star.rows(
        SETTLEMENTS,
        ["settlement_id", "merchant_id", *period_columns, "settlement_status"],
    )
    settlement_months = explode_periods_by_month(settlements, start_date, end_date)
    return (
        skew_join(
            transactions,
            settlement_months,
            ["merchant_id", "month"],
            "inner",
            "transaction_id",
        )
        .where(
            "transaction_date BETWEEN settlement_period_start AND settlement_period_end"
        )
        .select(
            "settlement_id",
            "transaction_id",
            "merchant_id",
            *period_columns,
            "settlement_status",
            *transaction_columns,
        )
    )
