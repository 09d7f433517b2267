"""Payment lifecycle and ledger calculations: intent outcomes, refund entries and monthly settlements."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart import rules
from paymart.functions.dates import month_start
from paymart.functions.fees import calculate_fee, get_country_currency, settlement_id
from paymart.functions.numbers import AMOUNT_TYPE, MONEY_TOTAL_TYPE, money_or_zero
from paymart.operators.frames import merge_on_keys, union_by_name
from paymart.operators.skew import skew_join
from paymart.operators.versions import earliest_per_key, latest_per_key

MERCHANT_MONTH_KEY = ("merchant_id", "settlement_period_start")
_DEDUCTION_COLUMNS = ("refund_deductions", "chargeback_deductions")
_PAYOUT_COLUMNS = (
    "gross_payment_amount",
    *_DEDUCTION_COLUMNS,
    "platform_fee",
    "tax_amount",
    "net_settlement_amount",
)


@dataclass(frozen=True)
class Tariff:
    """Fee and tax rates. The fee rate applies to the gross amount, and the tax rate to the rounded fee."""

    fee_rate: Decimal = rules.FEE_RATE
    tax_rate: Decimal = rules.TAX_RATE

    def __post_init__(self):
        if not (0 <= self.fee_rate <= 1 and 0 <= self.tax_rate <= 1):
            raise ValueError("rates are shares from 0 to 1: write 2% as 0.02")


STANDARD_TARIFF = Tariff()


def get_latest_refunds(refunds: DataFrame, *columns: str) -> DataFrame:
    """Return `refund_id` and `columns` from each refund's most recently updated row."""
    versions = refunds.select("refund_id", "updated_at", *columns)
    return latest_per_key(versions, ["refund_id"], ["updated_at"]).select(
        "refund_id", *columns
    )


def merchant_currency(merchants: DataFrame) -> DataFrame:
    """Return each merchant's currency, or null if its country has no currency mapping."""
    return merchants.select(
        "merchant_id",
        "merchant_country",
        get_country_currency("merchant_country").alias("currency"),
    )


def intent_outcomes(
    intents: DataFrame,
    transactions: DataFrame,
    lifetime_minutes: int = rules.INTENT_LIFETIME_MINUTES,
) -> DataFrame:
    """Derive each intent's status from its transactions, alongside the stored status, which is often stale.

    An intent succeeds on its first successful transaction and fails if all its transactions end without success.
    If it has no transactions, or has an open one and no success, the stored status is used.
    """
    status = F.col("transaction_status")
    successful_transaction = F.when(
        status == "SUCCESS", F.struct("transaction_timestamp", "transaction_id")
    )
    transaction_stats = transactions.groupBy("payment_intent_id").agg(
        F.min(successful_transaction)["transaction_id"].alias(
            "successful_transaction_id"
        ),
        F.count("*").alias("transaction_count"),
        F.bool_and(~status.isin(*rules.OPEN_TRANSACTION_STATUSES)).alias("all_ended"),
    )
    derived_status = F.when(F.isnotnull("successful_transaction_id"), "SUCCEEDED").when(
        F.col("all_ended"), "FAILED"
    )
    return intents.join(transaction_stats, "payment_intent_id", "left").select(
        "payment_intent_id",
        F.col("intent_status").alias("stored_status"),
        derived_status.otherwise(F.col("intent_status")).alias("intent_status"),
        "successful_transaction_id",
        F.coalesce("transaction_count", F.lit(0)).alias("transaction_count"),
        (F.col("created_at") + F.make_dt_interval(mins=F.lit(lifetime_minutes))).alias(
            "expires_at"
        ),
    )


def refund_ledger(requests: DataFrame, transactions: DataFrame) -> DataFrame:
    """Create one full refund for the earliest request against each successful transaction.

    Merchant, currency and amount always come from the transaction, not the request.
    """
    detail_columns = [
        "refund_status",
        "refund_reason",
        "refund_timestamp",
        "processed_at",
    ]
    deduped_requests = get_latest_refunds(requests, "transaction_id", *detail_columns)
    earliest_requests = earliest_per_key(
        deduped_requests, ["transaction_id"], ["refund_timestamp", "refund_id"]
    )
    successful_transactions = transactions.where(
        "transaction_status = 'SUCCESS'"
    ).selectExpr("transaction_id", "merchant_id", "amount AS refund_amount", "currency")
    return earliest_requests.join(successful_transactions, "transaction_id").select(
        "refund_id", *successful_transactions.columns, *detail_columns
    )


def filter_settleable(transactions: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return successful, completed transactions with their completion month, `gross_amount` and `extra_columns`."""
    return transactions.where(
        "transaction_status = 'SUCCESS' AND completed_at IS NOT NULL"
    ).select(
        "transaction_id",
        "merchant_id",
        month_start("completed_at").alias("settlement_period_start"),
        F.col("amount").alias("gross_amount"),
        *extra_columns,
    )


def settlement_lines(
    transactions: DataFrame, tariff: Tariff = STANDARD_TARIFF, *extra_columns: Column
) -> DataFrame:
    """Calculate the fee, tax and net amount for each settleable transaction.

    Each line is rounded independently, so only gross amounts are guaranteed to sum to the settlement total.
    """
    return (
        filter_settleable(transactions, *extra_columns)
        .withColumn(
            "fee_amount",
            calculate_fee("gross_amount", tariff.fee_rate).cast(AMOUNT_TYPE),
        )
        .withColumn(
            "tax_amount", calculate_fee("fee_amount", tariff.tax_rate).cast(AMOUNT_TYPE)
        )
        .withColumn(
            "net_amount",
            F.expr("gross_amount - fee_amount - tax_amount").cast(AMOUNT_TYPE),
        )
        .select(settlement_id(*MERCHANT_MONTH_KEY).alias("settlement_id"), "*")
    )


def explode_periods_by_month(
    settlements: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Explode settlement periods, clipped to the date range, to one row per `month` for use as a join key."""
    overlap_start = F.greatest("settlement_period_start", F.lit(start_date))
    overlap_end = F.least("settlement_period_end", F.lit(end_date))
    months = F.sequence(
        month_start("since"), month_start("until"), F.expr("INTERVAL 1 MONTH")
    )
    overlapping_settlements = settlements.withColumns(
        {"since": overlap_start, "until": overlap_end}
    ).where("since <= until")
    return overlapping_settlements.withColumn("month", F.explode(months)).drop(
        "since", "until"
    )


def booked_lines(
    transactions: DataFrame, settlements: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return `settlement_lines` with the ID of the booked settlement whose period covers each completion date.

    If several settlements match, use the most recently created, breaking ties by highest ID. If none match, the ID is null.
    Matching runs once per merchant and day rather than per transaction.
    """
    lines = settlement_lines(
        transactions, tariff, F.to_date("completed_at").alias("day")
    ).drop("settlement_id")
    merchant_days = lines.selectExpr(
        "merchant_id", "settlement_period_start AS month", "day"
    ).distinct()
    settlement_months = explode_periods_by_month(
        settlements, *lines.agg(F.min("day"), F.max("day")).first()
    )
    candidates = skew_join(
        settlement_months,
        merchant_days,
        ["merchant_id", "month"],
        "inner",
        "settlement_id",
        probe=settlements,
    )
    candidates = candidates.where(
        "day BETWEEN settlement_period_start AND settlement_period_end"
    )
    order_by = ["created_at", "settlement_id"]
    latest_settlements = latest_per_key(
        candidates.select("merchant_id", "day", *order_by),
        ["merchant_id", "day"],
        order_by,
    ).drop("created_at")
    joined_df = skew_join(
        lines, latest_settlements, ["merchant_id", "day"], "left", "transaction_id"
    )
    return joined_df.select(
        "settlement_id",
        "transaction_id",
        "gross_amount",
        "fee_amount",
        "tax_amount",
        "net_amount",
    )


def monthly_gross(settleable_transactions: DataFrame) -> DataFrame:
    """Count and sum the output of `filter_settleable` or `settlement_lines` per merchant and month."""
    return settleable_transactions.groupBy(*MERCHANT_MONTH_KEY).agg(
        F.count("*").alias("transaction_count"),
        F.sum("gross_amount").cast(MONEY_TOTAL_TYPE).alias("gross_payment_amount"),
    )


def with_payout(totals: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Add fee, tax and net amounts to monthly totals. Any deduction columns present are also subtracted from the net."""
    deduction_columns = [name for name in _DEDUCTION_COLUMNS if name in totals.columns]
    net_amount_sql = " - ".join(
        ["gross_payment_amount", *deduction_columns, "platform_fee", "tax_amount"]
    )
    return (
        totals.withColumn(
            "platform_fee",
            calculate_fee("gross_payment_amount", tariff.fee_rate).cast(
                MONEY_TOTAL_TYPE
            ),
        )
        .withColumn(
            "tax_amount",
            calculate_fee("platform_fee", tariff.tax_rate).cast(MONEY_TOTAL_TYPE),
        )
        .withColumn(
            "net_settlement_amount", F.expr(net_amount_sql).cast(MONEY_TOTAL_TYPE)
        )
    )


def settlement_headers(lines: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Aggregate `lines` to one settlement per merchant and month, with the fee on the monthly gross and no deductions."""
    totals = monthly_gross(lines).withColumns(
        {name: F.lit(0).cast(MONEY_TOTAL_TYPE) for name in _DEDUCTION_COLUMNS}
    )
    return with_payout(totals, tariff).select(
        settlement_id(*MERCHANT_MONTH_KEY).alias("settlement_id"),
        *MERCHANT_MONTH_KEY,
        F.last_day("settlement_period_start").alias("settlement_period_end"),
        "transaction_count",
        *_PAYOUT_COLUMNS,
    )


def settlement_net_of_deductions(
    transactions: DataFrame,
    refunds: DataFrame,
    settlements: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Calculate monthly payouts as gross minus refunds, chargebacks, fee and tax.

    Processed refunds are deducted in the month they were requested. Chargebacks come only from
    booked settlements that did not fail. A negative net amount is not carried forward.
    """
    processed_refunds = (
        get_latest_refunds(
            refunds, "merchant_id", "refund_status", "refund_timestamp", "refund_amount"
        )
        .where("refund_status = 'PROCESSED'")
        .select(
            "merchant_id",
            month_start("refund_timestamp").alias("settlement_period_start"),
            "refund_amount",
        )
    )
    chargebacks = _active_settlements(settlements).select(
        *MERCHANT_MONTH_KEY, "chargeback_deductions"
    )
    totals = (
        union_by_name([filter_settleable(transactions), processed_refunds, chargebacks])
        .groupBy(*MERCHANT_MONTH_KEY)
        .agg(
            money_or_zero(F.sum("gross_amount")).alias("gross_payment_amount"),
            money_or_zero(F.sum("refund_amount")).alias("refund_deductions"),
            money_or_zero(F.sum("chargeback_deductions")).alias(
                "chargeback_deductions"
            ),
        )
    )
    return with_payout(totals, tariff)


def settlement_reconciliation(
    transactions: DataFrame, settlements: DataFrame
) -> DataFrame:
    """Reconcile the gross amount from transactions against the booked gross for each merchant and month.

    `finding` is ``agrees``, ``differs``, ``not_booked`` or ``no_transactions``.
    """
    earned_totals = monthly_gross(filter_settleable(transactions)).selectExpr(
        *MERCHANT_MONTH_KEY, "gross_payment_amount AS earned_gross"
    )
    booked_totals = (
        _active_settlements(settlements)
        .groupBy(*MERCHANT_MONTH_KEY)
        .agg(F.sum("gross_payment_amount").alias("booked_gross"))
    )
    finding = (
        F.when(F.isnull("booked_gross"), "not_booked")
        .when(F.isnull("earned_gross"), "no_transactions")
        .when(F.col("booked_gross") == F.col("earned_gross"), "agrees")
        .otherwise("differs")
    )
    difference = (money_or_zero("booked_gross") - money_or_zero("earned_gross")).cast(
        MONEY_TOTAL_TYPE
    )
    return merge_on_keys(
        [earned_totals, booked_totals], MERCHANT_MONTH_KEY
    ).withColumns({"difference": difference, "finding": finding})


def _active_settlements(settlements: DataFrame) -> DataFrame:
    """Exclude failed settlements, since they are reissued, and truncate each period start to the month."""
    active_df = settlements.where("settlement_status <> 'FAILED'")
    return active_df.withColumn(
        "settlement_period_start", month_start("settlement_period_start")
    )
