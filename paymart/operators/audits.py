"""Business rules that no column declaration can state, as queries that find their exceptions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.functions.fees import calculate_fee
from paymart.functions.numbers import MONEY_TOTAL_TYPE
from paymart.operators.frames import union_by_name
from paymart.operators.ledger import (
    STANDARD_TARIFF,
    Tariff,
    get_latest_refunds,
    merchant_currency,
)
from paymart.operators.skew import skew_join
from paymart.operators.versions import drop_earliest_per_key, earliest_per_key
from paymart.rules import FAILED_ATTEMPT_STATUSES


def _explode_violations(rules: Mapping[str, Column]) -> Column:
    """A generator of one `rule` for each condition that holds."""
    return F.explode(
        F.array_compact(
            F.array(*[F.when(broken, name) for name, broken in rules.items()])
        )
    ).alias("rule")


def check_single_success(transactions: DataFrame) -> DataFrame:
    """Intents that were charged more than once, with the first charge and the amount taken beyond it."""
    order = ["transaction_timestamp", "transaction_id"]
    charges = transactions.where("transaction_status = 'SUCCESS'").select(
        "payment_intent_id", *order, "amount"
    )
    firsts = earliest_per_key(
        charges,
        ["payment_intent_id"],
        order,
        F.count("*").alias("success_count"),
        F.sum("amount").alias("charged"),
    )
    return firsts.where("success_count > 1").select(
        "payment_intent_id",
        "success_count",
        F.col("transaction_id").alias("first_transaction_id"),
        F.expr("charged - amount").cast(MONEY_TOTAL_TYPE).alias("extra_amount"),
    )


def check_refund_rules(refunds: DataFrame, transactions: DataFrame) -> DataFrame:
    """One row per refund and broken rule: only a success is refunded, in full, and only once."""
    current = get_latest_refunds(
        refunds, "transaction_id", "refund_amount", "refund_timestamp"
    )
    originals = transactions.select("transaction_id", "transaction_status", "amount")
    against_original = _explode_violations(
        {
            "not_successful": ~F.col("transaction_status").eqNullSafe("SUCCESS"),
            "amount_differs": F.col("refund_amount") != F.col("amount"),
        }
    )
    matched = skew_join(
        current, originals, ["transaction_id"], "left", "refund_id", probe=refunds
    )
    later = drop_earliest_per_key(
        current, ["transaction_id"], "refund_timestamp", "refund_id"
    )
    return union_by_name(
        [
            matched.select("refund_id", against_original, "transaction_id"),
            later.select(
                "refund_id", F.lit("second_refund").alias("rule"), "transaction_id"
            ),
        ]
    )


def check_merchant_currency(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Transactions that are not in the currency of their merchant's country, or whose country has none."""
    tries = transactions.select("transaction_id", "merchant_id", "currency")
    expected = merchant_currency(merchants).withColumnRenamed(
        "currency", "expected_currency"
    )
    return (
        skew_join(tries, expected, ["merchant_id"], "inner", "transaction_id")
        .where("currency IS DISTINCT FROM expected_currency")
        .select(
            "transaction_id",
            "merchant_id",
            "merchant_country",
            "currency",
            "expected_currency",
        )
    )


def check_failure_codes(attempts: DataFrame) -> DataFrame:
    """Successful attempts that carry a failure code, and failed ones that lack it."""
    status = F.col("attempt_status")
    has_code = F.isnotnull("failure_code")
    rule = F.when((status == "SUCCESS") & has_code, "code_on_success").when(
        status.isin(*FAILED_ATTEMPT_STATUSES) & ~has_code, "code_missing"
    )
    judged = attempts.select(
        "attempt_id", rule.alias("rule"), "attempt_status", "failure_code"
    )
    return judged.dropna(subset="rule").distinct()


def check_settlement_formula(
    settlements: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Booked settlements whose period is no calendar month, or whose fee, tax or net is off by a cent or more.

    Each figure is checked against the booked figures that it follows from, so one mistake is one finding.
    """

    def finding(rule: str, broken: Column, booked: Column, expected: Column) -> Column:
        amounts = [
            booked.cast(MONEY_TOTAL_TYPE).alias("booked_amount"),
            expected.cast(MONEY_TOTAL_TYPE).alias("expected_amount"),
        ]
        return F.when(broken, F.struct(F.lit(rule).alias("rule"), *amounts))

    def mismatch(rule: str, booked: str, expected: Column) -> Column:
        return finding(rule, F.col(booked) != expected, F.col(booked), expected)

    start = F.col("settlement_period_start")
    end = F.col("settlement_period_end")
    net = F.expr(
        "gross_payment_amount - refund_deductions - chargeback_deductions - platform_fee - tax_amount"
    )
    findings = F.array(
        finding(
            "period",
            (start != F.trunc(start, "month")) | (end != F.last_day(start)),
            F.lit(None),
            F.lit(None),
        ),
        mismatch(
            "fee",
            "platform_fee",
            calculate_fee("gross_payment_amount", tariff.fee_rate),
        ),
        mismatch("tax", "tax_amount", calculate_fee("platform_fee", tariff.tax_rate)),
        mismatch("net", "net_settlement_amount", net),
    )
    return settlements.select("settlement_id", F.inline(findings)).dropna(subset="rule")


def reconcile_lifecycle(
    intents: DataFrame, transactions: DataFrame, attempts: DataFrame
) -> DataFrame:
    """One row per transaction and way in which it disagrees with its gateway attempts, its own times or its intent.

    It finds money that was recorded but ``not_collected``, collected but ``not_recorded``, or ``collected_twice``.
    An attempt that was delivered twice counts once, and a transaction without a known intent is held against none.
    """
    calls = (
        attempts.select("attempt_id", "transaction_id", "attempt_status")
        .distinct()
        .groupBy("transaction_id")
    )
    counts = calls.agg(
        F.count("*").alias("attempt_count"),
        F.expr("count_if(attempt_status = 'SUCCESS') AS successful_attempts"),
    )
    intended = intents.selectExpr(
        "payment_intent_id",
        "struct(merchant_id, customer_id, currency, requested_amount AS amount) AS intended",
        "created_at AS opened_at",
        "expires_at",
    )
    joined = skew_join(
        transactions, intended, ["payment_intent_id"], "left", "transaction_id"
    )
    joined = joined.join(counts, "transaction_id", "left").fillna(
        0, ["attempt_count", "successful_attempts"]
    )
    broken = {
        "not_collected": "transaction_status = 'SUCCESS' AND successful_attempts = 0",
        "not_recorded": "transaction_status <> 'SUCCESS' AND successful_attempts > 0",
        "collected_twice": "successful_attempts > 1",
        "initiated_with_attempts": "transaction_status = 'INITIATED' AND attempt_count > 0",
        "bad_completion": (
            "transaction_status IN ('SUCCESS', 'FAILED') AND (completed_at >= transaction_timestamp) IS NOT TRUE"
        ),
        "differs_from_intent": "intended <> struct(merchant_id, customer_id, currency, amount)",
        "outside_intent_life": "transaction_timestamp < opened_at OR transaction_timestamp > expires_at",
    }
    rule = _explode_violations(
        {name: F.expr(condition) for name, condition in broken.items()}
    )
    details = [
        "merchant_id",
        "currency",
        "amount",
        "attempt_count",
        "successful_attempts",
    ]
    return joined.select("transaction_id", rule, *details)
