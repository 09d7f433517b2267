"""The metric catalogue: every named metric with its description, standard grouping and output columns."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from paymart.operators import metrics
from paymart.operators.measures import Slice
from paymart.operators.star import Star, unique_names


class Metric(NamedTuple):
    """A metric definition. `figures` are selected from the output of `family`; `by` lists required grouping columns.

    Groups that do not satisfy `having` are filtered out.
    """

    meaning: str
    family: Callable[[Star, Slice], DataFrame]
    figures: Sequence[str]
    by: Sequence[str] = ()
    having: str = "true"


_VOLUME_METRICS = {
    "total_payment_volume": Metric(
        "The number of transactions in any status; a count, not an amount.",
        metrics.payment_success,
        ["total_transactions AS total_payment_volume"],
    ),
    "total_payment_intents": Metric(
        "Checkouts that led to a transaction.", metrics.intent_volume, ["total_intents"]
    ),
    "total_gateway_attempts": Metric(
        "Calls made to gateways.", metrics.attempt_outcomes, ["total_attempts"]
    ),
    "distinct_customers": Metric(
        "An estimate of how many different customers tried to pay.",
        metrics.distinct_customers,
        ["distinct_customers"],
    ),
}

_OUTCOME_METRICS = {
    "payment_success_rate": Metric(
        "Successful transactions over all, cancelled and open ones included.",
        metrics.payment_success,
        ["success_rate_pct"],
    ),
    "payment_completion_rate": Metric(
        "Intents that were paid in the end, however many tries it took.",
        metrics.intent_conversion,
        ["completion_rate_pct"],
    ),
    "gmv": Metric(
        "The sum of successful amounts.", metrics.gross_value, ["gmv"], ["currency"]
    ),
    "avg_transaction_value": Metric(
        "The mean successful amount.",
        metrics.gross_value,
        ["avg_transaction_value"],
        ["currency"],
    ),
    "platform_revenue": Metric(
        "Fees kept from paid settlements.", metrics.payouts, ["total_platform_revenue"]
    ),
    "take_rate": Metric(
        "Those fees as a share of the settled gross.",
        metrics.payouts,
        ["take_rate_pct"],
    ),
    "net_payment_value": Metric(
        "Money that reached merchants: the one figure that sums up the platform's work.",
        metrics.payouts,
        ["net_payment_value"],
    ),
}

_RISK_METRICS = {
    "transaction_retry_rate": Metric(
        "Intents that needed more than one transaction.",
        metrics.intent_conversion,
        ["retry_rate_pct"],
    ),
    "gateway_retry_rate": Metric(
        "Transactions that needed more than one attempt.",
        metrics.gateway_retries,
        ["gateway_retry_rate_pct"],
    ),
    "refund_rate": Metric(
        "Refunds in any status per success.", metrics.refund_rate, ["refund_rate_pct"]
    ),
    "fraud_refund_rate": Metric(
        "Refunds that are due to fraud.",
        metrics.refund_volume,
        ["fraud_refund_rate_pct"],
    ),
    "settlement_delay": Metric(
        "Mean days from the end of a period to its payout.",
        metrics.payouts,
        ["avg_settlement_delay_days"],
    ),
    "settlement_sla_compliance": Metric(
        "Payouts made within three days.", metrics.payouts, ["sla_compliance_pct"]
    ),
}

_GATEWAY_METRICS = {
    "gateway_success_rate": Metric(
        "Attempts that succeed, per gateway.",
        metrics.attempt_outcomes,
        ["total_attempts", "successful", "success_rate_pct"],
        ["gateway_provider"],
    ),
    "gateway_latency_percentiles": Metric(
        "Typical and slow response times, per gateway.",
        metrics.attempt_latency,
        list(metrics.LATENCY_PERCENTILES),
        ["gateway_provider"],
    ),
    "gateway_timeout_rate": Metric(
        "Attempts that time out, per gateway.",
        metrics.attempt_outcomes,
        ["timeout_rate_pct"],
        ["gateway_provider"],
    ),
    "first_attempt_success_rate": Metric(
        "Transactions whose very first attempt succeeds.",
        metrics.gateway_retries,
        ["first_attempt_success_rate_pct"],
    ),
}

_CUSTOMER_METRICS = {
    "method_preference_by_region": Metric(
        "Each method's share of the transactions in a merchant country.",
        metrics.method_shares,
        ["transaction_count", "share_pct AS pct_of_country"],
        ["merchant_country", "method_name"],
    ),
    "method_switch_rate": Metric(
        "Retried intents in which the method changed.",
        metrics.method_switching,
        ["method_switch_rate_pct"],
    ),
    "dropoff_rate": Metric(
        "Intents that the checkout marked failed.",
        metrics.intent_conversion,
        ["dropoff_rate_pct"],
    ),
}

_MERCHANT_METRICS = {
    "merchant_success_rate": Metric(
        "The success rate per merchant name and category.",
        metrics.payment_success,
        ["total_transactions", "success_rate_pct"],
        ["merchant_name", "merchant_category"],
    ),
    "merchant_refund_rate": Metric(
        "The refund rate of each merchant that has a success.",
        metrics.refund_rate,
        ["total_successful", "total_refunds", "refund_rate_pct"],
        ["merchant_id", "merchant_name", "merchant_category"],
        having="total_successful > 0",
    ),
    "risk_tier_performance": Metric(
        "The success rate per merchant risk tier.",
        metrics.payment_success,
        ["total_transactions", "success_rate_pct"],
        ["risk_tier"],
    ),
}

_FAILURE_METRICS = {
    "failure_category_distribution": Metric(
        "Failed attempts by the side that caused them.",
        metrics.failure_shares,
        ["failure_count", "pct_of_total"],
        ["failure_category"],
    ),
    "bank_decline_rate": Metric(
        "Attempts that fail for any cause, per bank.",
        metrics.attempt_outcomes,
        ["total_attempts", "failure_rate_pct AS decline_rate_pct"],
        ["bank_name", "bank_country"],
        having="bank_name IS NOT NULL",
    ),
    "retryable_failure_split": Metric(
        "Failed attempts that were worth another try, against those that were not.",
        metrics.failure_shares,
        ["failure_count", "pct_of_total AS pct_of_failures"],
        ["is_retryable"],
    ),
}

CATALOGUE = (
    _VOLUME_METRICS
    | _OUTCOME_METRICS
    | _RISK_METRICS
    | _GATEWAY_METRICS
    | _CUSTOMER_METRICS
    | _MERCHANT_METRICS
    | _FAILURE_METRICS
)


def compute_metric(
    star: Star,
    name: str,
    by: Sequence[str] = (),
    where: Mapping[str, object] | None = None,
) -> DataFrame:
    """Compute a catalogue metric, with additional grouping columns `by` and filters `where`."""
    if name not in CATALOGUE:
        raise ValueError(
            f"no metric is called {name!r}; choose from {', '.join(CATALOGUE)}"
        )
    metric = CATALOGUE[name]
    metric_slice = Slice(unique_names(by, metric.by), where or {})
    return (
        metric.family(star, metric_slice)
        .where(metric.having)
        .selectExpr(*metric_slice.by, *metric.figures)
    )
