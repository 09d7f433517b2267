"""Plans for the standard reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paymart.operators import metrics
from paymart.operators.star import load_star
from paymart.reports import gateways, merchants, methods, platform
from paymart.rules import REPORTING_CALENDAR


def platform_volume_and_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total transaction, intent and gateway attempt counts, and the overall success rate."""
    return platform.platform_volume_and_success(load_star(spark, data_dir))


def intent_conversion_and_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion, abandonment and retry rates for payment intents."""
    return metrics.intent_conversion(load_star(spark, data_dir))


def gmv_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross merchandise value (GMV) and mean transaction value per currency."""
    return platform.gmv_by_currency(load_star(spark, data_dir))


def country_volume_and_gmv(
    spark: SparkSession, data_dir: str, country: str = "India"
) -> DataFrame:
    """Compute a country's transaction count and its GMV in local currency."""
    return platform.country_volume_and_gmv(load_star(spark, data_dir), country)


def platform_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, take rate and net payouts for paid settlements, overall and per currency."""
    return platform.platform_revenue(load_star(spark, data_dir))


def refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute refunds per successful transaction and the share of refunds due to fraud."""
    return platform.refund_rates(load_star(spark, data_dir))


def settlement_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean payout delay and the on-time settlement rate."""
    return platform.settlement_timeliness(load_star(spark, data_dir))


def monthly_gmv_trend(
    spark: SparkSession, data_dir: str, currency: str = "USD"
) -> DataFrame:
    """Compute monthly GMV for the given currency."""
    return platform.monthly_gmv_trend(load_star(spark, data_dir), currency)


def monthly_revenue_trend(
    spark: SparkSession, data_dir: str, calendar: tuple[date, date] = REPORTING_CALENDAR
) -> DataFrame:
    """Aggregate fees, payouts and gross volume by payout month."""
    return platform.monthly_revenue_trend(load_star(spark, data_dir, calendar))


def monthly_metric_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate key metrics by month, currency, method group and customer segment."""
    return platform.monthly_metric_slices(load_star(spark, data_dir))


def distinct_customers_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers, overall and per month."""
    return platform.distinct_customers_estimate(load_star(spark, data_dir))


def gateway_success_and_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute success and timeout rates per gateway."""
    return gateways.gateway_success_and_timeouts(load_star(spark, data_dir))


def gateway_latency_percentiles(
    spark: SparkSession, data_dir: str, exact: bool = False
) -> DataFrame:
    """Compute mean, p50, p95 and p99 latency per gateway."""
    return gateways.gateway_latency_percentiles(load_star(spark, data_dir), exact)


def gateway_latency_summary(
    spark: SparkSession, data_dir: str, exact: bool = True
) -> DataFrame:
    """Compute mean and p95 latency per gateway, ordered from fastest to slowest."""
    return gateways.gateway_latency_summary(load_star(spark, data_dir), exact)


def monthly_gateway_latency_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles per gateway and month."""
    return gateways.monthly_gateway_latency_exact(load_star(spark, data_dir))


def gateway_retry_and_first_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gateway retry rate and first-attempt success rate across transactions."""
    return metrics.gateway_retries(load_star(spark, data_dir))


def gateway_failover_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gateway failover paths and their payment recovery rates."""
    return gateways.gateway_failover_paths(load_star(spark, data_dir))


def failure_category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down failed attempts by failure category."""
    return gateways.failure_category_distribution(load_star(spark, data_dir))


def retryable_failure_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down failed attempts into retryable and non-retryable failures."""
    return gateways.retryable_failure_split(load_star(spark, data_dir))


def top_failure_reasons(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the `n` most frequent failure codes with their share of all failures."""
    return gateways.top_failure_reasons(load_star(spark, data_dir), n)


def bank_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gateway attempt failure rate per bank."""
    return gateways.bank_failure_report(load_star(spark, data_dir))


def success_rate_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the success rate per payment method."""
    return methods.success_rate_by_method(load_star(spark, data_dir))


def method_preference_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment method's share of transactions per merchant country."""
    return methods.method_preference_by_country(load_star(spark, data_dir))


def method_comparison(
    spark: SparkSession,
    data_dir: str,
    country: str = "India",
    method_names: Sequence[str] = ("UPI", "CREDIT_CARD"),
) -> DataFrame:
    """Compare the given payment methods within one country."""
    return methods.method_comparison(load_star(spark, data_dir), country, method_names)


def method_switch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payment method switch rate for intents with multiple transactions."""
    return metrics.method_switching(load_star(spark, data_dir))


def method_change_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment methods customers try after a failed transaction, with their success rates."""
    return methods.method_change_after_failure(load_star(spark, data_dir))


def weekend_success_rate(
    spark: SparkSession, data_dir: str, calendar: tuple[date, date] = REPORTING_CALENDAR
) -> DataFrame:
    """Compare weekend and weekday success rates."""
    return methods.weekend_success_rate(load_star(spark, data_dir, calendar))


def success_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the success rate per merchant country."""
    return merchants.success_rate_by_country(load_star(spark, data_dir))


def merchant_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the success rate per merchant, in ascending order."""
    return merchants.merchant_success_rate(load_star(spark, data_dir))


def merchant_refund_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's refunds as a share of its successful transactions."""
    return merchants.merchant_refund_rate(load_star(spark, data_dir))


def risk_tier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the success rate per merchant risk tier."""
    return merchants.risk_tier_performance(load_star(spark, data_dir))


def worst_merchants(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the `n` merchants with the lowest success rate."""
    return merchants.worst_merchants(load_star(spark, data_dir), n)


def refund_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant category's refunds as a share of its successful transactions."""
    return merchants.refund_rate_by_category(load_star(spark, data_dir))


def fraud_refunds_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and amount of fraud refunds per merchant country."""
    return merchants.fraud_refunds_by_country(load_star(spark, data_dir))


def top_merchants_by_refunds(
    spark: SparkSession, data_dir: str, n: int = 5
) -> DataFrame:
    """Return the top `n` merchants by refund count."""
    return merchants.top_merchants_by_refunds(load_star(spark, data_dir), n)


def top_merchants_by_gmv(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the top `n` merchants by GMV, per currency and overall."""
    return merchants.top_merchants_by_gmv(load_star(spark, data_dir), n)


def slowest_settled_merchants(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the `n` merchants with the longest payout delays."""
    return merchants.slowest_settled_merchants(load_star(spark, data_dir), n)


def merchant_drill_across(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute GMV and gateway attempt count per merchant."""
    return merchants.merchant_drill_across(load_star(spark, data_dir))


def merchant_health_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per merchant with its payment, gateway, refund and payout metrics."""
    return merchants.merchant_health_scorecard(load_star(spark, data_dir))
