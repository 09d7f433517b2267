from collections import defaultdict
from decimal import Decimal

import pytest

from paymart.operators import metrics
from paymart.operators.catalogue import CATALOGUE, compute_metric
from paymart.operators.measures import Slice
from paymart.operators.star import load_star
from paymart.plans import reports
from tests.support import bag, read_table_rows, tuples
from tests.tables import NOON, valid_parent_rows, make_transaction, write_tables


def test_metrics_for_intent_that_succeeds_after_two_failures(spark, tmp_path):
    transactions = [
        make_transaction("1", "FAILED"),
        make_transaction("2", "FAILED"),
        make_transaction("3", payment_method_id="other"),
    ]
    attempts = [
        {"attempt_id": attempt_id, "transaction_id": "3"} for attempt_id in "abcc"
    ]
    folder = write_tables(
        tmp_path,
        **valid_parent_rows(),
        payment_transactions=transactions,
        payment_attempts=attempts,
    )
    assert tuples(reports.platform_volume_and_success(spark, folder)) == [
        (3, 1, 3, 33.33)
    ]
    assert tuples(reports.intent_conversion_and_retries(spark, folder)) == [
        (1, 100, 0, 100, 3)
    ]
    assert tuples(reports.method_switch_summary(spark, folder)) == [(1, 1, 100)]
    assert tuples(reports.merchant_drill_across(spark, folder)) == [
        ("x", "x", Decimal(100), 3)
    ]
    assert tuples(reports.country_volume_and_gmv(spark, folder, "x")) == [
        ("x", None, 3, None)
    ]


def test_null_settlement_date_misses_sla_and_is_excluded_from_trend(spark, tmp_path):
    settlement_dates = [NOON.date().replace(day=13), NOON.date().replace(day=14), None]
    settled_row = {"settlement_status": "SETTLED", "platform_fee": Decimal(1)}
    folder = write_tables(
        tmp_path,
        settlements=[
            settled_row | {"settlement_date": day} for day in settlement_dates
        ],
    )
    assert tuples(reports.settlement_timeliness(spark, folder)) == [(3, 3.5, 33.33)]
    trend_df = reports.monthly_revenue_trend(
        spark, folder, calendar=(NOON.date(), settlement_dates[0])
    )
    assert tuples(trend_df) == [(2024, "July", 1, 0, 0)]


@pytest.mark.parametrize("name", CATALOGUE)
def test_grouping_by_country_matches_filtering_by_country(spark, awkward_dir, name):
    star = load_star(spark, awkward_dir)
    filtered_df = compute_metric(star, name, where={"merchant_country": "India"})
    grouped_df = compute_metric(star, name, by=["merchant_country"]).where(
        "merchant_country = 'India'"
    )
    # Skip percent-of-total columns: the denominator covers all countries when grouped, but only one when filtered.
    compared_columns = [
        column
        for column in filtered_df.columns
        if column not in ("pct_of_total", "pct_of_failures")
    ]
    assert (
        set(tuples(grouped_df.select(*compared_columns)))
        == set(tuples(filtered_df.select(*compared_columns)))
        != set()
    )


def test_pre_join_aggregation_matches_post_join_aggregation(harsh, awkward_dir):
    star = load_star(harsh, awkward_dir)
    group_by = ["risk_tier", "bank_name"]
    filters = {"method_group": ["CARD", "UPI"], "attempt_status": "TIMEOUT"}
    joined_df = star.select("fact_attempts", [*group_by, *filters])
    expected_df = (
        joined_df.where(
            "method_group IN ('CARD', 'UPI') AND attempt_status = 'TIMEOUT'"
        )
        .groupBy(*group_by)
        .count()
    )
    assert (
        bag(compute_metric(star, "total_gateway_attempts", group_by, filters))
        == bag(expected_df)
        != {}
    )


def test_filter_contradicting_metric_returns_no_rows(spark, awkward_dir):
    assert compute_metric(
        load_star(spark, awkward_dir), "gmv", where={"transaction_status": "FAILED"}
    ).isEmpty()


def test_string_filter_applies_to_boolean_column_used_by_metric(spark, awkward_dir):
    split_df = compute_metric(
        load_star(spark, awkward_dir),
        "retryable_failure_split",
        where={"is_retryable": "true"},
    )
    assert tuples(split_df.drop("failure_count")) == [(True, 100)]


def test_rejects_unknown_metric_or_dimension(spark, awkward_dir):
    star = load_star(spark, awkward_dir)
    with pytest.raises(ValueError, match="no metric is called"):
        compute_metric(star, "happiness")
    with pytest.raises(ValueError, match="gateway_provider"):
        compute_metric(star, "take_rate", by=["gateway_provider"])


def test_distinct_customers_are_estimated_within_five_percent(setting):
    spark, folder = setting
    customers_by_period = defaultdict(list, ALL=[])
    for row in read_table_rows(folder, "payment_transactions"):
        for period in ("ALL", f"{row['transaction_timestamp']:%Y-%m}"):
            customers_by_period[period].append(row["customer_id"])
    assert sorted(tuples(reports.distinct_customers_estimate(spark, folder))) == [
        (period, len(ids), pytest.approx(len(set(ids) - {None}), rel=0.05))
        for period, ids in sorted(customers_by_period.items())
    ]
    exact_df = metrics.distinct_customers(load_star(spark, folder), exact=True)
    assert tuples(exact_df) == [(len(set(customers_by_period["ALL"]) - {None}),)]


def test_approximate_percentiles_are_within_half_a_percentile(setting):
    spark, folder = setting
    attempts = {
        row["attempt_id"]: row for row in read_table_rows(folder, "payment_attempts")
    }.values()
    approx_rows = reports.gateway_latency_percentiles(spark, folder).collect()
    exact_df = metrics.attempt_latency(
        load_star(spark, folder), Slice(["gateway_provider"]), exact=True
    )
    assert {row[:3] for row in approx_rows} == {row[:3] for row in exact_df.collect()}
    for gateway in approx_rows:
        latencies = [
            row["latency_ms"]
            for row in attempts
            if row["gateway_provider"] == gateway.gateway_provider
        ]
        values = sorted(latency for latency in latencies if latency is not None)
        for column, percentile in metrics.LATENCY_PERCENTILES.items():
            if values:
                low, high = (
                    values[-(-len(values) * (2 * percentile + offset) // 200) - 1]
                    for offset in (-1, 1)
                )
                assert low <= gateway[column] <= high
            else:
                assert gateway[column] is None
