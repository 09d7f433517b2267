from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pandas as pd
import pytest

from paymart.models.classifiers import PAYMENT_SUCCESS, transaction_features
from paymart.models.reliability import fit_bank_reliability
from paymart.operators.star import load_star
from paymart.plans import equivalent_sql
from paymart.plans import models as plans
from paymart.schema import PAYMENT_TRANSACTIONS
from paymart.sources.raw import RawZone
from tests.support import bag, query_records, read_table_rows, tuples
from tests.tables import (
    NOON,
    create_table_df,
    valid_parent_rows,
    make_transaction,
    write_tables,
)


def load_holdout_rows(folder: str) -> list[dict]:
    rows = read_table_rows(folder, "payment_transactions")
    return [row for row in rows if row["transaction_timestamp"] >= datetime(2025, 3, 1)]


def later_outcomes(folder: str) -> Counter:
    label_by_status = {"SUCCESS": True, "FAILED": False}
    return Counter(
        (row["transaction_id"], label_by_status.get(row["transaction_status"]))
        for row in load_holdout_rows(folder)
    )


def later_frauds(folder: str) -> Counter:
    refunds = query_records(folder, equivalent_sql()["fact_refunds"])
    fraud_ids = {
        row["transaction_id"] for row in refunds if row["refund_reason"] == "FRAUD"
    }
    successful_ids = [
        row["transaction_id"]
        for row in load_holdout_rows(folder)
        if row["transaction_status"] == "SUCCESS"
    ]
    return Counter(
        (transaction_id, transaction_id in fraud_ids)
        for transaction_id in successful_ids
    )


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_success_model_predicts_holdout_and_saved_model_reproduces_scores(
    spark, sample_dir, tmp_path
):
    scored_df = plans.payment_success_model(spark, sample_dir, str(tmp_path / "model"))
    assert bag(scored_df.drop("success_probability")) == later_outcomes(sample_dir)
    labeled_pdf = scored_df.dropna(subset="succeeded").toPandas()
    assert (
        area_under_curve(labeled_pdf.success_probability, labeled_pdf.succeeded) >= 0.65
    )
    assert labeled_pdf.success_probability.mean() == pytest.approx(
        labeled_pdf.succeeded.mean(), abs=0.03
    )
    rescored_df = PAYMENT_SUCCESS.score_with_saved(
        load_star(spark, sample_dir), plans.SCORED_FROM, str(tmp_path / "model")
    )
    assert bag(rescored_df) == bag(scored_df)


def test_fraud_model_predicts_holdout(spark, data_root):
    scored_pdf = plans.fraud_refund_model(spark, str(data_root / "sf0.1")).toPandas()
    assert (
        area_under_curve(scored_pdf.fraud_probability, scored_pdf.fraud_refunded)
        >= 0.72
    )
    assert (
        0.5
        <= scored_pdf.fraud_probability.mean() / scored_pdf.fraud_refunded.mean()
        <= 2
    )


@pytest.mark.parametrize(
    ("plan", "labels"),
    [
        (plans.payment_success_model, later_outcomes),
        (plans.fraud_refund_model, later_frauds),
    ],
    ids=["success", "fraud"],
)
def test_rows_with_null_and_unknown_ids_are_scored(harsh, awkward_dir, plan, labels):
    scored_df = plan(harsh, awkward_dir)
    assert bag(scored_df.drop(scored_df.columns[1])) == labels(awkward_dir)
    assert all(0 <= probability <= 1 for _, probability, _ in tuples(scored_df))


def test_probability_defaults_to_half_without_training_data(spark, tmp_path):
    folder = write_tables(tmp_path, payment_transactions=[make_transaction("1")])
    assert tuples(plans.payment_success_model(spark, folder, cutoff=NOON.date())) == [
        ("1", 0.5, True)
    ]


def test_features_do_not_leak_outcome_or_future_transactions(spark, tmp_path):
    later = NOON + timedelta(minutes=1)
    scenarios = {
        "lucky": [make_transaction("1")],
        "unlucky": [
            make_transaction("1", "FAILED", completed_at=later),
            make_transaction("0", transaction_timestamp=later),
        ],
    }
    stars = [
        load_star(
            spark,
            write_tables(
                tmp_path / name,
                **valid_parent_rows(),
                payment_transactions=transactions,
            ),
        )
        for name, transactions in scenarios.items()
    ]
    succeeded_df, failed_df = (
        transaction_features(star).where("transaction_id = '1'") for star in stars
    )
    assert tuples(succeeded_df.drop("transaction_status")) == tuples(
        failed_df.drop("transaction_status")
    )


def assert_marginals_match(fit_df) -> None:
    fit_pdf = fit_df.toArrow().to_pandas()
    weighted_counts = fit_pdf.total_transactions * fit_pdf.bank_factor
    assert list(fit_pdf.expected_successes) == pytest.approx(
        list(weighted_counts * fit_pdf.method_factor)
    )
    assert weighted_counts.sum() == pytest.approx(fit_pdf.total_transactions.sum())
    for group_column in ("payment_method_id", "bank_id"):
        marginals = fit_pdf.groupby(group_column)[
            ["successful", "expected_successes"]
        ].sum()
        assert list(marginals.expected_successes) == pytest.approx(
            list(marginals.successful), rel=0.0001, abs=0.05
        )


def test_fit_handles_high_cardinality_bank_ids(spark):
    transactions_df = spark.range(600_000).selectExpr(
        "string(id % 3) AS payment_method_id",
        "string(id % 40000) AS bank_id",
        "IF(pmod(hash(id), 10) < 5 + id % 3, 'SUCCESS', 'FAILED') AS transaction_status",
    )
    fit_df = fit_bank_reliability(transactions_df)
    assert fit_df.count() == 120_000
    assert_marginals_match(fit_df)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_fitted_factors_reproduce_method_and_bank_marginals(spark, request, data):
    folder = request.getfixturevalue(data)
    fit_df = fit_bank_reliability(RawZone(spark, folder).read(PAYMENT_TRANSACTIONS))
    outcomes = defaultdict(list)
    for row in read_table_rows(folder, "payment_transactions"):
        if (
            row["transaction_status"] in ("SUCCESS", "FAILED")
            and row["bank_id"] is not None
        ):
            outcomes[row["payment_method_id"], row["bank_id"]].append(
                row["transaction_status"] == "SUCCESS"
            )
    assert bag(fit_df.select(fit_df.columns[:4])) == Counter(
        (*key, len(labels), sum(labels)) for key, labels in outcomes.items()
    )
    assert_marginals_match(fit_df)


def test_bank_factor_controls_for_payment_method_mix(spark):
    counts = {
        ("card", "a"): (80, 20),
        ("wire", "a"): (4, 6),
        ("card", "b"): (8, 2),
        ("wire", "b"): (40, 60),
    }
    rows = [
        make_transaction("any", status, payment_method_id=method, bank_id=bank)
        for (method, bank), (successes, failures) in counts.items()
        for status in ["SUCCESS"] * successes + ["FAILED"] * failures
    ]
    fit_df = fit_bank_reliability(create_table_df(spark, PAYMENT_TRANSACTIONS, rows))
    assert dict(tuples(fit_df.select("bank_id", "bank_factor"))) == pytest.approx(
        {"a": 1, "b": 1}, abs=0.01
    )
    method_factors = dict(tuples(fit_df.select("payment_method_id", "method_factor")))
    assert method_factors == pytest.approx({"card": 0.8, "wire": 0.4}, abs=0.01)
