"""Plans that train models on transaction data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paymart.models.classifiers import FRAUD_REFUND, PAYMENT_SUCCESS
from paymart.models.reliability import fit_bank_reliability
from paymart.operators.star import load_star
from paymart.schema import PAYMENT_TRANSACTIONS
from paymart.sources.raw import RawZone
from paymart.sources.workspace import new_folder

# Time-based split: score the last quarter of the reporting calendar and train on earlier data.
SCORED_FROM = date(2025, 3, 1)


def bank_reliability_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit success rate as a method factor times a bank factor, to compare banks while controlling for method mix."""
    return fit_bank_reliability(RawZone(spark, data_dir).read(PAYMENT_TRANSACTIONS))


def payment_success_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = SCORED_FROM,
) -> DataFrame:
    """Train and save a payment success classifier, then score transactions from `cutoff` onwards."""
    model_dir = output_dir or new_folder(spark, "success-model")
    return PAYMENT_SUCCESS.train_and_score(
        load_star(spark, data_dir), cutoff, model_dir
    )


def fraud_refund_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = SCORED_FROM,
) -> DataFrame:
    """Train and save a fraud refund classifier, then score payments from `cutoff` onwards."""
    model_dir = output_dir or new_folder(spark, "fraud-model")
    return FRAUD_REFUND.train_and_score(load_star(spark, data_dir), cutoff, model_dir)
