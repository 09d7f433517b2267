"""Logistic regression models trained on historical transactions to score later ones.

Features use only information available when a transaction starts. Feature hashing handles unseen banks and
categories at scoring time without a vocabulary, and keeps the model size independent of the data.
"""

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.operators.facts import REFUNDS, TRANSACTIONS
from paymart.operators.frames import union_by_name
from paymart.operators.sequences import with_preceding_count
from paymart.operators.star import Star
from paymart.sources import workspace

_NUM_HASH_FEATURES = 2**13
_MAX_COUNTED_TRIES = 4
_ATTRIBUTES = (
    "payment_method_id",
    "currency",
    "risk_tier",
    "merchant_category",
    "customer_segment",
)
_COMMON_FEATURES = (*_ATTRIBUTES, "earlier_tries", "cross_border", "log_amount")


def transaction_features(star: Star) -> DataFrame:
    """Return one row per transaction with its ID, date, status and features. Unmatched keys give null features.

    The amount is bucketed by its rounded log2. On a log scale an exchange rate is a constant offset, which the
    model absorbs into the currency coefficient.
    """
    order_by = ["transaction_timestamp", "transaction_id"]
    base_cols = ["transaction_date", "transaction_status", "bank_id", *_ATTRIBUTES]
    input_cols = ["payment_intent_id", "amount", "merchant_country", "customer_country"]
    enriched = star.select(
        TRANSACTIONS, [*order_by, *base_cols, *input_cols], keep_unmatched=True
    )
    return with_preceding_count(
        enriched, "payment_intent_id", order_by, probe=star.scan(TRANSACTIONS)
    ).select(
        "transaction_id",
        *base_cols,
        F.least("earlier_rows", F.lit(_MAX_COUNTED_TRIES))
        .cast("string")
        .alias("earlier_tries"),
        (F.col("merchant_country") != F.col("customer_country")).alias("cross_border"),
        F.rint(F.log2(F.abs("amount") + 1)).alias("log_amount"),
    )


def _success_examples(star: Star) -> DataFrame:
    status = F.col("transaction_status")
    succeeded = F.when(status.isin("SUCCESS", "FAILED"), status == "SUCCESS")
    return transaction_features(star).withColumn("succeeded", succeeded)


def _fraud_examples(star: Star) -> DataFrame:
    fraud_refunds = (
        star.rows(REFUNDS, ["transaction_id", "refund_reason"])
        .where("refund_reason = 'FRAUD'")
        .distinct()
    )
    successes = transaction_features(star).where("transaction_status = 'SUCCESS'")
    return successes.join(fraud_refunds, "transaction_id", "left").withColumn(
        "fraud_refunded", F.isnotnull("refund_reason")
    )


def load_model(model_dir: str) -> PipelineModel:
    """Load the model that `Classifier.train_and_score` saved in `model_dir`."""
    return PipelineModel.load(f"{model_dir}/model")


class Classifier(NamedTuple):
    """A binary classifier. `examples` builds rows with a boolean `label`, which is null if the outcome is unknown."""

    examples: Callable[[Star], DataFrame]
    features: Sequence[str]
    label: str
    probability: str

    def train(self, examples: DataFrame) -> PipelineModel:
        """Fit a model on the labeled examples.

        All features are discrete, so identical examples are first aggregated into weighted rows. The solver then
        iterates over the distinct combinations, whose number does not grow with transaction volume.
        """
        labeled = examples.dropna(subset=self.label).withColumn(
            "label", F.col(self.label).cast("double")
        )
        weighted_examples = workspace.checkpoint(
            labeled.groupBy(*self.features, "label").count()
        )
        # Add one featureless example per class so the fit is defined even for empty or single-class training data.
        prior = examples.sparkSession.range(0, 2, numPartitions=1).selectExpr(
            "double(id) AS label", "1L AS count"
        )
        hasher = FeatureHasher(
            inputCols=list(self.features),
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
        )
        regression = LogisticRegression(
            weightCol="count", regParam=1e-4, maxIter=25, family="binomial"
        )
        return Pipeline(stages=[hasher, regression]).fit(
            union_by_name([weighted_examples, prior])
        )

    def score(self, model: PipelineModel, examples: DataFrame) -> DataFrame:
        """Return the predicted probability and actual label for each example."""
        probability = vector_to_array(F.col("probability"))[1].alias(self.probability)
        return model.transform(examples).select(
            "transaction_id", probability, self.label
        )

    def train_and_score(self, star: Star, cutoff: date, model_dir: str) -> DataFrame:
        """Train on transactions before `cutoff`, save the model in `model_dir`, and score those from `cutoff` on."""
        columns = ["transaction_id", "transaction_date", *self.features, self.label]
        examples = workspace.written(self.examples(star).select(*columns))
        is_training = F.col("transaction_date") < cutoff
        self.train(examples.where(is_training)).write().overwrite().save(
            f"{model_dir}/model"
        )
        # Reload the model to drop its training summary, which would otherwise be serialized with every task.
        return self.score(load_model(model_dir), examples.where(~is_training))

    def score_with_saved(self, star: Star, since: date, model_dir: str) -> DataFrame:
        """Score transactions on or after `since` with a model saved by `train_and_score`."""
        return self.score(
            load_model(model_dir),
            self.examples(star).where(F.col("transaction_date") >= since),
        )


PAYMENT_SUCCESS = Classifier(
    _success_examples,
    (*_COMMON_FEATURES, "bank_id"),
    "succeeded",
    "success_probability",
)

# Fraud is too rare to estimate a coefficient per bank.
FRAUD_REFUND = Classifier(
    _fraud_examples, _COMMON_FEATURES, "fraud_refunded", "fraud_probability"
)
