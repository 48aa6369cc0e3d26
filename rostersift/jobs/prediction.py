"""Train a model on historical data, save it, and score the remaining rows with the saved model."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersift.jobs.reports import log
from rostersift.models import classifier, openings, retries
from rostersift.sources.scratch import materialize


@dataclass(frozen=True)
class Prediction:
    """Scores and evaluation metrics for the rows held out from training."""

    scores: DataFrame
    quality: classifier.EvaluationMetrics


def predict_unreplied(
    messages: DataFrame, accounts: DataFrame, model_folder: str, train_cutoff: str
) -> Prediction:
    """Predict the probability of no reply for conversations opened at or after ``train_cutoff``."""
    examples = openings.build_opening_examples(messages, accounts)
    is_train = F.col("opened_at") < _timestamp_literal(train_cutoff)
    examples = examples.withColumn("is_past", is_train).drop("opened_at")
    return _train_and_score(examples, "unreplied", model_folder, openings.HASH_BUCKETS)


def predict_retries(
    status_log: DataFrame, model_folder: str, train_cutoff: str
) -> Prediction:
    """Predict the retry success probability for failures that are recent or were never retried."""
    examples = retries.build_failure_examples(status_log)
    is_train = (F.col("logged_at") < _timestamp_literal(train_cutoff)) & F.col(
        "resolved"
    ).isNotNull()
    examples = examples.withColumn("is_past", is_train).drop("logged_at")
    return _train_and_score(examples, "resolved", model_folder, retries.HASH_BUCKETS)


def _train_and_score(
    examples: DataFrame, label: str, folder: str, num_buckets: int
) -> Prediction:
    examples = materialize(examples, "examples")
    classifier.train(examples.filter("is_past"), label, folder, num_buckets)
    scores = classifier.score(
        examples.filter(~F.col("is_past")).drop("is_past"), folder
    )
    metrics = classifier.quality(scores, label)
    log.info("Model of %s saved to %s: %s", label, folder, metrics)
    return Prediction(scores, metrics)


def _timestamp_literal(timestamp: str) -> Column:
    return F.lit(timestamp).cast("timestamp_ntz")
