"""Queries that train and apply machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from rostersift.jobs.prediction import predict_retries, predict_unreplied
from rostersift.models import themes
from rostersift.sources.scratch import new_scratch_path
from rostersift.sources.tables import load_tables


def unreplied_prediction(
    spark: SparkSession, data_dir: str, learn_before: str = "2025-01-01"
) -> DataFrame:
    """Predict the probability that each recent opening message receives no reply."""
    tables = load_tables(spark, data_dir, "messages", "accounts")
    return predict_unreplied(
        *tables, new_scratch_path(spark, "model"), learn_before
    ).scores


def retry_prediction(
    spark: SparkSession, data_dir: str, learn_before: str = "2025-08-15"
) -> DataFrame:
    """Predict the probability that a retry resolves each recent or unresolved failure."""
    tables = load_tables(spark, data_dir, "status_log")
    return predict_retries(
        *tables, new_scratch_path(spark, "model"), learn_before
    ).scores


def unreplied_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster unreplied conversations by theme for bulk review of removal candidates."""
    return themes.cluster_unreplied_conversations(
        *load_tables(spark, data_dir, "messages", "accounts")
    )
