"""Queries on recorded removal attempts."""

from pyspark.sql import DataFrame, SparkSession

from rostersift.operators import attempts
from rostersift.plans.starting_ledger import build_ledger_from_log
from rostersift.sources.tables import load_tables


def attempt_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connection status, success flag and message of each attempt."""
    return attempts.classify_attempts(*load_tables(spark, data_dir, "attempts"))


def attempt_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and ledger write of each attempt up to the end of its run."""
    return attempts.get_outcomes(*load_tables(spark, data_dir, "attempts"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's successful, failed and skipped attempts, and report how it ended."""
    return attempts.summarize_runs(
        *load_tables(spark, data_dir, "cleanup_runs", "attempts")
    )


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed attempts by day and reason."""
    return attempts.summarize_failure_reasons(*load_tables(spark, data_dir, "attempts"))


def dry_run_vs_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare dry-run outcomes with the next live attempt on the same profile."""
    return attempts.compare_dry_run_to_live(*load_tables(spark, data_dir, "attempts"))


def attempt_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a cleanup applies each attempt to the ledger, with the reason if not."""
    (recorded_attempts,) = load_tables(spark, data_dir, "attempts")
    return attempts.explain_attempt_dispositions(
        recorded_attempts, build_ledger_from_log(spark, data_dir)
    )
