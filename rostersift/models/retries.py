"""Training examples for predicting which failures a retry resolves."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersift.functions.statuses import FAILED, is_finished
from rostersift.functions.text import null_to_empty
from rostersift.models.classifier import categorical_term
from rostersift.operators.ledger_history import get_write_history
from rostersift.schemas import ACCOUNT_URL_KEY

HASH_BUCKETS = 2**12
# Cap on the failure count feature: URLs with at least this many failures share one category.
MANY_FAILURES = 6


def build_failure_examples(status_log: DataFrame) -> DataFrame:
    """Build one example per failed write, labelled ``resolved`` if the URL's next write finishes it.

    The label is null if there is no next write. Features use only the current and earlier writes.
    """
    is_failed = F.col("status") == FAILED
    history = get_write_history(
        status_log,
        "status",
        "logged_at",
        _normalize_error_message().alias("cause"),
        totals={"failures": is_failed.cast("int")},
        previous={
            "previous_status": null_to_empty(F.col("status")),
            "previous_cause": F.col("cause"),
        },
        following={"resolved": is_finished(F.col("status"))},
    )
    terms = F.array(
        categorical_term("cause", F.col("cause")),
        categorical_term("kind", F.substring_index("cause", ":", 1)),
        categorical_term("failures", F.least("failures", F.lit(MANY_FAILURES))),
        categorical_term("previous_status", F.col("previous_status")),
        categorical_term("same_cause", F.col("cause") == F.col("previous_cause")),
    )
    return history.filter(is_failed).select(
        "seq", *ACCOUNT_URL_KEY, "resolved", "logged_at", terms.alias("terms")
    )


def _normalize_error_message() -> Column:
    """Mask the numbers in the message, which would otherwise make every error unique."""
    return F.regexp_replace(null_to_empty(F.col("message")), r"\d+", "#")
