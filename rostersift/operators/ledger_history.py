"""Historical analysis of the ledger's status log.

A URL's writes are ordered by ``seq``, never by timestamp. Writes without a URL are ignored, and
rows with the same ``seq`` are duplicates that count once.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostersift.functions.statuses import (
    FAILED,
    is_finished,
    is_outstanding,
    recognized,
)
from rostersift.functions.text import null_to_empty
from rostersift.operators.keyed import skew_join
from rostersift.operators.ordered import (
    with_window_columns,
    hot_key_blocks,
    deduplicate_rows,
)
from rostersift.schemas import ACCOUNT_URL_KEY

MIN_STREAK = 3


def get_write_history(
    status_log: DataFrame,
    *columns: Column | str,
    **window_columns: Mapping[str, Column]
) -> DataFrame:
    """Return the deduplicated writes with ``columns`` and per-URL ``window_columns``.

    See ``with_window_columns`` for the supported keyword arguments.
    """
    order = [F.col("seq")]
    block = hot_key_blocks(status_log, ACCOUNT_URL_KEY, order)
    writes = deduplicate_rows(
        _select_writes(status_log, *columns), ACCOUNT_URL_KEY, block
    )
    return with_window_columns(writes, ACCOUNT_URL_KEY, order, block, **window_columns)


def count_status_transitions(status_log: DataFrame) -> DataFrame:
    """Count the writes and distinct accounts for each status transition."""
    status_label = F.coalesce(recognized(F.col("status")), F.lit("unrecognized"))
    transitions = get_write_history(
        status_log,
        status_label.alias("to_status"),
        previous={"from_status": F.col("to_status")},
    )
    return (
        transitions.fillna("absent", "from_status")
        .groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("write_count"),
            F.count_distinct("account_id").alias("account_count"),
        )
    )


def find_stuck_urls(status_log: DataFrame, min_streak: int = MIN_STREAK) -> DataFrame:
    """Find URLs whose last ``min_streak`` or more writes failed. These would be retried forever."""
    is_failed = F.col("status").eqNullSafe(FAILED)
    failures = _select_writes(
        status_log.filter(is_failed), "logged_at", "message"
    ).distinct()
    last_non_failures = (
        status_log.filter(~is_failed)
        .groupBy(ACCOUNT_URL_KEY)
        .agg(F.max("seq").alias("last_break"))
    )
    in_streak = F.col("last_break").isNull() | (F.col("seq") > F.col("last_break"))
    return (
        skew_join(failures, last_non_failures, ACCOUNT_URL_KEY, "left")
        .groupBy(ACCOUNT_URL_KEY)
        .agg(
            F.count_if(in_streak).alias("streak"),
            F.count("*").alias("total_failures"),
            F.min_by("logged_at", F.when(in_streak, F.col("seq"))).alias(
                "failing_since"
            ),
            null_to_empty(F.max_by("message", "seq")).alias("last_message"),
        )
        .filter(F.col("streak") >= min_streak)
    )


def compute_daily_backlog(status_log: DataFrame) -> DataFrame:
    """Count each account's total, outstanding and finished URLs at the end of each day with writes.

    Writes are aggregated to one row per URL and day, then converted to count deltas. No window
    partition has more rows than there are days, and no daily ledger snapshot is built.
    """
    status = F.col("status")
    status_flags = {
        "outstanding": is_outstanding(status),
        "finished": is_finished(status),
    }
    daily_url_states = (
        _select_writes(
            status_log,
            F.col("logged_at").cast("date").alias("log_date"),
            *(flag.cast("int").alias(name) for name, flag in status_flags.items()),
        )
        .distinct()
        .groupBy(*ACCOUNT_URL_KEY, "log_date")
        .agg(
            F.count("*").alias("write_count"),
            F.max("seq").alias("seq"),
            *(F.max_by(name, "seq").alias(name) for name in status_flags),
        )
    )
    # An out-of-order write (later day, lower seq) must not overwrite the current state.
    url_window = Window.partitionBy(ACCOUNT_URL_KEY).orderBy("log_date")
    latest_state = F.max(F.struct("seq", F.lit(1).alias("total"), *status_flags)).over(
        url_window
    )
    count_columns = ["total", *status_flags]
    daily_deltas = (
        daily_url_states.withColumn("now", latest_state)
        .withColumn("before", F.lag("now").over(url_window))
        .groupBy("account_id", "log_date")
        .agg(
            F.sum("write_count").alias("write_count"),
            *(
                F.sum(F.col("now")[name] - F.zeroifnull(F.col("before")[name])).alias(
                    name
                )
                for name in count_columns
            ),
        )
    )
    account_window = Window.partitionBy("account_id").orderBy("log_date")
    return daily_deltas.withColumns(
        {name: F.sum(name).over(account_window) for name in count_columns}
    )


def _select_writes(status_log: DataFrame, *columns: Column | str) -> DataFrame:
    return status_log.filter(F.col("url").isNotNull()).select(
        *ACCOUNT_URL_KEY, "seq", *columns
    )
