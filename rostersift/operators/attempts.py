"""Transformations for recorded removal attempts and their runs.

A run ends at its first timeout or HTTP error in ``seq`` order; later attempts are not counted.
Rows with the same ``seq`` are duplicates and are counted once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostersift.functions import decisions
from rostersift.functions.statuses import is_finished, is_outstanding
from rostersift.operators.keyed import skew_join
from rostersift.operators.ordered import (
    with_window_columns,
    hot_key_blocks,
    deduplicate_rows,
)
from rostersift.schemas import ACCOUNT_URL_KEY

STOP_SCHEMA = "run_id bigint, stop_seq bigint, ended string"

_RUN_KEY = ["run_id"]


def classify_attempts(attempts: DataFrame) -> DataFrame:
    """Return each attempt's connection status, success flag and message, even after its run ended."""
    return attempts.select(
        "seq",
        decisions.connection_status().alias("status"),
        decisions.succeeded().alias("success"),
        decisions.message().alias("message"),
    ).distinct()


def find_run_stops(attempts: DataFrame) -> DataFrame:
    """Return the ``stop_seq`` and stop reason (``ended``) of each stopped run."""
    return _aggregate_first_stops(
        attempts.filter(decisions.ends_run()), decisions.outcome()
    )


def filter_until_run_end(
    attempts: DataFrame, stops: DataFrame | None = None
) -> DataFrame:
    """Keep each run's attempts up to and including the one that ended it, without deduplicating.

    Pass ``stops`` if the attempts may continue runs from an earlier batch.
    """
    return (
        _flag_late_attempts(attempts, stops)
        .filter(~F.col("after_run_end"))
        .drop("after_run_end")
    )


def get_outcomes(attempts: DataFrame) -> DataFrame:
    """Return the outcome and ledger status (``new_status``) of each attempt up to its run's end."""
    outcomes = filter_until_run_end(attempts).select(
        "seq",
        "run_id",
        *ACCOUNT_URL_KEY,
        decisions.outcome().alias("outcome"),
        decisions.ledger_status_to_write().alias("new_status"),
    )
    return outcomes.distinct()


def get_ledger_writes(attempts: DataFrame) -> DataFrame:
    """Return the requested ledger writes, one row per attempt with a status to write."""
    # Deduplicate on the compact flags, before they are expanded into message strings.
    writes = attempts.filter(decisions.ledger_status_to_write().isNotNull()).distinct()
    return writes.select(
        *ACCOUNT_URL_KEY, *_ledger_write_columns(), F.col("seq").alias("attempt_seq")
    )


def get_latest_writes(attempts: DataFrame) -> DataFrame:
    """Return the write with the highest ``seq`` for each URL.

    In a streaming query, a write is emitted only in the micro-batch in which it arrives.
    """
    # In a streaming query this uses the batch timestamp, which is stable across replays.
    age = -F.unix_micros(F.current_timestamp())
    write = F.struct(
        F.col("seq").alias("attempt_seq"), age.alias("age"), *_ledger_write_columns()
    )
    return (
        attempts.filter(decisions.ledger_status_to_write().isNotNull())
        .select(*ACCOUNT_URL_KEY, write.alias("write"))
        .groupBy(ACCOUNT_URL_KEY)
        .agg(F.max("write").alias("latest"))
        .filter(F.col("latest.age") == age)
        .select(*ACCOUNT_URL_KEY, "latest.*")
        .drop("age")
    )


def get_run_steps(attempts: DataFrame) -> DataFrame:
    """Select the columns needed for run counters: ``run_id``, ``seq`` and ``outcome``."""
    return attempts.select(
        "run_id", "seq", decisions.outcome().alias("outcome")
    ).distinct()


def compute_run_counters(steps: DataFrame, stops: DataFrame | None = None) -> DataFrame:
    """Compute each run's outcome counts, stop position and reason, and number of dropped steps.

    ``steps`` is the output of ``get_run_steps``. The attempt that ends a run is excluded from all
    counters, although a timeout is written to the ledger.
    """
    outcome = F.col("outcome")
    stop_seq = F.col("stop_seq")
    if stops is None:
        stops = _find_stops_in_steps(steps)
    is_counted = stop_seq.isNull() | (F.col("seq") < stop_seq)
    return (
        skew_join(steps, stops, _RUN_KEY, "left")
        .groupBy(
            *_RUN_KEY, F.coalesce("ended", F.lit("completed")).alias("ended"), stop_seq
        )
        .agg(
            *(
                F.count_if(is_counted & (outcome == name)).alias(name)
                for name in decisions.COUNTED_OUTCOMES
            ),
            F.count_if(F.col("seq") > stop_seq).alias("dropped"),
        )
        .select(*_RUN_KEY, *decisions.COUNTED_OUTCOMES, "dropped", "ended", stop_seq)
    )


def update_run_counters(
    counters: DataFrame,
    new_steps: DataFrame,
    load_previous_steps: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Update the ``compute_run_counters`` output and ``last_seq`` for the runs in ``new_steps``.

    New steps are added incrementally. A run is recomputed only if a new step ends it before steps
    that were already counted; ``load_previous_steps`` must return the earlier steps of such runs.
    """
    previous_stops = counters.filter(F.isnotnull("stop_seq")).select(
        *_RUN_KEY, "stop_seq", "ended"
    )
    stops = (
        previous_stops.unionByName(_find_stops_in_steps(new_steps))
        .groupBy(_RUN_KEY)
        .agg(
            F.min("stop_seq").alias("stop_seq"),
            F.min_by("ended", "stop_seq").alias("ended"),
        )
    )
    new_stop_seq = F.col("stop_now")
    runs_to_recompute = (
        counters.join(
            stops.select(*_RUN_KEY, F.col("stop_seq").alias("stop_now")), _RUN_KEY
        )
        .filter(
            ~new_stop_seq.eqNullSafe(F.col("stop_seq"))
            & (new_stop_seq < F.col("last_seq"))
        )
        .select(_RUN_KEY)
    )
    counter_cols = [*decisions.COUNTED_OUTCOMES, "dropped"]
    valid_counters = counters.join(runs_to_recompute, _RUN_KEY, "left_anti").select(
        *_RUN_KEY, *counter_cols, "last_seq"
    )
    steps = new_steps.unionByName(load_previous_steps(runs_to_recompute))
    return (
        compute_run_counters(steps, stops)
        .unionByName(valid_counters, allowMissingColumns=True)
        .unionByName(
            steps.select(*_RUN_KEY, F.col("seq").alias("last_seq")),
            allowMissingColumns=True,
        )
        .groupBy(_RUN_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in counter_cols),
            *(F.max(name).alias(name) for name in ("ended", "stop_seq", "last_seq")),
        )
    )


def summarize_runs(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the counters for every requested run, with zeros for runs without attempts."""
    counters = compute_run_counters(get_run_steps(attempts)).drop("stop_seq")
    return (
        runs.select(_RUN_KEY)
        .join(counters, _RUN_KEY, "left")
        .fillna(0)
        .fillna("completed")
    )


def summarize_failure_reasons(attempts: DataFrame) -> DataFrame:
    """Count failures by day and reason, with each reason's share of all attempts that day."""
    attempt_date = F.col("ts").cast("date").alias("attempt_date")
    by_reason = (
        filter_until_run_end(attempts)
        .select(
            "seq",
            "account_id",
            attempt_date,
            decisions.failure_reason().alias("reason"),
        )
        .distinct()
        .groupBy("attempt_date", "reason")
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("account_id").alias("account_count"),
        )
    )
    # Each window partition has one row per reason, plus one for attempts that did not fail.
    day_total = F.sum("failures").over(Window.partitionBy("attempt_date"))
    with_share = by_reason.withColumn("day_share", F.col("failures") / day_total)
    return with_share.filter(F.col("reason").isNotNull())


def compare_dry_run_to_live(attempts: DataFrame) -> DataFrame:
    """Count dry-run attempts by their outcome and the next live outcome for the same profile."""
    order_by = [F.col("seq")]
    block = hot_key_blocks(attempts, ACCOUNT_URL_KEY, order_by)
    outcomes = filter_until_run_end(attempts).select(
        *ACCOUNT_URL_KEY, "seq", "dry_run", decisions.outcome().alias("outcome")
    )
    with_live_outcome = with_window_columns(
        deduplicate_rows(outcomes, ACCOUNT_URL_KEY, block),
        ACCOUNT_URL_KEY,
        order_by,
        block,
        following={"live_outcome": F.when(~F.col("dry_run"), F.col("outcome"))},
    )
    return (
        with_live_outcome.filter("dry_run")
        .fillna("none", "live_outcome")
        .groupBy(F.col("outcome").alias("dry_outcome"), "live_outcome")
        .agg(F.count("*").alias("attempt_count"))
    )


def explain_attempt_dispositions(attempts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Label each attempt as ``applied`` by a cleanup of ``ledger``, or with its first skip reason.

    This explains why a run's counters and the ledger's totals differ, and shows wasted visits.
    """
    flagged_attempts = _flag_late_attempts(attempts).select(
        "seq",
        "run_id",
        *ACCOUNT_URL_KEY,
        "after_run_end",
        decisions.ledger_status_to_write().alias("new_status"),
    )
    first_completions = (
        flagged_attempts.filter(
            ~F.col("after_run_end") & is_finished(F.col("new_status"))
        )
        .groupBy(ACCOUNT_URL_KEY)
        .agg(F.min("seq").alias("finished_at"))
    )
    ledger_entries = ledger.select(
        *ACCOUNT_URL_KEY, is_outstanding(F.col("status")).alias("outstanding")
    )
    disposition = (
        F.when(F.col("after_run_end"), "after_run_end")
        .when(F.col("new_status").isNull(), "nothing_to_write")
        .when(F.col("outstanding").isNull(), "not_in_ledger")
        .when(~F.col("outstanding"), "not_outstanding")
        .when(F.col("seq") > F.col("finished_at"), "finished_by_earlier_attempt")
        .otherwise("applied")
    )
    ledger_state = ledger_entries.join(first_completions, ACCOUNT_URL_KEY, "left")
    return skew_join(
        flagged_attempts.distinct(), ledger_state, ACCOUNT_URL_KEY, "left"
    ).select("seq", "run_id", *ACCOUNT_URL_KEY, disposition.alias("fate"))


def _find_stops_in_steps(steps: DataFrame) -> DataFrame:
    outcome = F.col("outcome")
    return _aggregate_first_stops(
        steps.filter(outcome.isin(decisions.ABORTED, decisions.TIMEOUT)), outcome
    )


def _aggregate_first_stops(stop_events: DataFrame, outcome: Column) -> DataFrame:
    is_aborted = F.min_by(outcome == decisions.ABORTED, "seq")
    stop_reason = F.when(is_aborted, "http_error").otherwise("timeout")
    return stop_events.groupBy(_RUN_KEY).agg(
        F.min("seq").alias("stop_seq"), stop_reason.alias("ended")
    )


def _flag_late_attempts(
    attempts: DataFrame, stops: DataFrame | None = None
) -> DataFrame:
    stops = (find_run_stops(attempts) if stops is None else stops).select(
        *_RUN_KEY, "stop_seq"
    )
    is_late = F.col("stop_seq").isNotNull() & (F.col("seq") > F.col("stop_seq"))
    flagged_attempts = skew_join(attempts, stops, _RUN_KEY, "left").withColumn(
        "after_run_end", is_late
    )
    return flagged_attempts.drop("stop_seq")


def _ledger_write_columns() -> list[Column]:
    status = decisions.ledger_status_to_write()
    message = decisions.message()
    return [status.alias("status"), message.alias("message"), F.col("ts")]
