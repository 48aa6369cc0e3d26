"""The work ledger: one row per account and exact URL, with its removal status.

URLs are never normalized here. Functions that change the ledger return the rows to upsert;
``rostersift.jobs.ledger`` persists them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersift.functions.statuses import (
    FAILED,
    NOT_CONNECTED,
    PENDING,
    SUCCESS,
    is_finished,
    is_outstanding,
    recognized,
)
from rostersift.functions.text import null_to_empty
from rostersift.operators.keyed import last_per_key, skew_join, top_per_key
from rostersift.operators.ordered import number_rows
from rostersift.schemas import ACCOUNT_KEY, ACCOUNT_URL_KEY
from rostersift.sources.scratch import materialize

# Maximum number of profiles visited in a dry run.
DRY_RUN_BATCH = 5
# Largest limit that Spark pushes down before a shuffle.
MAX_EARLY_LIMIT = 1000
TOTALLED_STATUSES = (SUCCESS, FAILED, NOT_CONNECTED, PENDING)

# ``seq`` and ``attempt_seq`` are high-water marks for the log writes and attempts applied to a row.
# They make reapplying the same input idempotent. ``source`` and ``source_id`` identify what queued
# the URL, and ``writes`` counts the attempts applied to it. The row's last write is ordered by
# ``commit_no``, which the stored ledger assigns, and then by its ``place`` within that commit.
LEDGER_COLUMNS = {
    "account_id": "bigint",
    "url": "string",
    "status": "string",
    "message": "string",
    "ts": "timestamp_ntz",
    "seq": "bigint",
    "source": "string",
    "source_id": "bigint",
    "attempt_seq": "bigint",
    "writes": "bigint",
    "commit_no": "bigint",
    "place": "array<bigint>",
}
LEDGER_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in LEDGER_COLUMNS.items()
)

_WRITE_ORDER = ["commit_no", "place", "url"]


def as_new_rows(df: DataFrame, sort_key: Column) -> DataFrame:
    """Project uncommitted rows onto the ledger schema, storing ``sort_key`` as their ``place``."""
    order_columns = {
        "commit_no": F.lit(None).cast("bigint"),
        "place": sort_key.cast("array<bigint>"),
    }
    return df.withColumns(order_columns).select(*LEDGER_COLUMNS)


def replay_log(status_log: DataFrame) -> DataFrame:
    """Rebuild the ledger from a status log.

    The write with the highest ``seq`` replaces the whole row, regardless of its timestamp.
    """
    latest_writes = last_per_key(
        status_log.filter(F.col("url").isNotNull()), ACCOUNT_URL_KEY, "seq"
    )
    ledger_rows = latest_writes.withColumns(
        {
            "message": null_to_empty(F.col("message")),
            "ts": F.coalesce("ts", "logged_at"),
            "source": F.lit("log"),
            "source_id": F.lit(None).cast("bigint"),
            "attempt_seq": F.lit(None).cast("bigint"),
            "writes": F.lit(0).cast("bigint"),
        }
    )
    return as_new_rows(ledger_rows, F.array("seq"))


def merge_log(ledger: DataFrame, status_log: DataFrame) -> DataFrame:
    """Merge a status log into the ledger and return all rows.

    ``change`` is ``inserted``, ``replaced`` or ``kept``, and ``previous_status`` is the row's status
    before the merge.
    """
    values = F.struct(*(name for name in LEDGER_COLUMNS if name not in ACCOUNT_URL_KEY))
    old, new = F.col("old"), F.col("new")
    is_newer = new.isNotNull() & (old["seq"].isNull() | (new["seq"] > old["seq"]))
    merged_row = F.when(
        is_newer, new.withField("attempt_seq", old["attempt_seq"])
    ).otherwise(old)
    change_type = (
        F.when(old.isNull(), "inserted").when(is_newer, "replaced").otherwise("kept")
    )
    return (
        ledger.select(*ACCOUNT_URL_KEY, values.alias("old"))
        .join(
            replay_log(status_log).select(*ACCOUNT_URL_KEY, values.alias("new")),
            ACCOUNT_URL_KEY,
            "full",
        )
        .select(
            *ACCOUNT_URL_KEY, merged_row.alias("row"), change_type.alias("change"), old
        )
        .select(
            *ACCOUNT_URL_KEY, "row.*", "change", old["status"].alias("previous_status")
        )
    )


def build_status_overrides(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Build upserts for manual ``status`` overrides from ``updates`` (one row per account and URL).

    The whole row is replaced: ``message`` defaults to empty and ``ts`` to the current time.
    """
    metadata = ledger.select(
        *ACCOUNT_URL_KEY, "seq", "source", "source_id", "attempt_seq", "writes"
    )
    missing_columns = {
        name: F.lit(None) for name in ("message", "ts") if name not in updates.columns
    }
    defaults = {
        "message": null_to_empty(F.col("message")),
        "ts": F.coalesce(F.col("ts").cast("timestamp_ntz"), F.localtimestamp()),
        "source": F.coalesce("source", F.lit("hand")),
        "writes": F.zeroifnull("writes"),
    }
    overrides = updates.filter(F.col("url").isNotNull()).join(
        metadata, ACCOUNT_URL_KEY, "left"
    )
    return as_new_rows(
        overrides.withColumns(missing_columns).withColumns(defaults), F.array()
    )


def get_applied_writes(ledger: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the new attempt writes made while their ledger row was still outstanding.

    Failures are retried up to the first attempt that finishes the row, finished work is never
    redone, and attempts on URLs outside the ledger are ignored. Each write includes its
    ``replaced_status``.
    """
    current_status = F.col("status").alias("found_status")
    outstanding = filter_outstanding(ledger).select(
        *ACCOUNT_URL_KEY, current_status, *_preserved_columns()
    )
    new_writes = materialize(
        skew_join(writes, outstanding, ACCOUNT_URL_KEY).filter(_is_new_attempt()),
        "writes",
    )
    seq = F.col("attempt_seq")
    bounds = new_writes.groupBy(ACCOUNT_URL_KEY).agg(
        F.min(seq).alias("started_at"),
        F.min(F.when(is_finished(F.col("status")), seq)).alias("finished_at"),
    )
    is_applicable = F.col("finished_at").isNull() | (seq <= F.col("finished_at"))
    # Only a failure leaves a row outstanding, so every later write replaces a failed status.
    replaced_status = F.when(
        seq == F.col("started_at"), F.col("found_status")
    ).otherwise(FAILED)
    applied_writes = skew_join(new_writes, bounds, ACCOUNT_URL_KEY).filter(
        is_applicable
    )
    return applied_writes.withColumn("replaced_status", replaced_status)


def get_updated_rows(applied_writes: DataFrame) -> DataFrame:
    """Build ledger rows from the latest applied write for each account and URL."""
    latest_write = F.max(
        F.struct("attempt_seq", "status", "message", "ts", "seq", "source", "source_id")
    )
    write_count = F.zeroifnull(F.max("writes")) + F.count("*")
    updated = applied_writes.groupBy(ACCOUNT_URL_KEY).agg(
        latest_write.alias("last"), write_count.alias("writes")
    )
    return as_new_rows(
        updated.select(*ACCOUNT_URL_KEY, "last.*", "writes"), F.array("attempt_seq")
    )


def build_result_upserts(ledger: DataFrame, writes: DataFrame) -> DataFrame:
    """Build upserts from the latest new attempt per account and URL, regardless of status."""
    metadata = ledger.select(*ACCOUNT_URL_KEY, *_preserved_columns())
    new_writes = skew_join(writes, metadata, ACCOUNT_URL_KEY, "left").filter(
        _is_new_attempt()
    )
    return get_updated_rows(new_writes).fillna("attempt", "source")


def filter_outstanding(ledger: DataFrame) -> DataFrame:
    """Return the outstanding rows: those that are pending, failed or have no status."""
    return ledger.filter(is_outstanding(F.col("status")))


def status_lookup(urls: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add an ``in_ledger`` flag to each URL, along with its ``status`` if recognized."""
    statuses = ledger.select(
        *ACCOUNT_URL_KEY,
        F.lit(True).alias("in_ledger"),
        recognized(F.col("status")).alias("status"),
    )
    return skew_join(urls, statuses, ACCOUNT_URL_KEY, "left").fillna(False, "in_ledger")


def totals(ledger: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each account's per-status, total and ``outstanding`` counts, plus ``extra_aggs``."""
    counts = (
        F.count_if(cond).alias(name)
        for name, cond in _total_conditions(F.col("status")).items()
    )
    return ledger.groupBy(ACCOUNT_KEY).agg(*counts, *extra_aggs)


def compute_total_deltas(merged: DataFrame) -> DataFrame:
    """Compute the change in each account's ``totals`` from the output of ``merge_log``."""
    current = _total_conditions(F.col("status"))
    previous = _total_conditions(F.col("previous_status"))
    row_existed = F.col("change") != "inserted"
    return merged.groupBy(ACCOUNT_KEY).agg(
        *(
            (
                F.count_if(current[name]) - F.count_if(row_existed & previous[name])
            ).alias(name)
            for name in current
        )
    )


def rank_remaining_work(ledger: DataFrame) -> DataFrame:
    """Rank the outstanding rows within each account, least recently written first."""
    outstanding = filter_outstanding(ledger).select(
        "account_id", "status", "source", *_WRITE_ORDER
    )
    return _number_in_write_order(outstanding).select(
        *ACCOUNT_URL_KEY, "status", "source", "ordinal"
    )


def get_latest_requests(runs: DataFrame) -> DataFrame:
    """Return each account's latest run request, with its ``batch_size`` (null for no limit).

    A request is not ``valid`` if it asks for fewer than one profile.
    """
    batch_size = F.least("num_profiles", F.when(F.col("dry_run"), DRY_RUN_BATCH))
    is_valid = F.col("num_profiles").isNull() | (F.col("num_profiles") >= 1)
    latest_requests = last_per_key(runs, ACCOUNT_KEY, "run_id")
    return latest_requests.withColumns({"batch_size": batch_size, "valid": is_valid})


def build_work_batches(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Build a numbered batch of URLs for each valid request from ``get_latest_requests``.

    URLs are ordered by their last write, oldest first, whether that write came from the log, a load
    or an attempt.
    """
    valid_requests = requests.filter("valid").select(
        "account_id", "run_id", "batch_size"
    )
    candidates = skew_join(
        filter_outstanding(ledger).select("account_id", *_WRITE_ORDER),
        valid_requests,
        ACCOUNT_KEY,
    )
    in_batch = F.col("batch_size").isNull() | (F.col("ordinal") <= F.col("batch_size"))
    is_small = (F.col("batch_size") <= MAX_EARLY_LIMIT).eqNullSafe(True)
    # Limit small batches before the shuffle so that only the retained rows are numbered.
    small_batches = top_per_key(
        candidates.filter(is_small), ACCOUNT_KEY, _WRITE_ORDER, MAX_EARLY_LIMIT
    ).filter(in_batch)
    ranked = _number_in_write_order(
        candidates.filter(~is_small).union(small_batches.drop("ordinal"))
    )
    return ranked.filter(in_batch).select("run_id", "url", "account_id", "ordinal")


def _number_in_write_order(df: DataFrame) -> DataFrame:
    return number_rows(df, ACCOUNT_KEY, [F.col(name) for name in _WRITE_ORDER])


def _total_conditions(status: Column) -> dict[str, Column]:
    """Map the name of each total to the predicate for the rows it counts."""
    return {
        **{name: status == name for name in TOTALLED_STATUSES},
        "other": status.isNull() | ~status.isin(*TOTALLED_STATUSES),
        "total": F.lit(True),
        "outstanding": is_outstanding(status),
    }


def _preserved_columns() -> list[Column | str]:
    return [
        "seq",
        "source",
        "source_id",
        F.col("attempt_seq").alias("applied_up_to"),
        "writes",
    ]


def _is_new_attempt() -> Column:
    return F.col("applied_up_to").isNull() | (
        F.col("attempt_seq") > F.col("applied_up_to")
    )
