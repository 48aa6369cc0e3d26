"""Enqueueing of listed URLs in the ledger as pending work.

A URL is new unless its ledger row has a recognized status, so rows with a null or legacy status
are reset. URLs are used exactly as listed; call ``validate_urls`` to validate a list beforehand.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersift.functions.statuses import PENDING, recognized
from rostersift.functions.urls import DEFAULT_SITE, Site, normalize_url, url_verdict
from rostersift.operators.keyed import skew_join
from rostersift.operators.ledger import LEDGER_COLUMNS, rank_remaining_work
from rostersift.schemas import ACCOUNT_KEY, ACCOUNT_URL_KEY

NEW, EXISTING, REJECTED = ACTIONS = "new", "existing", "rejected"


def validate_urls(df: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Add a ``verdict`` for each ``url``, and its ``normalized_url`` if it is valid."""
    url = F.col("url")
    return df.withColumns(
        {"verdict": url_verdict(url, site), "normalized_url": normalize_url(url, site)}
    )


def build_listings(
    df: DataFrame,
    source: str,
    order: Sequence[Column | str],
    source_id_col: str | None = None,
    ts_col: str | None = None,
) -> DataFrame:
    """Build the input for ``decide_enqueue``, with queue order set by the integers in ``order``.

    ``source`` identifies where the URLs came from; ``source_id_col`` and ``ts_col`` name its ID and
    timestamp columns. Without ``ts_col``, the current time is used.
    """
    return df.select(
        *ACCOUNT_URL_KEY,
        F.array(*order).cast("array<bigint>").alias("place"),
        F.lit(source).alias("source"),
        (F.col(source_id_col) if source_id_col else F.lit(None))
        .cast("bigint")
        .alias("source_id"),
        (F.col(ts_col) if ts_col else F.localtimestamp()).alias("ts"),
    )


def build_url_list_listings(url_lists: DataFrame) -> DataFrame:
    """Build listings from the ``url_lists`` table (see ``build_listings``)."""
    return build_listings(
        url_lists, "list", ["load_id", "line_no"], "load_id", "loaded_at"
    )


def decide_enqueue(listings: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return one row per account and listed URL, with an ``enqueued`` flag.

    The source, timestamp and ``place`` come from the URL's first listing. An account's null URLs
    are grouped into one row. Rows with a null URL or account are never enqueued.
    """
    candidates = listings.groupBy(ACCOUNT_URL_KEY).agg(
        F.min(F.struct("place", "source", "source_id", "ts")).alias("first"),
        F.count("*").alias("times_listed"),
    )
    existing = ledger.select(
        *ACCOUNT_URL_KEY, F.struct("status", "seq", "attempt_seq").alias("row")
    )
    is_new = _is_queueable() & recognized(F.col("row.status")).isNull()
    return candidates.join(existing, ACCOUNT_URL_KEY, "left").select(
        *ACCOUNT_URL_KEY,
        "first.*",
        "times_listed",
        F.col("row").isNotNull().alias("in_ledger"),
        F.col("row.status").alias("previous_status"),
        is_new.alias("enqueued"),
        "row.seq",
        "row.attempt_seq",
    )


def build_pending_rows(decisions: DataFrame) -> DataFrame:
    """Build ledger rows for the enqueued URLs; ``was_reset`` flags those that replace a row."""
    initial_values = {
        "status": F.lit(PENDING),
        "message": F.lit(""),
        "writes": F.lit(0).cast("bigint"),
        "commit_no": F.lit(None).cast("bigint"),
    }
    pending = decisions.filter("enqueued").withColumns(initial_values)
    return pending.select(*LEDGER_COLUMNS, F.col("in_ledger").alias("was_reset"))


def build_account_report(decisions: DataFrame) -> DataFrame:
    """Count the new, existing and rejected (null key) listings per account."""
    return decisions.groupBy(ACCOUNT_KEY).agg(*_listing_counts())


def build_load_report(url_lists: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute the ``build_account_report`` counts per list. A URL is new only in its first list."""
    enqueued = decide_enqueue(build_url_list_listings(url_lists), ledger).filter(
        "enqueued"
    )
    lines = url_lists.select(
        "load_id",
        *ACCOUNT_URL_KEY,
        F.lit(1).alias("times_listed"),
        F.lit(False).alias("enqueued"),
    )
    return (
        lines.union(
            enqueued.select("source_id", *ACCOUNT_URL_KEY, F.lit(0), "enqueued")
        )
        .groupBy("load_id", "account_id")
        .agg(*_listing_counts())
    )


def receipts(
    listings: DataFrame, decisions: DataFrame, rejected_files: DataFrame
) -> DataFrame:
    """Build a receipt with the ``action`` taken on each input file record.

    Each listing's ``place`` must hold its file ID and record number. The action is ``rejected`` if
    the URL or account is null, ``new`` for the record that enqueued its URL, and otherwise
    ``existing``. Each of the ``rejected_files`` gets one receipt, for record 0, with its verdict.
    """
    enqueued = decisions.filter("enqueued").select(
        *ACCOUNT_URL_KEY, F.col("place").alias("queued_at")
    )
    action = (
        F.when(~_is_queueable(), REJECTED)
        .when(F.col("place") == F.col("queued_at"), NEW)
        .otherwise(EXISTING)
    )
    record_receipts = skew_join(listings, enqueued, ACCOUNT_URL_KEY, "left").select(
        F.get("place", 0).alias("file_id"),
        F.get("place", 1).alias("record_no"),
        *ACCOUNT_URL_KEY,
        action.alias("action"),
    )
    file_receipts = rejected_files.select(
        "file_id", F.lit(0), "account_id", F.lit(None), "verdict"
    )
    return record_receipts.union(file_receipts)


def build_file_report(receipts: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return each file's verdict and record count, with the count broken down by ``ACTIONS``."""
    action_counts = (
        F.count_if(F.col("action") == name).alias(f"{name}_count") for name in ACTIONS
    )
    files = verdicts.select("file_id", "verdict", "records")
    return files.join(
        receipts.groupBy("file_id").agg(*action_counts), "file_id", "left"
    ).fillna(0)


def with_queue_positions(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add each URL's ``queue_position`` within its account, or null if it is not outstanding."""
    position = F.col("ordinal").alias("queue_position")
    queue_positions = rank_remaining_work(ledger).select(*ACCOUNT_URL_KEY, position)
    return skew_join(df, queue_positions, ACCOUNT_URL_KEY, "left").select(
        *df.columns, "queue_position"
    )


def _is_queueable() -> Column:
    return F.isnotnull("account_id") & F.isnotnull("url")


def _listing_counts() -> list[Column]:
    new_count = F.count_if("enqueued")
    total_count = F.sum(F.when(_is_queueable(), F.col("times_listed")).otherwise(0))
    return [
        new_count.alias("new_count"),
        (total_count - new_count).alias("existing_count"),
        (F.sum("times_listed") - total_count).alias("rejected_count"),
        total_count.alias("total_count"),
    ]
