"""Streaming updates to the stored ledger and its totals.

Each micro-batch writes only changed rows and reads only the ledger pages that contain them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rostersift.jobs.reports import log
from rostersift.operators import queueing
from rostersift.operators.attempts import get_latest_writes
from rostersift.operators.ledger import (
    compute_total_deltas,
    merge_log,
    build_result_upserts,
    totals,
)
from rostersift.schemas import ACCOUNT_KEY, TABLE_SCHEMAS
from rostersift.sources.scratch import temporary_copy
from rostersift.sources.stored_table import StoredTable
from rostersift.streaming.sink import for_each_batch

# ``based_on`` is the ledger version at the start of the last batch that updated the row.
TOTALS_SCHEMA = """
    account_id bigint, success bigint, failed bigint, not_connected bigint, pending bigint,
    other bigint, total bigint, outstanding bigint, based_on bigint"""


def open_totals_table(spark: SparkSession, folder: str) -> StoredTable:
    """Open the table of per-account ledger totals."""
    return StoredTable(spark, folder, TOTALS_SCHEMA, ACCOUNT_KEY)


def open_rejected_table(spark: SparkSession, folder: str) -> StoredTable:
    """Open the table of URL list lines rejected for a missing URL."""
    return StoredTable(
        spark, folder, TABLE_SCHEMAS["url_lists"], ["load_id", "line_no"]
    )


def record_attempts(
    attempts: DataFrame, ledger: StoredTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert attempt results into the ledger; the highest ``seq`` wins regardless of arrival order.

    Spark's state store holds the latest write per URL, so stale and duplicate attempts never reach
    the ledger. Rows that do change are re-read, since other jobs may have updated them in the
    meantime. Runs are not truncated here because an earlier stop event could still arrive.
    """

    def upsert_batch(batch_df: DataFrame) -> None:
        with temporary_copy(ledger.spark, batch_df) as writes:
            ledger.add(build_result_upserts(ledger.near(writes), writes))

    return for_each_batch(get_latest_writes(attempts), upsert_batch, checkpoint, every)


def enqueue_lists(
    url_lists: DataFrame,
    ledger: StoredTable,
    rejected_table: StoredTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Enqueue each new URL once. Write lines without a URL to ``rejected_table`` and count them."""

    def enqueue_batch(batch_df: DataFrame) -> None:
        listings = queueing.build_url_list_listings(batch_df)
        ledger.add(
            queueing.build_pending_rows(
                queueing.decide_enqueue(listings, ledger.matching(batch_df))
            )
        )
        rejected_df = rejected_table.add(
            batch_df.filter(F.col("url").isNull()).distinct()
        )
        log.info("%d lines rejected for want of a URL", rejected_df.count())

    return for_each_batch(url_lists, enqueue_batch, checkpoint, every)


def track_totals(
    status_log: DataFrame,
    ledger: StoredTable,
    account_totals: StoredTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Merge the status log into the ledger and apply the resulting deltas to the totals.

    An account is fully aggregated only when it first appears, so this stream must be the ledger's
    only writer while the totals are maintained.
    """

    def merge_batch(batch_df: DataFrame) -> None:
        merged = merge_log(ledger.matching(batch_df), batch_df)
        with temporary_copy(
            ledger.spark, merged.filter(F.col("change") != "kept")
        ) as changes:
            # Write the totals first: once the ledger is updated, a replay detects no changes.
            account_totals.add(_compute_updated_totals(changes, ledger, account_totals))
            ledger.add(changes)

    return for_each_batch(status_log, merge_batch, checkpoint, every)


def _compute_updated_totals(
    changes: DataFrame, ledger: StoredTable, account_totals: StoredTable
) -> DataFrame:
    """Return updated totals for accounts whose stored totals do not yet include these changes."""
    ledger_version = ledger.version()
    stored_totals = account_totals.matching(changes)
    new_accounts = (
        changes.select(ACCOUNT_KEY)
        .distinct()
        .join(stored_totals, ACCOUNT_KEY, "left_anti")
    )
    partial_totals = (
        compute_total_deltas(changes)
        .unionByName(stored_totals.drop("based_on"))
        .unionByName(totals(ledger.matching(new_accounts, ACCOUNT_KEY)))
    )
    return (
        partial_totals.groupBy(ACCOUNT_KEY)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in partial_totals.drop(*ACCOUNT_KEY).columns
            )
        )
        .join(
            stored_totals.filter(F.col("based_on") == ledger_version),
            ACCOUNT_KEY,
            "left_anti",
        )
        .withColumn("based_on", F.lit(ledger_version).cast("bigint"))
    )
