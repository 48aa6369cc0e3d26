"""Access to the ledger table, and jobs that enqueue work in it."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersift.functions.urls import DEFAULT_SITE, Site
from rostersift.jobs.ingest import save_verdicts
from rostersift.jobs.reports import alongside, log_totals, save_report
from rostersift.operators import exports, queueing
from rostersift.operators.candidates import get_candidate_urls
from rostersift.operators.crawls import get_discovered_urls
from rostersift.operators.exports import URL_LIST, Field
from rostersift.operators.inbox import MIN_MESSAGES
from rostersift.operators.keyed import skew_join
from rostersift.operators.ledger import (
    LEDGER_SCHEMA,
    replay_log,
    merge_log,
    build_status_overrides,
    status_lookup,
)
from rostersift.schemas import ACCOUNT_KEY, ACCOUNT_URL_KEY, UPLOAD_KEY
from rostersift.sources.folders import assign_file_ids_by_path, read_uploads
from rostersift.sources.scratch import materialize, scratch_scope
from rostersift.sources.stored_table import StoredTable

# Sentinel account ID for a saved list's verdict. The list's records specify their own accounts.
ALL_ACCOUNTS = -1

_FILE_ORDER = ("file_id", "line_no")

# Takes scanned CSV files and returns their listings in file order.
ListReader = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LoadResult:
    """The result of a load: ``decisions`` for all listed URLs, the ``queued`` rows, and counts."""

    decisions: DataFrame
    queued: DataFrame
    per_account: DataFrame
    totals: dict[str, int]


@dataclass(frozen=True)
class FileLoadResult(LoadResult):
    """The result of a CSV load, adding per-file ``verdicts`` and per-record ``receipts``."""

    verdicts: DataFrame
    receipts: DataFrame


def open_ledger(spark: SparkSession, folder: str) -> StoredTable:
    """Open the ledger in ``folder``. It reads as empty until the first write creates it."""
    return StoredTable(spark, folder, LEDGER_SCHEMA, ACCOUNT_URL_KEY, stamp="commit_no")


def import_log(ledger: StoredTable, status_log: DataFrame) -> DataFrame:
    """Merge a status log into the ledger and return the full ledger with a ``change`` column.

    Only rows for the logged URLs are read, and only changed rows are written. The previous version
    stays readable until the write completes. Unchanged (``kept``) rows are read lazily.
    """
    if not ledger.exists():
        return ledger.replace(
            replay_log(status_log).withColumn("change", F.lit("inserted"))
        )
    snapshot = ledger.read()
    merged = merge_log(ledger.matching(status_log), status_log)
    changed = ledger.add(
        merged.filter(F.col("change") != "kept").drop("previous_status")
    )
    unchanged = snapshot.join(changed, ACCOUNT_URL_KEY, "left_anti").withColumn(
        "change", F.lit("kept")
    )
    return changed.unionByName(unchanged)


def look_up_statuses(ledger: StoredTable, account_urls: DataFrame) -> DataFrame:
    """Add an ``in_ledger`` flag and the ``status``, if recognized, to each account and URL pair."""
    return status_lookup(account_urls, ledger.near(account_urls))


def set_statuses(ledger: StoredTable, updates: DataFrame) -> DataFrame:
    """Upsert manual status overrides, such as ``connected`` to remove a contact from the queue."""
    return ledger.add(build_status_overrides(ledger.matching(updates), updates))


def load_url_lists(ledger: StoredTable, url_lists: DataFrame) -> LoadResult:
    """Enqueue new URLs from the ``url_lists`` table in line order. Null URLs are rejected."""
    decisions = _decide_queue_actions(
        ledger, queueing.build_url_list_listings(url_lists)
    )
    return _enqueue(ledger, materialize(decisions, "load-decisions"), "URLs listed")


def load_url_files(
    ledger: StoredTable, files: DataFrame, verdict_folder: str
) -> FileLoadResult:
    """Enqueue the URLs from uploaded lists in line order.

    A list without a URL column is quarantined in ``verdict_folder``, along with the columns found.
    """

    def read_listings(scanned: DataFrame) -> DataFrame:
        urls = exports.parse_typed_records(
            scanned, URL_LIST, (*UPLOAD_KEY, "uploaded_at", "line_no")
        )
        return queueing.build_listings(
            urls, "list", _FILE_ORDER, "file_id", "uploaded_at"
        )

    return _load_files(
        ledger, exports.filter_by_kind(files, URL_LIST), read_listings, verdict_folder
    )


def save_receipts(
    ledger: StoredTable, load_result: FileLoadResult, report_folder: str
) -> DataFrame:
    """Save and return a load's receipts with each URL's current ``queue_position``.

    Writes the ``receipts`` report and the per-file counts (``files``) to ``report_folder``. Only
    the queues of accounts in the loaded lists are read.
    """
    file_report = queueing.build_file_report(load_result.receipts, load_result.verdicts)
    with alongside(ledger.spark, save_report, file_report, f"{report_folder}/files"):
        with scratch_scope(ledger.spark):
            ledger_rows = ledger.matching(load_result.decisions, ACCOUNT_KEY)
            receipts = queueing.with_queue_positions(load_result.receipts, ledger_rows)
            return save_report(receipts, f"{report_folder}/receipts")


def queue_candidates(
    ledger: StoredTable,
    messages: DataFrame,
    contacts: DataFrame,
    accounts: DataFrame,
    min_messages: int = MIN_MESSAGES,
) -> LoadResult:
    """Enqueue removal candidates from the inbox analysis, by descending count of messages sent."""
    urls = get_candidate_urls(messages, contacts, accounts, min_messages)
    listings = queueing.build_listings(urls, "inbox", [-F.col("from_count")])
    return _materialize_and_queue(ledger, listings, "URLs from inboxes")


def queue_reviewed(
    ledger: StoredTable, path: str, account_id: int | None = None
) -> FileLoadResult:
    """Enqueue a saved candidate list, or an edited copy of it, in file order.

    Each record uses its own account, falling back to ``account_id``. Those with neither are rejected.
    """

    def read_listings(scanned: DataFrame) -> DataFrame:
        export_kind = URL_LIST.with_field(Field("account_id", "account_id", "bigint"))
        urls = exports.parse_typed_records(scanned, export_kind, _FILE_ORDER)
        return queueing.build_listings(
            _with_default_account(urls, account_id), "inbox", _FILE_ORDER
        )

    return _load_saved_list(ledger, path, read_listings)


def queue_crawled(
    ledger: StoredTable, pages: DataFrame, crawls: DataFrame, site: Site = DEFAULT_SITE
) -> LoadResult:
    """Enqueue profiles from live crawls, ordered by the first crawl that found each one."""
    urls = get_discovered_urls(pages, crawls, site)
    order_by = ["crawl_id", "page_no", "card_pos"]
    listings = queueing.build_listings(
        urls, "crawl", order_by, "crawl_id", "started_at"
    )
    return _materialize_and_queue(ledger, listings, "URLs crawled")


def queue_saved_profiles(
    ledger: StoredTable, path: str, crawls: DataFrame, account_id: int | None = None
) -> FileLoadResult:
    """Enqueue a saved profile list, or an edited copy of it, in file order.

    ``path`` is a file, or the extractor's output folder, from which only the current list is read.
    Each record uses its crawl's account, falling back to ``account_id``. Those with neither are
    rejected.
    """

    def read_listings(scanned: DataFrame) -> DataFrame:
        export_kind = URL_LIST.with_field(Field("crawl_id", "crawl_id", "bigint"))
        profiles = exports.parse_typed_records(scanned, export_kind, _FILE_ORDER)
        urls = _with_default_account(
            skew_join(profiles, crawls, ["crawl_id"], "left"), account_id
        )
        urls = urls.withColumn(
            "started_at", F.coalesce("started_at", F.localtimestamp())
        )
        return queueing.build_listings(
            urls, "crawl", _FILE_ORDER, "crawl_id", "started_at"
        )

    return _load_saved_list(ledger, path, read_listings)


def _with_default_account(urls: DataFrame, account_id: int | None) -> DataFrame:
    return urls.withColumn("account_id", F.coalesce("account_id", F.lit(account_id)))


def _load_saved_list(
    ledger: StoredTable, path: str, read_listings: ListReader
) -> FileLoadResult:
    files = assign_file_ids_by_path(
        read_uploads(ledger.spark, path, ALL_ACCOUNTS, URL_LIST.name)
    )
    return _load_files(ledger, files, read_listings, f"{ledger.folder}/verdicts")


def _load_files(
    ledger: StoredTable,
    files: DataFrame,
    read_listings: ListReader,
    verdict_folder: str,
) -> FileLoadResult:
    spark = ledger.spark
    with scratch_scope(spark) as materialize_output:
        scanned = exports.scan_files(files)
        with alongside(
            spark, save_verdicts, exports.verdicts(scanned), verdict_folder
        ) as verdicts_future:
            listings = materialize_output(read_listings(scanned), "listed")
            load_result = _enqueue(
                ledger,
                materialize_output(
                    _decide_queue_actions(ledger, listings), "load-decisions"
                ),
                "URLs listed",
            )
    receipts = queueing.receipts(
        listings, load_result.decisions, exports.refused(verdicts_future.result())
    )
    return FileLoadResult(
        **vars(load_result), verdicts=verdicts_future.result(), receipts=receipts
    )


def _materialize_and_queue(
    ledger: StoredTable, listings: DataFrame, title: str
) -> LoadResult:
    """Enqueue expensive listings, materializing them once for both the lookup and the join."""
    with scratch_scope(ledger.spark) as materialize_output:
        decisions = materialize_output(
            _decide_queue_actions(ledger, materialize(listings, "listed")),
            "load-decisions",
        )
    return _enqueue(ledger, decisions, title)


def _decide_queue_actions(ledger: StoredTable, listings: DataFrame) -> DataFrame:
    return queueing.decide_enqueue(listings, ledger.near(listings))


def _enqueue(ledger: StoredTable, decisions: DataFrame, title: str) -> LoadResult:
    account_report = queueing.build_account_report(decisions)
    with alongside(
        ledger.spark, log_totals, title, account_report, account_report.columns[1:]
    ) as totals_future:
        queued = ledger.add(queueing.build_pending_rows(decisions))
    return LoadResult(decisions, queued, account_report, totals_future.result())
