"""Queries on the work ledger, and the jobs that update it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersift.functions.statuses import PENDING
from rostersift.jobs import cleanup
from rostersift.jobs import ledger as ledger_jobs
from rostersift.jobs.saved_lists import queue_current_lists
from rostersift.operators import ledger, ledger_audit, ledger_history, queueing
from rostersift.plans.starting_ledger import build_ledger_from_log, get_or_create_ledger
from rostersift.schemas import ACCOUNT_URL_KEY
from rostersift.sources.scratch import new_scratch_path
from rostersift.sources.tables import load_tables

_ROW = (*ACCOUNT_URL_KEY, "status", "message", "ts")
_LINE = ("load_id", "line_no")


def ledger_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored ledger record for each account and URL."""
    return get_or_create_ledger(spark, data_dir).read().select(*_ROW, "seq")


def ledger_merge(
    spark: SparkSession, data_dir: str, cut_off: str = "2025-09-01"
) -> DataFrame:
    """Store the ledger as of ``cut_off``, upsert later writes, and return the resulting changes."""
    (status_log,) = load_tables(spark, data_dir, "status_log")
    is_before_cutoff = F.col("logged_at") < F.lit(cut_off).cast("timestamp_ntz")
    ledger_table = ledger_jobs.open_ledger(spark, new_scratch_path(spark, "ledger"))
    ledger_jobs.import_log(ledger_table, status_log.filter(is_before_cutoff))
    merged_df = ledger_jobs.import_log(
        ledger_table, status_log.filter(~is_before_cutoff)
    )
    ledger_table.compact()
    return merged_df.select(*_ROW, "seq", "change")


def ledger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's ledger rows by status."""
    return ledger.totals(build_ledger_from_log(spark, data_dir)).drop("outstanding")


def outstanding_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all URLs that still need processing."""
    return ledger.filter_outstanding(build_ledger_from_log(spark, data_dir)).select(
        *ACCOUNT_URL_KEY, "status", "seq"
    )


def status_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the ledger status of every listed URL."""
    (url_lists,) = load_tables(spark, data_dir, "url_lists")
    statuses_df = ledger.status_lookup(
        url_lists, build_ledger_from_log(spark, data_dir)
    )
    return statuses_df.select(*_LINE, *ACCOUNT_URL_KEY, "in_ledger", "status")


def work_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch for each account's latest run request, longest-waiting URL first."""
    (runs,) = load_tables(spark, data_dir, "cleanup_runs")
    return cleanup.plan_batches(build_ledger_from_log(spark, data_dir), runs).batches


def normalize_profile_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listed URL with its normalized form or rejection reason."""
    (url_lists,) = load_tables(spark, data_dir, "url_lists")
    return queueing.validate_urls(url_lists.select(*_LINE, "url"))


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, existing and rejected URLs in each list."""
    (url_lists,) = load_tables(spark, data_dir, "url_lists")
    return queueing.build_load_report(url_lists, build_ledger_from_log(spark, data_dir))


def enqueue_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the URL lists into the ledger and return the rows written."""
    (url_lists,) = load_tables(spark, data_dir, "url_lists")
    queued_df = ledger_jobs.load_url_lists(
        get_or_create_ledger(spark, data_dir), url_lists
    ).queued
    return queued_df.select(*_ROW, F.col("source_id").alias("load_id"), "was_reset")


def url_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded CSV lists and return the full updated ledger."""
    ledger_table = get_or_create_ledger(spark, data_dir)
    (export_files,) = load_tables(spark, data_dir, "export_files")
    ledger_jobs.load_url_files(
        ledger_table, export_files, new_scratch_path(spark, "verdicts")
    )
    return ledger_table.read().select(*_ROW, F.col("source_id").alias("file_id"))


def list_receipt_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded lists and report each record's outcome and its URL's queue position."""
    ledger_table = get_or_create_ledger(spark, data_dir)
    reports_dir = new_scratch_path(spark, "reports")
    (export_files,) = load_tables(spark, data_dir, "export_files")
    load_result = ledger_jobs.load_url_files(
        ledger_table, export_files, f"{reports_dir}/verdicts"
    )
    return ledger_jobs.save_receipts(ledger_table, load_result, reports_dir)


def inbox_to_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue the removal candidates and flag those that were new to the ledger."""
    tables = load_tables(spark, data_dir, "messages", "contacts", "accounts")
    decisions_df = ledger_jobs.queue_candidates(
        get_or_create_ledger(spark, data_dir), *tables
    ).decisions
    status = F.when(F.col("enqueued"), PENDING).otherwise(F.col("previous_status"))
    return decisions_df.select(
        *ACCOUNT_URL_KEY, "previous_status", "enqueued", status.alias("status")
    )


def crawl_to_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue profiles from live crawls and flag those that were new to the ledger."""
    tables = load_tables(spark, data_dir, "page_results", "crawls")
    decisions_df = ledger_jobs.queue_crawled(
        get_or_create_ledger(spark, data_dir), *tables
    ).decisions
    crawl_id = F.col("source_id").alias("crawl_id")
    return decisions_df.select(
        *ACCOUNT_URL_KEY, crawl_id, "previous_status", "enqueued"
    )


def cleanup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the recorded attempts, write the reports, and return the full updated ledger."""
    ledger_table = get_or_create_ledger(spark, data_dir)
    (attempts,) = load_tables(spark, data_dir, "attempts")
    cleanup.run_cleanup(ledger_table, attempts, new_scratch_path(spark, "reports"))
    return ledger_table.read().select(*_ROW, "writes")


def cleanup_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the URL lists, apply the attempts, and return each account's final totals."""
    tables = load_tables(spark, data_dir, "url_lists", "attempts")
    totals_df = cleanup.run_cycle(get_or_create_ledger(spark, data_dir), *tables)
    return totals_df.select(
        "account_id", "total", "enqueued", *ledger.TOTALLED_STATUSES, "other"
    )


def work_queue_job(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Enqueue from all sources, apply all attempts, and return the backlog, longest-waiting first."""
    return cleanup.run_work_queue(
        get_or_create_ledger(spark, data_dir, folder), data_dir
    )


def saved_lists_to_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue each search's current list and report the outcome for every profile on any list."""
    tables = load_tables(spark, data_dir, "captures", "crawls")
    ledger_table = get_or_create_ledger(spark, data_dir)
    return queue_current_lists(ledger_table, *tables, new_scratch_path(spark, "lists"))


def run_ledger_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's starting backlog, ledger writes and final account totals."""
    tables = load_tables(spark, data_dir, "attempts")
    return cleanup.report_runs(get_or_create_ledger(spark, data_dir), *tables)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transitions between ledger statuses."""
    return ledger_history.count_status_transitions(
        *load_tables(spark, data_dir, "status_log")
    )


def stuck_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs that fail repeatedly and would be retried indefinitely."""
    return ledger_history.find_stuck_urls(*load_tables(spark, data_dir, "status_log"))


def ledger_daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's outstanding and finished URLs at the end of every active day."""
    return ledger_history.compute_daily_backlog(
        *load_tables(spark, data_dir, "status_log")
    )


def ledger_url_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find profiles that appear in a ledger under multiple URL variants."""
    return ledger_audit.find_url_variants(build_ledger_from_log(spark, data_dir))


def ledger_contact_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find removed profiles that are still listed as contacts, and queued profiles that are not."""
    (contacts,) = load_tables(spark, data_dir, "contacts")
    return ledger_audit.audit_contacts(build_ledger_from_log(spark, data_dir), contacts)


def queued_contact_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find queued contacts who have exchanged messages with the account owner."""
    tables = load_tables(spark, data_dir, "contacts", "messages", "accounts")
    return ledger_audit.find_queued_correspondents(
        build_ledger_from_log(spark, data_dir), *tables
    )
