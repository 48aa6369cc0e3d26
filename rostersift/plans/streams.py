"""Queries that run a streaming job over all available input and return its result.

``store`` is the directory for a job's tables and checkpoint. Rerunning with the same directory
processes only new files. If omitted, the job starts without state in a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersift.jobs.extraction import open_profiles
from rostersift.jobs.ingest import ExportStore
from rostersift.jobs.ledger import open_ledger
from rostersift.operators.exports import count_load_results
from rostersift.plans.starting_ledger import get_or_create_ledger
from rostersift.schemas import ACCOUNT_URL_KEY, CRAWL_URL_KEY
from rostersift.sources.scratch import new_scratch_path
from rostersift.sources.tables import load_tables, stream_table
from rostersift.streaming import exports, ledger, profiles
from rostersift.streaming.candidates import LiveCandidates
from rostersift.streaming.runs import RunProgress


def stream_profiles(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Collect profiles from streamed extractor results, deduplicated per crawl."""
    store, checkpoint_path = _resolve_stream_paths(spark, store)
    profiles_table = open_profiles(spark, f"{store}/profiles")
    pages = stream_table(spark, data_dir, "page_results")
    profiles.collect_profiles(pages, profiles_table, checkpoint_path).awaitTermination()
    return profiles_table.read().select(*CRAWL_URL_KEY, "name", "location", "page_no")


def stream_page_extraction(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Parse profiles from streamed search page captures, deduplicated per crawl."""
    store, checkpoint_path = _resolve_stream_paths(spark, store)
    profiles_table = open_profiles(spark, f"{store}/profiles")
    captures = stream_table(spark, data_dir, "captures")
    profiles.extract_profiles(
        captures, profiles_table, checkpoint_path
    ).awaitTermination()
    return profiles_table.read().drop("card_pos")


def stream_export_ingest(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Ingest streamed uploads and return loaded and rejected counts per account and kind."""
    store, checkpoint_path = _resolve_stream_paths(spark, store)
    export_store = ExportStore(spark, store)
    files = stream_table(spark, data_dir, "export_files")
    exports.ingest_uploads(files, export_store, checkpoint_path).awaitTermination()
    return count_load_results(export_store.verdicts.read())


def stream_ledger(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Upsert streamed attempt results and return the updated ledger."""
    store, checkpoint_path = _resolve_stream_paths(spark, store)
    ledger_table = get_or_create_ledger(spark, data_dir, f"{store}/ledger")
    attempts = stream_table(spark, data_dir, "attempts")
    ledger.record_attempts(attempts, ledger_table, checkpoint_path).awaitTermination()
    return ledger_table.read().select(
        *ACCOUNT_URL_KEY, "status", "message", "attempt_seq"
    )


def stream_enqueue(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Enqueue each new URL from streamed lists exactly once and return the queued rows."""
    store, checkpoint_path = _resolve_stream_paths(spark, store)
    ledger_table = get_or_create_ledger(spark, data_dir, f"{store}/ledger")
    rejected_table = ledger.open_rejected_table(spark, f"{store}/rejected")
    url_lists = stream_table(spark, data_dir, "url_lists")
    ledger.enqueue_lists(
        url_lists, ledger_table, rejected_table, checkpoint_path
    ).awaitTermination()
    queued_df = ledger_table.read().filter(F.col("source_id").isNotNull())
    return queued_df.select(
        *ACCOUNT_URL_KEY, "status", F.col("source_id").alias("load_id")
    )


def stream_ledger_totals(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Update each account's ledger totals from the streamed status log."""
    store, checkpoint_path = _resolve_stream_paths(spark, store)
    ledger_table = open_ledger(spark, f"{store}/ledger")
    totals_table = ledger.open_totals_table(spark, f"{store}/totals")
    status_log = stream_table(spark, data_dir, "status_log")
    ledger.track_totals(
        status_log, ledger_table, totals_table, checkpoint_path
    ).awaitTermination()
    return totals_table.read().drop("other", "outstanding", "based_on")


def stream_removal_candidates(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Update the removal candidates from streamed messages."""
    store, checkpoint_path = _resolve_stream_paths(spark, store)
    candidates = LiveCandidates(spark, store)
    messages = stream_table(spark, data_dir, "messages")
    contacts, accounts = load_tables(spark, data_dir, "contacts", "accounts")
    candidates.follow(messages, contacts, accounts, checkpoint_path).awaitTermination()
    return candidates.read()


def stream_run_progress(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Stream attempts to track each run's counters and the attempt that stopped it."""
    store, checkpoint_path = _resolve_stream_paths(spark, store)
    progress = RunProgress(spark, store)
    progress.follow(
        stream_table(spark, data_dir, "attempts"), checkpoint_path
    ).awaitTermination()
    return progress.read().drop("dropped", "ended")


def _resolve_stream_paths(spark: SparkSession, store: str | None) -> tuple[str, str]:
    store = store or new_scratch_path(spark, "stream")
    return store, f"{store}/checkpoint"
