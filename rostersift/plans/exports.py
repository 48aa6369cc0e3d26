"""Queries on the uploaded CSV files."""

from pyspark.sql import DataFrame, SparkSession

from rostersift.jobs.ingest import ExportStore, refresh_contacts, save_verdicts
from rostersift.jobs.review import review_uploads
from rostersift.operators import exports
from rostersift.sources.scratch import new_scratch_path
from rostersift.sources.tables import load_tables


def inbox_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the review job on the raw exports and return the saved removal candidates."""
    files, accounts = load_tables(spark, data_dir, "export_files", "accounts")
    return review_uploads(files, accounts, new_scratch_path(spark, "review"))


def export_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload, reporting its columns and any reason it cannot be loaded."""
    (files,) = load_tables(spark, data_dir, "export_files")
    verdicts = save_verdicts(
        exports.validate_files(files), new_scratch_path(spark, "verdicts")
    )
    return verdicts.select("file_id", "kind", "verdict", "columns_found", "records")


def message_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all valid message exports into a typed table."""
    return _ingest(spark, data_dir, exports.MESSAGES)


def contact_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all valid contact exports into a typed table."""
    return _ingest(spark, data_dir, exports.CONTACTS)


def url_list_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the URL column of all valid URL lists."""
    return _ingest(spark, data_dir, exports.URL_LIST)


def export_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records of each readable upload."""
    return exports.preview_records(*load_tables(spark, data_dir, "export_files"))


def export_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the type, row count and non-null count of each loaded export column, per account."""
    messages, contacts = load_tables(spark, data_dir, "messages", "contacts")
    return exports.profile_columns({"messages": messages, "contacts": contacts})


def contact_export_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh contacts from each account's latest export, marking each added, removed or kept."""
    files, contacts = load_tables(spark, data_dir, "export_files", "contacts")
    return refresh_contacts(files, contacts, new_scratch_path(spark, "refresh"))


def _ingest(spark: SparkSession, data_dir: str, kind: exports.ExportKind) -> DataFrame:
    store = ExportStore(spark, new_scratch_path(spark, "exports"))
    store.load(*load_tables(spark, data_dir, "export_files"), [kind])
    return store.records(kind)
