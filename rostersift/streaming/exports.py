"""Streaming ingestion of uploaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rostersift.jobs.ingest import ExportStore
from rostersift.sources.folders import read_upload_batch, stream_upload_paths
from rostersift.sources.scratch import scratch_scope
from rostersift.streaming.sink import for_each_batch


def ingest_uploads(
    files: DataFrame, store: ExportStore, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append each file's records to its typed table exactly once; quarantine unreadable files."""
    return for_each_batch(files, store.load, checkpoint, every)


def ingest_folder(
    spark: SparkSession,
    folder: str,
    store: ExportStore,
    checkpoint: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Like ``ingest_uploads``, but for raw files in a folder, including large or empty ones."""

    def ingest_batch(batch_df: DataFrame) -> None:
        with scratch_scope(spark):
            store.load(read_upload_batch(spark, folder, batch_df))

    upload_paths = stream_upload_paths(spark, folder, files_per_batch)
    return for_each_batch(upload_paths, ingest_batch, checkpoint, every)
