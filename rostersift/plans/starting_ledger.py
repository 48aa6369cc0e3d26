"""Initialize the ledger that queries start from, using a data directory's status log."""

from pyspark.sql import DataFrame, SparkSession

from rostersift.jobs.ledger import import_log, open_ledger
from rostersift.operators.ledger import replay_log
from rostersift.sources.scratch import new_scratch_path
from rostersift.sources.stored_table import StoredTable
from rostersift.sources.tables import load_tables


def build_ledger_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ledger by replaying the ``status_log`` table in ``data_dir``."""
    return replay_log(*load_tables(spark, data_dir, "status_log"))


def get_or_create_ledger(
    spark: SparkSession, data_dir: str, ledger_path: str | None = None
) -> StoredTable:
    """Open the ledger at ``ledger_path`` or a scratch path, importing ``status_log`` if new."""
    ledger_table = open_ledger(spark, ledger_path or new_scratch_path(spark, "ledger"))
    if not ledger_table.exists():
        import_log(ledger_table, *load_tables(spark, data_dir, "status_log"))
    return ledger_table
