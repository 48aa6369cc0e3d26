"""Job reporting helpers for saving report tables and logging their totals."""

import logging
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersift.sources.stored_table import StoredTable

log = logging.getLogger("rostersift")


@contextmanager
def alongside(spark: SparkSession, report: Callable, *args) -> Iterator[Future]:
    """Run ``report`` in a background thread and wait for it when the ``with`` block exits.

    The work in the block must not depend on the report.
    """
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(report), *args)
        yield future
        future.result()


def save_report(report: DataFrame, folder: str) -> DataFrame:
    """Overwrite the report table in ``folder`` and return the stored table."""
    return StoredTable(report.sparkSession, folder, report.schema.toDDL()).replace(
        report
    )


def log_totals(title: str, report: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Log and return the sums of a report's columns."""
    totals = report.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in columns)
    ).first()
    log.info("%s: %s", title, ", ".join(f"{name} {totals[name]}" for name in columns))
    return totals.asDict()
