"""Intermediate results in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import functools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rostersift.sources.filesystem import TemporaryDirectory

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

_scoped_temp_dir: ContextVar[TemporaryDirectory | None] = ContextVar(
    "scope_folder", default=None
)
_get_app_temp_dir = functools.lru_cache(maxsize=8)(TemporaryDirectory)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path accessible to all executors, cleaned up on application exit."""
    return _make_unique_path(_get_app_temp_dir(spark, _get_shared_dir(spark)), label)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows to Parquet and read them back for reuse. The copy survives executor loss.

    It is deleted when the enclosing ``scratch_scope`` exits, or otherwise on application exit.
    """
    return _materialize_to_parquet(
        rows.sparkSession, _get_scratch_dir(rows.sparkSession), rows, label
    )


@contextmanager
def scratch_scope(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete all data materialized inside the block on exit.

    Yields a function like ``materialize`` for results that must outlive the block.
    """
    outer_dir = _get_scratch_dir(spark)
    with closing(TemporaryDirectory(spark, _get_shared_dir(spark))) as scope_dir:
        token = _scoped_temp_dir.set(scope_dir)
        try:
            yield functools.partial(_materialize_to_parquet, spark, outer_dir)
        finally:
            _scoped_temp_dir.reset(token)


@contextmanager
def temporary_copy(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Open a ``scratch_scope`` and yield a materialized copy of ``rows`` bound to ``spark``."""
    with scratch_scope(spark):
        yield _materialize_to_parquet(spark, _get_scratch_dir(spark), rows, "rows")


def _materialize_to_parquet(
    spark: SparkSession, folder: TemporaryDirectory, rows: DataFrame, label: str
) -> DataFrame:
    path = _make_unique_path(folder, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _make_unique_path(folder: TemporaryDirectory, label: str) -> str:
    return f"{folder.path}/{label}-{uuid.uuid4().hex}"


def _get_scratch_dir(spark: SparkSession) -> TemporaryDirectory:
    return _scoped_temp_dir.get() or _get_app_temp_dir(spark, _get_shared_dir(spark))


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONF_KEY} to a folder that all executors share."
        )
    return tempfile.gettempdir()
