"""Helpers for running this package's code in Spark tasks with bounded memory."""

import functools
import io
import itertools
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rostersift.llm.arrays import slice_by_size
from rostersift.sources import filesystem
from rostersift.sources.scratch import new_scratch_path

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# The JVM and Python each hold several copies of a batch, which can reach 64 MB by default.
BATCH_BYTES = 2 * 2**20
# Intermediate arrays use tens of bytes per byte of input text.
SLICE_BYTES = 2**20
ROWS_PER_BATCH = 64

Batches = Iterator[pa.RecordBatch]


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, as all operators expect."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of ``texts`` small enough to process at once, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), slice_bytes)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Return a column computed by applying ``func`` to slices of the sanitized text column."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in iter_text_slices(texts, slice_bytes):
                yield func(texts[text_slice])
            pa.default_memory_pool().release_unused()

    return make_arrow_udf(apply_to_slices, result_type)(sanitize_text())


def make_arrow_udf(func: Callable, result_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF, ensuring that executors can import this package."""
    prepare_session(SparkSession.active())
    return F.arrow_udf(func, result_type)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, ensuring that executors can import this package."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of record batches as tuples."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            columns = batch.slice(start, ROWS_PER_BATCH).columns
            yield from zip(*(column.to_pylist() for column in columns))


def make_batch_builder(schema: str) -> Callable[[Iterable[tuple]], Batches]:
    """Return a function that converts tuples to record batches. Create it on the driver."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_batches(rows: Iterable[tuple]) -> Batches:
        for batch_rows in itertools.batched(rows, ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*batch_rows)), schema=arrow_schema)

    return to_batches


def struct_array(fields: Mapping[str, np.ndarray | pa.Array]) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def prepare_session(spark: SparkSession) -> None:
    """Set a small Arrow batch size if none is configured and ship the package to executors once."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_package(spark.sparkContext.applicationId)


@functools.cache
def _ship_package(application_id: str) -> None:
    spark = SparkSession.active()
    package = Path(__file__).resolve().parents[1]
    # A package imported from an archive was shipped with --py-files, so executors already have it.
    if not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package.rglob("*.py")):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_scratch_path(spark, package.name)}.zip"
    filesystem.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(filesystem.get_qualified_uri(spark, path))
