"""Read and write Parquet directories bucketed by key, so joins on that key avoid a shuffle.

Spark tracks bucketing only through a catalog, so a table is registered temporarily while a
directory is written or opened. The tables are external, so dropping them preserves the data files.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rostersift.sources import filesystem

BUCKET_BYTES_CONF_KEY = "spark.rostersift.bucketBytes"
DEFAULT_BUCKET_BYTES = 128 * 2**20
# Stay below Spark's default limit of 100,000 buckets.
MAX_BUCKETS = 2**16
# Each row stores its bucket ID so that lookups can skip the files of other buckets.
BUCKET_COLUMN = "bucket_no"


def compute_bucket_count(spark: SparkSession, size_bytes: int) -> int:
    """Return the number of full buckets, capped at ``MAX_BUCKETS``, or 0 if fewer than two."""
    num_buckets = size_bytes // int(
        spark.conf.get(BUCKET_BYTES_CONF_KEY, str(DEFAULT_BUCKET_BYTES))
    )
    return min(num_buckets, MAX_BUCKETS) if num_buckets > 1 else 0


def compute_bucket_id(key_columns: Sequence[str], num_buckets: int) -> Column:
    """Return the bucket ID that Spark assigns to each row."""
    return F.pmod(F.hash(*key_columns), F.lit(num_buckets)).alias(BUCKET_COLUMN)


def write_buckets(
    df: DataFrame,
    path: str,
    key_columns: Sequence[str],
    num_buckets: int,
    options: Mapping[str, int],
) -> None:
    """Write one file per bucket, sorted by ``key_columns``."""
    bucketed_df = df.repartition(num_buckets, *key_columns).select(
        "*", compute_bucket_id(key_columns, num_buckets)
    )
    writer = (
        bucketed_df.write.bucketBy(num_buckets, *key_columns)
        .sortBy(*key_columns)
        .options(**options)
    )
    with _temporary_table(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name,
            "parquet",
            path=filesystem.get_absolute_path(df.sparkSession, path),
        )


def read_buckets(
    spark: SparkSession,
    path: str,
    schema: StructType,
    key_columns: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read the output of ``write_buckets``, with ``BUCKET_COLUMN`` as the last column."""
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema.toNullable().toDDL()}, {BUCKET_COLUMN} int) USING parquet
            CLUSTERED BY ({", ".join(key_columns)}) INTO {num_buckets} BUCKETS LOCATION :path""",
            {"path": filesystem.get_absolute_path(spark, path)},
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"rostersift_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
