"""Read the Parquet input tables with their declared schemas.

A data folder holds each table as ``<name>.parquet``, which may be a file or a folder of files.
"""

from pyspark.sql import DataFrame, SparkSession

from rostersift.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet file or folder at ``path`` with the schema of the input table ``name``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Load the named tables from a data folder, in the given order."""
    return [read_table(spark, f"{data_dir}/{name}.parquet", name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table from a data folder as a streaming file source."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a single file only if its path is a glob, hence the braces.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
