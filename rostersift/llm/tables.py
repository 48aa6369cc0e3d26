"""Corpus table loaders and the train/test split for documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersift.operators.spreading import ensure_min_partitions

FOLDS = 5


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load doc_id and text, repartitioning if there are too few input files to use all cores."""
    return ensure_min_partitions(
        load_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% held out from training. Null if doc_id is null."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0
