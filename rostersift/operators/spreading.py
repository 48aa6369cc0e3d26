"""Repartition inputs so that expensive per-row work, such as parsing, uses all cores."""

from pyspark.sql import DataFrame

# Typical size of a Parquet row group, the smallest unit that a task reads.
SPLIT_BYTES = 128 * 2**20
# Below this size, a shuffle takes longer than the work it would parallelize.
SMALL_INPUT_BYTES = 256 * 2**10


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition an input with fewer splits than cores. Large inputs are never shuffled."""
    if df.isStreaming:
        return df
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    cores = df.sparkSession.sparkContext.defaultParallelism
    has_few_splits = size_bytes < cores * SPLIT_BYTES and len(df.inputFiles()) < cores
    return (
        df.repartition(cores)
        if size_bytes > SMALL_INPUT_BYTES and has_few_splits
        else df
    )
