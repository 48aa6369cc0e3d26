"""SparkSession builder and default configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from rostersift.sources.lookups import IN_FILTER_THRESHOLD_CONF_KEY, KEYS_PER_CHUNK

DEFAULT_SPARK_CONF = {
    # Joins rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # A single micro-batch can exceed the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Omit the stage ID from class names so stages with identical code share a compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
    # AQE renders the plan for listeners after each stage, and the default format is verbose.
    "spark.sql.ui.explainMode": "simple",
    # Every sort and aggregation starts by zeroing a memory page, up to 64 MB by default.
    "spark.buffer.pageSize": "2m",
    # The JIT skips larger methods, which then run far slower than without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Each application runs a single job, and per-session class loaders double compilation time.
    "spark.sql.artifact.isolation.enabled": "false",
    # Late rows are never dropped, so streaming state is unbounded. RocksDB keeps it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A row may hold a whole file or HTML page, so use smaller batches than the default 4,096.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Parquet pushes down IN filters per value up to this threshold, and as a min/max range above it.
    IN_FILTER_THRESHOLD_CONF_KEY: str(KEYS_PER_CHUNK),
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "rostersift", conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``conf_overrides`` merged over ``DEFAULT_SPARK_CONF``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        map={**DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    ).getOrCreate()
