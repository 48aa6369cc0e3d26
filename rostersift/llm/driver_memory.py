"""Limit Spark driver memory usage over a long sequence of queries.

The corpus operators keep their rows on the executors, but together they plan hundreds of queries.
The driver retains each query's plan string, along with the memory used to plan and compile it.
"""

import gc
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

EXPLAIN_MODE_SETTING = "spark.sql.ui.explainMode"


@contextmanager
def lean_driver(spark: SparkSession) -> Iterator[None]:
    """Use the simple explain mode inside the block, and release unused memory before and after it.

    An explain mode that is already set on the session is left unchanged.
    """
    release_unused_memory(spark)
    if is_unset := spark.conf.get(EXPLAIN_MODE_SETTING, None) is None:
        spark.conf.set(EXPLAIN_MODE_SETTING, "simple")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(EXPLAIN_MODE_SETTING)
    release_unused_memory(spark)


def release_unused_memory(spark: SparkSession) -> None:
    """Release driver memory used by completed queries to the operating system."""
    # Spark cleans up a broadcast or shuffle only after both Python and the JVM garbage-collect it.
    gc.collect()
    spark._jvm.System.gc()
    trim_native_heap(spark)


def trim_native_heap(spark: SparkSession) -> bool:
    """Ask the C allocator to release memory freed by the JVM. Return False if unsupported."""
    jvm = spark._jvm
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    args = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    args[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    args[1] = "systemTrimNativeHeap"
    # The class of ``mbean_server`` is not exported, so Py4J must call it through the interface.
    methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
    try:
        next(method for method in methods if method.getName() == "invoke").invoke(
            mbean_server, args
        )
    except Py4JJavaError:
        return False
    return True
