"""Test helpers for building DataFrames, comparing results and inspecting query execution."""

import re
from collections import Counter, namedtuple
from contextlib import contextmanager
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rostersift.schemas import TABLE_SCHEMAS

ORIGIN = "https://example.com"
NOON = datetime(2025, 10, 1, 12)
# Physical operators that compare all row pairs or evaluate Python UDFs row by row.
UNSCALABLE_PLAN_PATTERN = "CartesianProduct|NestedLoopJoin|BatchEvalPython"

Execution = namedtuple("Execution", "plan rows_read")

# Default values for non-nullable columns, unless a test overrides them.
_COLUMN_DEFAULTS = {
    **dict.fromkeys(["account_id", "crawl_id", "page_no", "run_id", "load_id"], 1),
    **dict.fromkeys(
        ["uploaded_at", "loaded_at", "logged_at", "captured_at", "started_at"], NOON
    ),
    **dict.fromkeys(["dry_run", "timed_out"], False),
    "ts": NOON,
}
# These columns default to the 1-based row number.
_AUTO_INCREMENT_COLUMNS = ["file_id", "seq", "line_no", "visit_id"]


def create_arrow_table(table_name, rows):
    rows_with_defaults = [
        _COLUMN_DEFAULTS | dict.fromkeys(_AUTO_INCREMENT_COLUMNS, row_no) | row
        for row_no, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(
        rows_with_defaults,
        to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name])),
    )


def table(spark, table_name, *rows):
    """Create an input DataFrame from dicts, filling omitted columns with defaults or nulls."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_table(path, table_name, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(table_name, rows), path)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def to_multiset(rows, *columns):
    """Convert rows or a DataFrame to a multiset of tuples for order-independent comparison."""
    if hasattr(rows, "collect"):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(tuple(map(_to_comparable, row)) for row in rows)


def flaky(rows):
    """Return the same rows, but fail each task's first attempt after it emits half a batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, len(batch) // 2)
                raise OSError("executor lost")
            yield batch

    return rows.mapInArrow(fail_first_attempt, rows.schema)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def executions(spark):
    """Yield a list, filled on exit with the plan and Parquet rows scanned for each query run."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    captured = []

    def get_latest_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        count = status_store.executionsCount()
        return (
            status_store.executionsList(count - 1, 1).head().executionId()
            if count
            else -1
        )

    first_id = get_latest_execution_id() + 1
    yield captured
    for execution_id in range(first_id, get_latest_execution_id() + 1):
        if status_store.execution(execution_id).isDefined():
            graph = status_store.planGraph(execution_id).makeDotFile(
                status_store.executionMetrics(execution_id)
            )
            counts = re.findall(
                r"<b>Scan parquet.*?number of output rows: ([\d,]+)", graph
            )
            rows_read = sum(int(count.replace(",", "")) for count in counts)
            captured.append(
                Execution(
                    status_store.execution(execution_id)
                    .get()
                    .physicalPlanDescription(),
                    rows_read,
                )
            )


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_comparable(value):
    if isinstance(value, float):
        return f"{value:.9f}"
    return tuple(value) if isinstance(value, list) else value
