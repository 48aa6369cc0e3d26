"""Tests for the read cost and counter updates of synthetic attempt batches in a long run."""

import pytest
from pyspark.sql import functions as F

from rostersift.sources.stored_table import StoredTable
from rostersift.streaming.runs import RunProgress
from tests.support.frames import to_multiset, executions, table

COUNTER_COLUMNS = "run_id", "failed", "dropped", "ended", "stop_seq"


def test_long_run_is_rescanned_only_for_late_arriving_stop(spark, tmp_path):
    progress = RunProgress(spark, str(tmp_path))

    def update_and_count_rows_read(*attempts):
        with executions(spark) as sql_executions:
            progress.update(table(spark, "attempts", *attempts))
        return sum(execution.rows_read for execution in sql_executions)

    even_numbers = F.explode(
        F.sequence(F.lit(2), F.lit(200_000), F.lit(2)).cast("array<bigint>")
    )
    progress.update(table(spark, "attempts", {}).withColumn("seq", even_numbers))

    late = {"seq": 7}
    duplicate = {"seq": 8}
    stop = {"seq": 200_001, "timed_out": True}
    assert (
        0 < update_and_count_rows_read(late, duplicate, stop, {"seq": 200_002}) < 2_000
    )
    assert to_multiset(progress.read(), *COUNTER_COLUMNS) == to_multiset(
        [(1, 100_001, 1, "timeout", 200_001)]
    )

    assert update_and_count_rows_read({"seq": 11, "http_status": 429}) > 100_000
    assert to_multiset(progress.read(), *COUNTER_COLUMNS) == to_multiset(
        [(1, 6, 99_997, "http_error", 11)]
    )

    assert (
        update_and_count_rows_read({"seq": 1}, {"seq": 13, "timed_out": True}) < 2_000
    )
    assert to_multiset(progress.read(), *COUNTER_COLUMNS) == to_multiset(
        [(1, 7, 99_998, "http_error", 11)]
    )


def test_retry_after_partial_batch_write_does_not_double_count(
    spark, tmp_path, monkeypatch
):
    progress = RunProgress(spark, str(tmp_path))
    original_add = StoredTable.add
    batch_df = table(spark, "attempts", {}, {}, {"run_id": 2})

    def fail_on_steps_write(stored_table, df):
        if stored_table.folder.endswith("steps"):
            raise OSError("stopped")
        return original_add(stored_table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(StoredTable, "add", fail_on_steps_write)
        progress.update(batch_df)
    progress.update(batch_df)
    progress.update(table(spark, "attempts", {}, {"seq": 9}))
    assert to_multiset(progress.read(), "run_id", "failed") == to_multiset(
        [(1, 3), (2, 1)]
    )
