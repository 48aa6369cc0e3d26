"""Tests for incremental loads into a populated export store, using synthetic uploads."""

import pytest

from rostersift.jobs.ingest import ExportStore
from rostersift.operators.exports import URL_LIST
from tests.support.frames import to_multiset, executions, table


def test_only_first_load_after_failure_scans_stored_records(
    spark, tmp_path, monkeypatch
):
    store = ExportStore(spark, str(tmp_path))

    def load_and_count_rows_read(record_counts_by_file):
        files = [
            {
                "file_id": file_id,
                "kind": "url_list",
                "content": "URL\n" + "/in/a\n" * record_count,
            }
            for file_id, record_count in record_counts_by_file.items()
        ]
        with executions(spark) as captured:
            store.load(table(spark, "export_files", *files), [URL_LIST])
        return sum(execution.rows_read for execution in captured)

    def fail_write(_):
        raise OSError("stopped")

    load_and_count_rows_read({1: 5_000})
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(store.verdicts, "add", fail_write)
        load_and_count_rows_read({2: 5_000})

    # File 2 has no stored validation result and is retried only after another load has completed.
    assert load_and_count_rows_read({3: 1}) >= 10_000
    assert load_and_count_rows_read({1: 5_000, 2: 5_000, 4: 2}) < 100
    expected_counts = {1: 5_000, 2: 5_000, 3: 1, 4: 2}.items()
    assert to_multiset(
        store.records(URL_LIST).groupBy("file_id").count()
    ) == to_multiset(expected_counts)
    assert to_multiset(store.verdicts.read(), "file_id", "records") == to_multiset(
        expected_counts
    )
