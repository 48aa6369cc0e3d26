import itertools
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from rostersift.sources import filesystem, versions
from rostersift.sources.csv_lists import CANDIDATE_LIST
from rostersift.sources.scratch import (
    SHARED_DIR_CONF_KEY,
    materialize,
    new_scratch_path,
    scratch_scope,
    temporary_copy,
)
from rostersift.sources.stored_table import StoredTable
from rostersift.sources.versions import (
    get_current_version,
    list_live_versions,
    list_superseded_versions,
)
from tests.support.frames import to_multiset, executions, settings


def rows(spark, keys, value):
    return spark.range(keys.start, keys.stop, numPartitions=1).withColumn(
        "value", F.lit(value)
    )


@pytest.fixture
def stored(spark, tmp_path):
    return StoredTable(
        spark, str(tmp_path), "id bigint, value string", ["id"], compact_after=3
    )


def test_latest_upsert_wins_before_and_after_compaction(spark, stored):
    expected, live_version_counts = {}, []
    for batch_id in range(5):
        keys = range(batch_id, batch_id + 4)
        stored.add(rows(spark, keys, f"turn {batch_id}"))
        expected |= dict.fromkeys(keys, f"turn {batch_id}")
        assert to_multiset(stored.read()) == to_multiset(expected.items())
        live_version_counts.append(len(list_live_versions(spark, stored.folder)))
    assert live_version_counts == [1, 2, 3, 1, 2]
    assert len(list_superseded_versions(spark, stored.folder)) == 4


def test_small_upserts_are_compacted_without_rewriting_large_table(spark, stored):
    stored.replace(rows(spark, range(100_000), "old"))
    (base_version,) = list_live_versions(spark, stored.folder)
    for batch_id in range(8):
        stored.add(rows(spark, range(batch_id, batch_id + 2), f"turn {batch_id}"))
        live_versions = list_live_versions(spark, stored.folder)
        assert live_versions[0] == base_version
        assert len(live_versions) <= stored.compact_after
    expected = [*((key, f"turn {key}") for key in range(8)), (8, "turn 7"), (9, "old")]
    assert to_multiset(stored.matching(spark.range(10))) == to_multiset(expected)
    assert set(list_superseded_versions(spark, stored.folder)).isdisjoint(live_versions)


def test_table_without_key_is_compacted(spark, tmp_path):
    append_only_table = StoredTable(
        spark, str(tmp_path), "id bigint, value string", compact_after=2
    )
    for _ in range(5):
        append_only_table.add(rows(spark, range(2), "same"))
    assert len(list_live_versions(spark, append_only_table.folder)) <= 2
    assert append_only_table.read().count() == 10


def test_empty_upsert_does_not_commit_new_version(spark, stored, tmp_path):
    stored.add(rows(spark, range(1), "old"))
    assert stored.add(rows(spark, range(0), "new")).isEmpty()
    assert len(list(tmp_path.iterdir())) == 1


def test_sparse_key_lookup_avoids_full_table_scan(spark, stored):
    stored.replace(rows(spark, range(200_000), "old").orderBy(F.hash("id")).coalesce(1))
    with executions(spark) as recorded_executions:
        assert stored.matching(spark.range(0, 200_000, 10_000)).count() == 20
    assert 20 <= sum(execution.rows_read for execution in recorded_executions) < 15_000


def create_committed_versions(table_dir, version_numbers):
    for version in version_numbers:
        path = Path(
            versions.build_version_path(str(table_dir), version, versions.INCREMENT)
        )
        path.mkdir(parents=True)
        (path / versions.COMMIT_MARKER).touch()


@pytest.mark.parametrize("old", [97, 9_997])
def test_upserts_roll_over_to_new_generation_without_listing_old_generations(
    spark, stored, monkeypatch, old
):
    create_committed_versions(stored.folder, range(1, old + 1))
    stored.replace(rows(spark, range(3), "base"))
    for start in (1, 2):
        stored.add(rows(spark, range(start, 3), f"from {start}"))
    assert stored.version() == old + 3
    assert len(list_superseded_versions(spark, stored.folder)) == old

    listed_names = []
    original_children = filesystem.children

    def spy_on_children(*args):
        listed_names.extend(names := original_children(*args))
        return names

    monkeypatch.setattr(filesystem, "children", spy_on_children)
    assert to_multiset(stored.read()) == to_multiset(
        [(0, "base"), (1, "from 1"), (2, "from 2")]
    )
    assert len(listed_names) < 310


def test_upserts_continue_from_flat_version_layout(spark, stored, tmp_path):
    stored.replace(rows(spark, range(2), "old"))
    (tmp_path / "v000000001-full").rename(tmp_path / "v000000150-full")
    for value in ("new", "newer"):
        stored.add(rows(spark, range(1), value))
    assert (stored.version(), to_multiset(stored.read())) == (
        152,
        to_multiset([(0, "newer"), (1, "old")]),
    )


def test_failed_write_leaves_table_unchanged(spark, stored):
    stored.replace(rows(spark, range(1), "old"))
    with pytest.raises(Exception, match="lost halfway"):
        stored.replace(
            rows(spark, range(1), F.raise_error("lost halfway").cast("string"))
        )
    assert to_multiset(stored.read()) == to_multiset([(0, "old")])
    stored.add(rows(spark, range(1), "new"))
    assert to_multiset(stored.read()) == to_multiset([(0, "new")])


def test_overwriting_table_from_itself_preserves_earlier_snapshot(spark, stored):
    stored.replace(rows(spark, range(1), "old"))
    snapshot_df = stored.read()
    stored.replace(snapshot_df.withColumn("value", F.upper("value")))
    assert to_multiset(snapshot_df.union(stored.read())) == to_multiset(
        [(0, "old"), (0, "OLD")]
    )


def test_rejects_mismatched_column_type(spark, stored):
    with pytest.raises(ValueError, match="value"):
        stored.add(rows(spark, range(1), 7))
    assert not stored.exists()


def test_missing_output_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        get_current_version(spark, str(tmp_path / "nothing"))


def test_csv_list_round_trips_special_characters(spark, tmp_path):
    alphabet = ['"', ",", "\n", "\r", " ", "\\", "#", "\t", "\0", "\ufeff", "🌱"]
    texts = [
        "".join(chars)
        for size in range(4)
        for chars in itertools.product(alphabet, repeat=size)
    ]
    input_rows = [
        (text, index, text, 1) for index, text in enumerate([*texts, "NA", "null"])
    ]
    df = spark.createDataFrame(
        input_rows, "from_name string, from_count long, url string, account_id long"
    )
    CANDIDATE_LIST.write(df, str(tmp_path), ["from_count"])
    assert to_multiset(CANDIDATE_LIST.read(spark, str(tmp_path))) == to_multiset(
        input_rows
    )


def test_csv_list_writes_duplicate_rows_across_multiple_tasks(spark, tmp_path):
    row = {"from_name": "Ann Lee", "from_count": 3, "url": "a", "account_id": 1}
    duplicates_df = spark.range(80, numPartitions=8).withColumns(
        {k: F.lit(v) for k, v in row.items()}
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        path = CANDIDATE_LIST.write(duplicates_df, str(tmp_path), list(row))
    assert len(list(Path(path).glob("*.csv"))) > 4
    assert CANDIDATE_LIST.read(spark, str(tmp_path)).count() == 80


def test_intermediate_results_are_written_to_shared_directory(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY)
    assert all(urlparse(file).path.startswith(shared_dir) for file in files)


def test_scratch_scope_deletes_intermediate_files_but_keeps_result(spark):
    with scratch_scope(spark) as keep_result:
        intermediate_df = materialize(spark.range(3), "inner")
        file_path = Path(urlparse(intermediate_df.inputFiles()[0]).path)
        result_df = keep_result(intermediate_df, "result")
    assert not file_path.exists()
    assert result_df.count() == 3


def test_scratch_path_requires_shared_directory_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONF_KEY):
        new_scratch_path(
            SimpleNamespace(sparkContext=fake_context, conf={}), "anything"
        )


def test_temporary_copy_is_deleted_on_context_exit(spark):
    with temporary_copy(spark, spark.range(3)) as copy_df:
        assert copy_df.count() == 3
        file_path = Path(urlparse(copy_df.inputFiles()[0]).path)
    assert not file_path.exists()
