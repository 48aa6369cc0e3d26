"""Tests for loading lists in file order with one receipt per record. Inline lists are synthetic."""

from collections import Counter

import pytest

from rostersift.functions.statuses import RECOGNIZED_STATUSES
from rostersift.jobs import ledger as jobs
from rostersift.operators.ledger import rank_remaining_work
from rostersift.plans.ledger import list_receipt_job
from rostersift.sources.folders import read_uploads
from rostersift.sources.versions import get_current_version
from tests.support import plain_csv
from tests.support.frames import to_multiset, read_rows, table


@pytest.fixture
def ledger(spark, tmp_path):
    return jobs.open_ledger(spark, f"{tmp_path}/ledger")


def collect_queued_urls(ledger):
    return [
        row.url
        for row in rank_remaining_work(ledger.read()).orderBy("ordinal").collect()
    ]


def reference_receipts(data_dir):
    """Compute expected receipts, using dict insertion order as the ledger's last-write order."""
    statuses, receipts = {}, []

    def upsert_status(key, status):
        statuses.pop(key, None)
        statuses[key] = status

    for row in sorted(read_rows(data_dir, "status_log"), key=lambda row: row["seq"]):
        if row["url"] is not None:
            upsert_status((row["account_id"], row["url"]), row["status"])
    for file in sorted(
        read_rows(data_dir, "export_files"), key=lambda file: file["file_id"]
    ):
        if (
            file["kind"] == "url_list"
            and (verdict := plain_csv.validate_file(file)[0]) != "ok"
        ):
            receipts.append((file["file_id"], 0, (file["account_id"], None), verdict))
        for record_no, record in enumerate(
            plain_csv.typed_records([file], "url_list"), 1
        ):
            key = record[1:]
            action = "existing" if statuses.get(key) in RECOGNIZED_STATUSES else "new"
            action = "rejected" if key[1] is None else action
            receipts.append((file["file_id"], record_no, key, action))
            if action == "new":
                upsert_status(key, "pending")

    queue_lengths, positions = Counter(), {}
    for key, status in statuses.items():
        if status in (None, "pending", "failed"):
            queue_lengths[key[0]] += 1
            positions[key] = queue_lengths[key[0]]
    return [
        (*record_id, *key, action, positions.get(key))
        for *record_id, key, action in receipts
    ]


def test_receipts_match_reference(spark, data_dir):
    assert to_multiset(list_receipt_job(spark, data_dir)) == to_multiset(
        reference_receipts(data_dir)
    )


def test_folder_load_is_idempotent_and_counts_reconcile(spark, ledger, tmp_path):
    (folder := tmp_path / "lists").mkdir()
    for file_no, content in enumerate(
        ['URL,x\nz\n\n"b\nb"\n,1\nz', "", "Link\na", "URL\na\nz"], 1
    ):
        (folder / f"{file_no}.csv").write_text(content)

    def load_folder():
        files_df = read_uploads(spark, str(folder), 7, "url_list")
        return jobs.load_url_files(ledger, files_df, f"{tmp_path}/verdicts")

    receipts_df = jobs.save_receipts(ledger, load_folder(), f"{tmp_path}/reports")
    assert to_multiset(receipts_df.drop("account_id")) == to_multiset(
        [
            *[(1, 1, "z", "new", 1), (1, 2, "b\nb", "new", 2)],
            *[(1, 3, None, "rejected", None), (1, 4, "z", "existing", 1)],
            *[(2, 0, None, "empty", None), (3, 0, None, "missing_column", None)],
            *[(4, 1, "a", "new", 3), (4, 2, "z", "existing", 1)],
        ]
    )
    file_counts_df = spark.read.parquet(
        get_current_version(spark, f"{tmp_path}/reports/files")
    )
    expected_counts = [
        (1, 4, 2, 1, 1),
        (2, 0, 0, 0, 0),
        (3, 0, 0, 0, 0),
        (4, 2, 1, 1, 0),
    ]
    assert to_multiset(file_counts_df.drop("verdict")) == to_multiset(expected_counts)
    assert load_folder().queued.isEmpty()
    assert collect_queued_urls(ledger) == ["z", "b\nb", "a"]


def test_read_uploads_treats_file_names_literally(spark, tmp_path):
    names = [
        "list1.csv",
        "list[1].csv",
        "list?.csv",
        "*.csv",
        "{list1,b}.csv",
        "back\\slash.csv",
    ]
    names += ["_list.csv", ".list.csv", "12:30.csv"]
    for name in names:
        (tmp_path / name).write_text(name)
    for name in names[1:]:
        (file,) = read_uploads(spark, f"{tmp_path}/{name}", 7, "url_list").collect()
        assert (file.content, file.path) == (name, f"file:{tmp_path}/{name}")
    with pytest.raises(FileNotFoundError):
        read_uploads(spark, f"{tmp_path}/list[0-9].csv", 7, "url_list")


def test_edited_profile_list_counts_all_records_in_file_order(spark, ledger, tmp_path):
    (edited_dir := tmp_path / "edited").mkdir()
    (edited_dir / "part-b.csv").write_text(
        "crawl_id,Note,URL\n1,moved,m\n 1 ,again,z\n"
    )
    (edited_dir / "part-a.csv").write_text(
        "Name,URL,Location,crawl_id\nZoe,z,,1\nBlank,n,,\nOld,o,,99\nAl,a,,1\nNo URL,,,1\nx,x,,?\n"
    )
    result = jobs.queue_saved_profiles(
        ledger, str(edited_dir), table(spark, "crawls", {})
    )
    assert result.totals == dict(
        new_count=3, existing_count=1, rejected_count=4, total_count=4
    )
    rejected_df = result.receipts.filter("action = 'rejected'")
    assert to_multiset(rejected_df, "record_no", "url") == to_multiset(
        [(2, "n"), (3, "o"), (5, None), (6, "x")]
    )
    assert collect_queued_urls(ledger) == ["z", "a", "m"]


def test_reordered_candidate_list_is_queued_in_file_order(spark, ledger, tmp_path):
    edited_path = tmp_path / "candidates.csv"
    edited_path.write_text(
        "from name,from count,URL,account_id\nBo,3,b,1\nAdded,,c\nAl,many,a,1\n"
    )
    assert (
        jobs.queue_reviewed(ledger, str(edited_path), account_id=1).totals["new_count"]
        == 3
    )
    assert collect_queued_urls(ledger) == ["b", "c", "a"]
