"""Export ingestion tests: synthetic edge cases and full-table checks against a reference parser."""

import itertools
import os
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from rostersift.functions.statuses import RECOGNIZED_STATUSES
from rostersift.jobs.ingest import ExportStore, open_contacts, refresh_contacts
from rostersift.operators import exports
from rostersift.plans import exports as queries
from rostersift.plans import ledger, streams
from rostersift.sources.folders import read_uploads
from tests.support import plain_csv
from tests.support.frames import to_multiset, read_rows, settings, table

CONTACTS_CSV_HEADER = (
    'Notes:\n"Some, ""fields"" are blank"\n\nFirst Name,Last Name,URL\n'
)


@pytest.fixture
def files(data_dir):
    return read_rows(data_dir, "export_files")


def url_list(content, **columns):
    return {"kind": "url_list", "content": content} | columns


def reference_validation(files):
    for file in files:
        verdict, header, records = plain_csv.validate_file(file)
        count = len(records) if verdict == "ok" else None
        yield file["file_id"], file["kind"], verdict, header, count


def reference_preview(files):
    for file in files:
        for record_number, record in enumerate(plain_csv.validate_file(file)[2][:5], 1):
            yield file["file_id"], record_number, record


def test_parser_matches_reference_for_all_short_inputs(spark):
    bodies = (
        "".join(chars)
        for n in range(7)
        for chars in itertools.product('a,"\r\n', repeat=n)
    )
    files = [
        url_list(f"URL,b\n{body}", file_id=file_id)
        for file_id, body in enumerate(bodies)
    ]
    uploads_df = table(spark, "export_files", *files)
    columns = ["file_id", "kind", "verdict", "columns_found", "records"]
    assert to_multiset(exports.validate_files(uploads_df), *columns) == to_multiset(
        reference_validation(files)
    )
    assert to_multiset(exports.preview_records(uploads_df)) == to_multiset(
        reference_preview(files)
    )


def test_large_fields_and_files_are_not_truncated(spark):
    value = 'say "hi",\r\n' * 100_000
    content = 'URL\n"' + value.replace('"', '""') + '"\n' + "/in/a\n" * 100_000
    urls_df = exports.records(
        table(spark, "export_files", url_list(content)), exports.URL_LIST
    )
    assert dict(urls_df.groupBy("url").count().collect()) == {
        value: 1,
        "/in/a": 100_000,
    }


def test_pathological_files_do_not_block_other_files(spark, tmp_path):
    ancient_date_csv = (
        CONTACTS_CSV_HEADER.replace("URL", "URL,Connected On") + "A,B,a,05 Mar 1021\n"
    )
    pathological_csvs = [
        CONTACTS_CSV_HEADER + token * 500_001 for token in (",", '"', "\r\n", "\0")
    ]
    files = [
        {"kind": "contacts", "content": content}
        for content in (ancient_date_csv, *pathological_csvs)
    ]
    store = ExportStore(spark, str(tmp_path))
    store.load(table(spark, "export_files", *files), [exports.CONTACTS])
    assert to_multiset(store.refused(), "file_id", "verdict") == to_multiset(
        [(2, "malformed"), (3, "malformed")]
    )
    assert to_multiset(
        store.records(exports.CONTACTS), "file_id", "connected_on"
    ) == to_multiset([(1, date(1021, 3, 5)), (5, None)])


def test_null_markers_can_be_disabled(spark):
    files_df = table(
        spark,
        "export_files",
        {"kind": "contacts", "content": f"{CONTACTS_CSV_HEADER}Li,NA,\n"},
    )
    columns = ["first_name", "last_name", "url"]
    assert to_multiset(
        exports.records(files_df, exports.CONTACTS), *columns
    ) == to_multiset([("Li", None, None)])
    literal_df = exports.records(files_df, exports.CONTACTS, null_markers=())
    assert to_multiset(literal_df, *columns) == to_multiset([("Li", "NA", None)])


def test_validation_matches_reference(spark, data_dir, files):
    assert to_multiset(queries.export_validation(spark, data_dir)) == to_multiset(
        reference_validation(files)
    )


def test_preview_matches_reference(spark, data_dir, files):
    assert to_multiset(queries.export_preview(spark, data_dir)) == to_multiset(
        reference_preview(files)
    )


@pytest.mark.parametrize(
    ("kind", "query"),
    [
        ("messages", queries.message_export_ingest),
        ("contacts", queries.contact_export_ingest),
        ("url_list", queries.url_list_ingest),
    ],
)
def test_ingest_matches_reference(spark, data_dir, files, kind, query):
    assert to_multiset(query(spark, data_dir)) == to_multiset(
        plain_csv.typed_records(files, kind)
    )


def test_streaming_ingest_totals_match_reference(spark, data_dir, files):
    groups = defaultdict(list)
    for file, (file_id, kind, _, _, record_count) in zip(
        files, reference_validation(files)
    ):
        groups[file["account_id"], kind].append((file_id, record_count))
    expected = []
    for key, group in groups.items():
        loaded = {
            file_id: record_count
            for file_id, record_count in group
            if record_count is not None
        }
        counts = len(loaded), len(group) - len(loaded), sum(loaded.values())
        expected.append((*key, *counts, max(loaded, default=None)))
    assert to_multiset(streams.stream_export_ingest(spark, data_dir)) == to_multiset(
        expected
    )


def test_inbox_review_of_raw_exports_matches_reference(spark, data_dir, files):
    message_files, contact_files = (
        plain_csv.get_latest_valid_files(files, kind)
        for kind in ("messages", "contacts")
    )
    owners = {
        row["account_id"]: row["owner_name"] for row in read_rows(data_dir, "accounts")
    }
    message_counts = Counter(
        record[1:4]
        for record in plain_csv.typed_records(message_files.values(), "messages")
    )
    urls = defaultdict(list)
    for _, account_id, first_name, last_name, url, *_ in plain_csv.typed_records(
        contact_files.values(), "contacts"
    ):
        if first_name and last_name and url:
            urls[account_id, f"{first_name} {last_name}"].append(url)
    expected = [
        (account_id, sender, count, url)
        for (account_id, conversation_id, sender), count in message_counts.items()
        if conversation_id and count >= 3 and account_id in owners
        if not message_counts[account_id, conversation_id, owners[account_id]]
        for url in urls[account_id, sender]
    ]
    assert expected
    assert to_multiset(queries.inbox_review_job(spark, data_dir)) == to_multiset(
        expected
    )


def test_contact_changes_match_reference(spark, data_dir, files):
    contacts = read_rows(data_dir, "contacts")
    expected = []
    for account_id, file in plain_csv.get_latest_valid_files(files, "contacts").items():
        old = {row["url"] for row in contacts if row["account_id"] == account_id}
        new = {record[4] for record in plain_csv.typed_records([file], "contacts")}
        for change, urls in {
            "added": new - old,
            "removed": old - new,
            "kept": old & new,
        }.items():
            expected += [
                (account_id, url, change, file["file_id"]) for url in urls - {None}
            ]
    assert to_multiset(queries.contact_export_refresh(spark, data_dir)) == to_multiset(
        expected
    )


def test_url_load_job_matches_reference(spark, data_dir, files):
    ledger_rows = {}
    for entry in sorted(
        read_rows(data_dir, "status_log"), key=lambda entry: entry["seq"]
    ):
        values = (
            entry["status"],
            entry["message"] or "",
            entry["ts"] or entry["logged_at"],
            None,
        )
        ledger_rows[entry["account_id"], entry["url"]] = values
    for file in sorted(files, key=lambda file: file["file_id"]):
        for file_id, account_id, url in plain_csv.typed_records([file], "url_list"):
            if ledger_rows.get((account_id, url), [None])[0] not in RECOGNIZED_STATUSES:
                ledger_rows[account_id, url] = (
                    "pending",
                    "",
                    file["uploaded_at"],
                    file_id,
                )
    expected = [
        (*key, *values) for key, values in ledger_rows.items() if key[1] is not None
    ]
    assert to_multiset(ledger.url_load_job(spark, data_dir)) == to_multiset(expected)


def test_load_is_idempotent_after_partial_failure(spark, tmp_path, monkeypatch):
    first_file = url_list("URL\na\n")
    invalid_file = url_list("Link,Name\nb,c\n")
    later_file = url_list("URL\na\nd\n")
    failing_store = ExportStore(spark, str(tmp_path))
    monkeypatch.setattr(failing_store.verdicts, "add", lambda df: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        failing_store.load(
            table(spark, "export_files", first_file, invalid_file), [exports.URL_LIST]
        )

    store = ExportStore(spark, str(tmp_path))
    for _ in range(2):
        store.load(
            table(spark, "export_files", first_file, invalid_file, later_file),
            [exports.URL_LIST],
        )
    records_df = store.records(exports.URL_LIST)
    assert to_multiset(records_df, "file_id", "url") == to_multiset(
        [(1, "a"), (3, "a"), (3, "d")]
    )
    assert to_multiset(
        store.refused(), "file_id", "verdict", "columns_found", "refused_content"
    ) == to_multiset([(2, "missing_column", ["Link", "Name"], invalid_file["content"])])


def test_refresh_overwrites_only_accounts_with_valid_export(spark, tmp_path):
    contacts_df = table(
        spark, "contacts", *({"account_id": n, "url": "old"} for n in (1, 2, 3))
    )
    files_df = table(
        spark,
        "export_files",
        {
            "account_id": 1,
            "kind": "contacts",
            "content": f"{CONTACTS_CSV_HEADER}A,B,new\n",
        },
        {
            "account_id": 1,
            "kind": "contacts",
            "content": f'{CONTACTS_CSV_HEADER}A,B,"cut',
        },
        {"account_id": 2, "kind": "contacts", "content": CONTACTS_CSV_HEADER},
        {"account_id": 3, "kind": "contacts", "content": None},
    )
    for _ in range(2):
        refresh_contacts(files_df, contacts_df, str(tmp_path))
        contacts_df = open_contacts(spark, str(tmp_path)).read()
        assert to_multiset(contacts_df, "account_id", "url") == to_multiset(
            [(1, "new"), (3, "old")]
        )


def test_reads_uploads_from_directory(spark, tmp_path):
    contents = {
        "7/url_list/41.csv": b"\xef\xbb\xbfURL\r\nnumbered",
        "7/url_list/z old.csv": b"URL\nold \xff",
        "7/url_list/a new.csv": b"URL\nnew",
        "7/url_list/notes.txt": b"URL\nno CSV",
        "stray.csv": b"URL\nstray",
    }
    for mtime_offset, (name, content) in enumerate(contents.items()):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
        os.utime(tmp_path / name, (1_700_000_000 + mtime_offset,) * 2)
    files_df = read_uploads(spark, str(tmp_path))
    records = exports.records(files_df, exports.URL_LIST).orderBy("file_id").collect()
    assert [(row.account_id, row.url) for row in records] == [
        (7, "numbered"),
        (7, "old \ufffd"),
        (7, "new"),
    ]
    assert records[0].file_id == 41
    assert to_multiset(
        exports.refused(exports.validate_files(files_df)), "verdict"
    ) == to_multiset([("no_account",)])


def test_deduplicates_files_by_name_and_content_ignoring_mtime(spark, tmp_path):
    upload_path = tmp_path / "in/7/url_list/list.csv"
    store = ExportStore(spark, f"{tmp_path}/store")
    upload_path.parent.mkdir(parents=True)
    for mtime_offset, content in enumerate(["URL\na\n", "URL\na\n", "URL\nb\n"]):
        upload_path.write_text(content)
        os.utime(upload_path, (1_700_000_000 + mtime_offset,) * 2)
        store.load(read_uploads(spark, f"{tmp_path}/in"), [exports.URL_LIST])
    assert to_multiset(store.records(exports.URL_LIST), "url") == to_multiset(
        [("a",), ("b",)]
    )


def test_reads_uppercase_extensions_empty_files_and_explicit_paths(spark, tmp_path):
    folder = tmp_path / "50% off+é"
    folder.mkdir()
    for name, content in {
        "X.CSV": "URL\na",
        "zero.csv": "",
        "list.txt": "URL\nb\nc",
    }.items():
        (folder / name).write_text(content)

    def validate_uploads(path):
        files_df = read_uploads(spark, str(path), 7, "url_list")
        return to_multiset(exports.validate_files(files_df), "verdict", "records")

    assert validate_uploads(folder) == to_multiset([("ok", 1), ("empty", None)])
    assert validate_uploads(folder / "list.txt") == to_multiset([("ok", 2)])
    assert validate_uploads(folder / "zero.csv") == to_multiset([("empty", None)])


def test_reads_only_latest_committed_output_version(spark, tmp_path):
    for version, url in enumerate(["replaced", "current", "unfinished"], 1):
        version_dir = tmp_path / f"lists/v{version:09d}-full"
        version_dir.mkdir(parents=True)
        (version_dir / "part-0.csv").write_text(f"URL\n{url}\n")
        if url != "unfinished":
            (version_dir / "_COMMITTED").touch()
    for path in (tmp_path, tmp_path / "lists"):
        files_df = read_uploads(spark, str(path), 7, "url_list")
        assert to_multiset(
            exports.records(files_df, exports.URL_LIST), "url"
        ) == to_multiset([("current",)])


def test_directory_without_csv_files_raises(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("URL\na")
    with pytest.raises(FileNotFoundError, match="no CSV file"):
        read_uploads(spark, str(tmp_path))


def test_large_upload_is_parsed_across_partitions_and_preserves_line_numbers(spark):
    record_count = 4 * exports.RECORDS_PER_PART + 1
    content = "\n".join(["URL", *map(str, range(1, record_count + 1))])
    scanned_df = exports.scan_files(table(spark, "export_files", url_list(content)))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        typed_df = exports.parse_typed_records(
            scanned_df, exports.URL_LIST, ("line_no",)
        )
        rows = typed_df.withColumn("task", F.spark_partition_id()).collect()
    assert len({row.task for row in rows}) >= 4
    assert sorted(row.line_no for row in rows) == list(range(1, record_count + 1))
    assert all(row.url == str(row.line_no) for row in rows)
