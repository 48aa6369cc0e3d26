"""Check that split and unsplit scans of uploads give the same results. All files are synthetic."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from rostersift.jobs.ingest import ExportStore
from rostersift.operators import exports
from rostersift.operators.csv_pieces import PIECE_BYTES_SETTING
from rostersift.sources.folders import read_uploads
from rostersift.streaming.exports import ingest_folder
from tests.support import plain_csv
from tests.support.frames import to_multiset, flaky, read_rows, settings, table

FILE_PREFIXES = {
    "url_list": ["URL,x,y\n", '\ufeff\n\n"a\n\nb",URL,y\r\n', "x\n", ""],
    "contacts": [
        '\ufeffNote "\nopen, "quote\n\n\nFirst Name,Last Name,URL\n',
        "one\ntwo\n",
    ],
}


def generate_fuzzed_files(count):
    """Generate files with many quotes and line endings so that splits cover every parser state."""
    rng = random.Random(0)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        "\n",
        "\n",
        "\n",
        "\r\n",
        "a",
        "🌱",
        "\ufeff",
        '\n"x\n\ny"\n',
    ]
    for file_id in range(count):
        kind = rng.choice(list(FILE_PREFIXES))
        content = rng.choice(FILE_PREFIXES[kind]) + "".join(
            rng.choices(tokens, k=file_id % 40)
        )
        yield {"file_id": file_id, "account_id": 1, "kind": kind, "content": content}


def write_files(upload_dir, files):
    for file in files:
        path = upload_dir / "{account_id}/{kind}/{file_id}.csv".format(**file)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"].encode())


def assert_matches_unsplit_scan(uploads_df, files):
    scanned_df = exports.scan_files(uploads_df)
    expected_by_file = {
        file["file_id"]: plain_csv.validate_file(file) for file in files
    }
    assert to_multiset(
        exports.verdicts(scanned_df), "file_id", "verdict", "columns_found", "records"
    ) == to_multiset(
        (file_id, verdict, header, len(records) if verdict == "ok" else None)
        for file_id, (verdict, header, records) in expected_by_file.items()
    )
    for kind in exports.KINDS:
        typed_df = exports.parse_typed_records(
            scanned_df, kind, ("line_no", "file_id", "account_id")
        )
        assert to_multiset(typed_df) == to_multiset(
            (line_no, *record)
            for file in files
            for line_no, record in enumerate(
                plain_csv.typed_records([file], kind.name), 1
            )
        )


@pytest.mark.parametrize("piece_bytes", [1, 25])
def test_table_uploads_can_be_split_at_any_offset(spark, odd_dir, piece_bytes):
    files = [*generate_fuzzed_files(1500), *read_rows(odd_dir, "export_files")]
    files = [file | {"file_id": file_id} for file_id, file in enumerate(files)]
    with settings(spark, {PIECE_BYTES_SETTING: piece_bytes}):
        assert_matches_unsplit_scan(flaky(table(spark, "export_files", *files)), files)


def test_directory_uploads_are_read_by_byte_range(spark, tmp_path):
    messages_csv = "".join(
        f'c{n},"Lee, Ann","one\r\n""two"",\nthree {n}"\r\n' for n in range(300)
    )
    large_files = {
        "messages": "CONVERSATION ID,FROM,CONTENT\n" + messages_csv,
        "url_list": '"' + "x\n" * 999,
    }
    files = [*generate_fuzzed_files(40)]
    for file_id, (kind, content) in enumerate(large_files.items(), 100):
        files.append(
            {"file_id": file_id, "account_id": 2, "kind": kind, "content": content}
        )
    write_files(upload_dir := tmp_path / "50% [off]+é", files)

    def read_with_partition_size(max_partition_bytes):
        with settings(
            spark, {"spark.sql.files.maxPartitionBytes": max_partition_bytes}
        ):
            return read_uploads(spark, str(upload_dir))

    with settings(
        spark, {PIECE_BYTES_SETTING: 60, "spark.sql.files.openCostInBytes": 0}
    ):
        split_df = read_with_partition_size(3000)
        assert_matches_unsplit_scan(split_df, files)
        assert split_df.agg(F.max(F.length("content"))).first()[0] < 150
        assert set(to_multiset(split_df, "fingerprint")) == set(
            to_multiset(read_with_partition_size(2**20), "fingerprint")
        )


def test_concatenated_pieces_match_original_file_content(spark, tmp_path):
    prefixes = ["", "\ufeff", "\ufeff\ufeff"]
    suffixes = ["", "\n", "\r", "\r\n", "\n\n", "\n\r"]
    texts = [
        f"{prefix}URL\r\n/in/é\n/in/b{suffix}"
        for prefix in prefixes
        for suffix in suffixes
    ]
    metadata = {"account_id": 1, "kind": "url_list"}
    files = [
        metadata | {"file_id": file_id, "content": text}
        for file_id, text in enumerate(texts)
    ]
    write_files(tmp_path, files)
    with settings(spark, {PIECE_BYTES_SETTING: 8}):
        uploads_df = read_uploads(spark, str(tmp_path))
        pieces = sorted(uploads_df.select("file_id", "piece", "content").collect())
        assert_matches_unsplit_scan(uploads_df, files)
    pieces_by_file = itertools.groupby(pieces, key=lambda piece: piece.file_id)
    assert len(pieces) > len(texts)
    assert [
        "".join(piece.content for piece in file_pieces)
        for _, file_pieces in pieces_by_file
    ] == texts


def test_stream_loads_large_files_and_rejects_empty_files_exactly_once(spark, tmp_path):
    store = ExportStore(spark, f"{tmp_path}/store")
    upload_dir = tmp_path / "in[1]"
    for batch in ({1: "URL\n" + '"a\nb"\n' * 50}, {2: ""}):
        metadata = {"account_id": 7, "kind": "url_list"}
        write_files(
            upload_dir,
            (metadata | {"file_id": n, "content": text} for n, text in batch.items()),
        )
        with settings(spark, {PIECE_BYTES_SETTING: 64}):
            ingest_folder(
                spark, str(upload_dir), store, f"{tmp_path}/checkpoint"
            ).awaitTermination()
    assert to_multiset(store.verdicts.read(), "file_id", "verdict") == to_multiset(
        [(1, "ok"), (2, "empty")]
    )
    assert to_multiset(store.records(exports.URL_LIST), "url") == {("a\nb",): 50}
