"""Tests for writing and reading WARC archives, using synthetic pages."""

import gzip
import hashlib

import pytest

from rostersift.llm import queries, warc
from rostersift.llm.task_files import coalesce_ranges
from rostersift.llm.warc_records import Capture, Payload, decode_record, encode_record
from tests.llm.support import LONG_TEXT, create_df
from tests.support.frames import to_multiset, flaky, read_rows

PAGE_SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
FORGED_WARC_PAYLOAD = "a\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"
# page_id, url, html and the expected refers_to page ID for revisit records.
CASES = [
    (1, "http://a.test/", LARGE, 9),
    (1, "http://a.test/", LARGE, 9),
    (None, "http://b.test/", LARGE, 9),
    (9, None, LARGE, None),
    (9, None, LARGE, None),
    (2, "http://c.test/", SMALL, None),
    (3, "http://c.test/", SMALL, None),
    (4, "http://d.test/\r\nPage-ID: 5", FORGED_WARC_PAYLOAD, None),
    (5, "", None, None),
    (6, "http://e.test/", "", None),
    (7, "http://f.test/", LONG_TEXT, None),
]


def expected_page(page_id, html, refers_to):
    payload = (html or "").encode()
    record_type = "response" if refers_to is None else "revisit"
    return page_id, record_type, refers_to, hashlib.sha1(payload).hexdigest(), payload


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("warc") / "two words"
    pages = create_df(
        spark, PAGE_SCHEMA, CASES, payload="clash", content=1, original=2, file=3
    )
    warc.write_archives(pages, str(output_dir), max_file_bytes=1000)
    return output_dir


def test_round_trip_preserves_all_pages(spark, folder):
    pages = warc.read_pages(warc.read_index(spark, str(folder)), str(folder))
    assert to_multiset(pages.drop("url")) == to_multiset(
        expected_page(case[0], *case[2:]) for case in CASES
    )


def test_revisit_resolves_payload_from_unselected_response(spark, folder):
    selected = warc.read_index(spark, str(folder)).filter("url = 'http://b.test/'")
    (page,) = warc.read_pages(selected, str(folder)).collect()
    assert (page.url, page.refers_to, page.payload) == (
        "http://b.test/",
        9,
        LARGE.encode(),
    )


def test_archives_are_readable_without_index(folder):
    records = []
    for archive_path in (folder / "archives").iterdir():
        with gzip.open(archive_path) as stream:
            while version := stream.readline():
                lines = iter(stream.readline, b"\r\n")
                headers = dict(line.decode().rstrip().split(": ", 1) for line in lines)
                records.append(
                    headers | {"block": stream.read(int(headers["Content-Length"]))}
                )
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
    blocks = {record["WARC-Record-ID"]: record["block"] for record in records}
    revisits = [record for record in records if record["WARC-Type"] == "revisit"]
    assert (len(records), len(blocks), len(revisits)) == (len(CASES), len(CASES), 3)
    for revisit in revisits:
        assert blocks[revisit["WARC-Refers-To"]] == revisit["block"] + LARGE.encode()


def test_write_rejects_folder_with_existing_archives(spark, folder):
    existing_files = set((folder / "archives").iterdir())
    with pytest.raises(FileExistsError):
        warc.write_archives(create_df(spark, PAGE_SCHEMA, CASES), str(folder))
    assert set((folder / "archives").iterdir()) == existing_files


def test_round_trip_preserves_sample_pages(spark, sample_dir):
    payloads = {
        row["page_id"]: row["html"].encode() for row in read_rows(sample_dir, "pages")
    }
    result = queries.warc_round_trip(spark, sample_dir)
    assert to_multiset(
        result, "page_id", "payload_bytes", "payload_digest"
    ) == to_multiset(
        (page_id, len(payload), hashlib.sha1(payload).hexdigest())
        for page_id, payload in payloads.items()
    )


def test_task_retries_do_not_duplicate_index_records(spark, tmp_path):
    pages = create_df(
        spark, PAGE_SCHEMA, [(page_id, "u", str(page_id)) for page_id in range(30)]
    )
    index = warc.write_archives(flaky(pages), str(tmp_path))
    assert to_multiset(
        warc.read_pages(index, str(tmp_path)), "page_id", "payload"
    ) == to_multiset((page_id, str(page_id).encode()) for page_id in range(30))


def test_empty_input_produces_no_records(spark, tmp_path):
    index = warc.write_archives(create_df(spark, PAGE_SCHEMA, []), str(tmp_path))
    assert warc.read_pages(index, str(tmp_path)).collect() == []


def test_nearby_ranges_are_coalesced_up_to_max_length():
    ranges = [(0, 10), (0, 4), (12, 8), (20, 15), (100, 90), (190, 1)]
    coalesced = [(start, stop) for start, stop, _ in coalesce_ranges(ranges, 5, 30)]
    assert coalesced == [(0, 20), (20, 35), (100, 190), (190, 191)]


def test_decode_raises_on_payload_digest_mismatch():
    payload = Payload(b"changed", hashlib.sha1(b"").hexdigest(), 7)
    encoded_record = encode_record(Capture(1, "u", "file", 0), payload, None, "")
    with pytest.raises(ValueError, match="digest"):
        decode_record(encoded_record)
