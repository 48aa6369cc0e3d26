"""Check that streaming results are unaffected by arrival order, restarts and replays.

Each stream receives the edge-case tables in three shuffled micro-batches. It is stopped after the
second and forced to replay it on restart. The final result must match a single run over all rows.
"""

import random

import pytest
from pyspark.sql import functions as F

from rostersift.jobs.extraction import open_profiles
from rostersift.jobs.ingest import ExportStore
from rostersift.jobs.ledger import import_log, load_url_lists, open_ledger
from rostersift.operators.exports import KINDS
from rostersift.operators.profiles import deduplicate_per_page
from rostersift.operators.search_pages import extract_results
from rostersift.plans import streams
from rostersift.plans.starting_ledger import get_or_create_ledger
from rostersift.sources.tables import load_tables, stream_table
from rostersift.streaming import exports, ledger, profiles
from rostersift.streaming.candidates import LiveCandidates
from rostersift.streaming.runs import RunProgress
from tests.support import plain_csv
from tests.support.frames import to_multiset, executions, read_rows, table, write_table


@pytest.fixture
def feed(spark, odd_dir, tmp_path):
    def run_with_replay(table_name, start_query):
        rows = read_rows(odd_dir, table_name)
        checkpoint = tmp_path / "checkpoint"
        random.Random(0).shuffle(rows)

        def process_batches(*batch_ids):
            for batch_id in batch_ids:
                write_table(
                    tmp_path / f"in/{table_name}.parquet/{batch_id}.parquet",
                    table_name,
                    rows[batch_id::3],
                )
            source_df = stream_table(
                spark, f"{tmp_path}/in", table_name, files_per_batch=1
            )
            query = start_query(source_df, str(checkpoint))
            query.awaitTermination()
            return [progress.batchId for progress in query.recentProgress]

        assert process_batches(0, 1) == [0, 1]
        # Simulate a crash after batch 1 is written to the sink but before its checkpoint commit.
        for commit_file in ("1", ".1.crc", "1.crc", ".1.crc.crc"):
            (checkpoint / "commits" / commit_file).unlink(missing_ok=True)
        assert process_batches(2) == [1, 2]

    return run_with_replay


def assert_matches_batch(actual_df, batch_df):
    assert to_multiset(actual_df, *batch_df.columns) == to_multiset(batch_df)


def test_profiles(spark, odd_dir, tmp_path, feed):
    profiles_table = open_profiles(spark, f"{tmp_path}/out")
    feed(
        "page_results",
        lambda df, checkpoint: profiles.collect_profiles(
            df, profiles_table, checkpoint
        ),
    )
    assert_matches_batch(profiles_table.read(), streams.stream_profiles(spark, odd_dir))


def test_page_extraction(spark, odd_dir, tmp_path, feed):
    profiles_table = open_profiles(spark, f"{tmp_path}/out")
    feed(
        "captures",
        lambda df, checkpoint: profiles.extract_profiles(
            df, profiles_table, checkpoint
        ),
    )
    allowed_df = deduplicate_per_page(
        extract_results(*load_tables(spark, odd_dir, "captures"))
    )
    all_versions_df = spark.read.parquet(f"{tmp_path}/out/*")
    assert to_multiset(all_versions_df, "crawl_id", "url") == to_multiset(
        allowed_df.select("crawl_id", "url").distinct()
    )
    assert to_multiset(all_versions_df, *allowed_df.columns) <= to_multiset(allowed_df)


def test_export_ingest(spark, odd_dir, tmp_path, feed):
    store = ExportStore(spark, f"{tmp_path}/out")
    feed(
        "export_files",
        lambda df, checkpoint: exports.ingest_uploads(df, store, checkpoint),
    )
    files = read_rows(odd_dir, "export_files")
    for kind in KINDS:
        assert to_multiset(store.records(kind)) == to_multiset(
            plain_csv.typed_records(files, kind.name)
        )
    expected_verdicts = [
        (file["file_id"], plain_csv.validate_file(file)[0]) for file in files
    ]
    assert to_multiset(store.verdicts.read(), "file_id", "verdict") == to_multiset(
        expected_verdicts
    )


def test_ledger(spark, odd_dir, feed):
    ledger_table = get_or_create_ledger(spark, odd_dir)
    feed(
        "attempts",
        lambda df, checkpoint: ledger.record_attempts(df, ledger_table, checkpoint),
    )
    assert_matches_batch(ledger_table.read(), streams.stream_ledger(spark, odd_dir))


def test_enqueue(spark, odd_dir, tmp_path, feed):
    ledger_table = get_or_create_ledger(spark, odd_dir)
    rejected_table = ledger.open_rejected_table(spark, f"{tmp_path}/out")
    feed(
        "url_lists",
        lambda df, checkpoint: ledger.enqueue_lists(
            df, ledger_table, rejected_table, checkpoint
        ),
    )
    enqueued_df = spark.read.parquet(f"{ledger_table.folder}/*-increment")
    assert_matches_batch(
        enqueued_df, streams.stream_enqueue(spark, odd_dir).drop("load_id")
    )
    input_rows = read_rows(odd_dir, "url_lists")
    assert (
        rejected_table.read().count()
        == sum(row["url"] is None for row in input_rows)
        > 0
    )


def test_ledger_totals(spark, odd_dir, tmp_path, feed):
    ledger_table = open_ledger(spark, f"{tmp_path}/a")
    totals_table = ledger.open_totals_table(spark, f"{tmp_path}/b")
    feed(
        "status_log",
        lambda df, checkpoint: ledger.track_totals(
            df, ledger_table, totals_table, checkpoint
        ),
    )
    assert_matches_batch(
        totals_table.read(), streams.stream_ledger_totals(spark, odd_dir)
    )


def test_run_progress(spark, odd_dir, tmp_path, feed):
    progress = RunProgress(spark, f"{tmp_path}/out")
    feed("attempts", progress.follow)
    assert_matches_batch(progress.read(), streams.stream_run_progress(spark, odd_dir))


def test_removal_candidates(spark, odd_dir, tmp_path, feed):
    candidates = LiveCandidates(spark, f"{tmp_path}/out")
    static_dfs = load_tables(spark, odd_dir, "contacts", "accounts")
    feed(
        "messages",
        lambda df, checkpoint: candidates.follow(df, *static_dfs, checkpoint),
    )
    assert_matches_batch(
        candidates.read(), streams.stream_removal_candidates(spark, odd_dir)
    )


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path):
    progress = RunProgress(spark, f"{tmp_path}/out")
    input_dir = tmp_path / "in/attempts.parquet"
    input_dir.mkdir(parents=True)
    attempts_df = stream_table(spark, f"{tmp_path}/in", "attempts")
    query = progress.follow(
        attempts_df, f"{tmp_path}/checkpoint", every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_table(tmp_path / "arriving.parquet", "attempts", [{}, {}])
        (tmp_path / "arriving.parquet").rename(input_dir / "1.parquet")
        # The first call may return after a directory listing that began before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert query.isActive
        assert to_multiset(progress.read(), "failed") == to_multiset([(2,)])
    finally:
        query.stop()


def test_late_reply_permanently_retracts_candidate(spark, tmp_path):
    candidates = LiveCandidates(spark, f"{tmp_path}/out")
    contacts_df = table(
        spark, "contacts", {"first_name": "Ann", "last_name": "Lee", "url": "a"}
    )
    accounts_df = table(spark, "accounts", {"owner_name": "Owner"})
    candidate_counts = []
    for batch_id, sender in enumerate(["Ann Lee", "Owner", "Ann Lee"]):
        rows = [{"conversation_id": "c", "sender": sender}] * 3
        write_table(
            tmp_path / f"in/messages.parquet/{batch_id}.parquet", "messages", rows
        )
        messages_df = stream_table(spark, f"{tmp_path}/in", "messages")
        candidates.follow(
            messages_df, contacts_df, accounts_df, f"{tmp_path}/checkpoint"
        ).awaitTermination()
        candidate_counts.append(candidates.read().count())
    assert candidate_counts == [1, 0, 0]


def test_late_and_duplicate_attempts_are_dropped_before_ledger_lookup(
    spark, tmp_path, monkeypatch
):
    ledger_table = open_ledger(spark, f"{tmp_path}/ledger")
    lookups = []
    original_near = ledger_table.near

    def spy_on_near(updates_df):
        lookups.append(sorted(to_multiset(updates_df, "url", "attempt_seq")))
        return original_near(updates_df)

    monkeypatch.setattr(ledger_table, "near", spy_on_near)
    for batch_id, batch in enumerate(
        [{5: "a", 6: "b", 7: "b"}, {4: "a", 7: "b", 8: "c"}]
    ):
        rows = [{"seq": seq, "url": url} for seq, url in batch.items()]
        write_table(
            tmp_path / f"in/attempts.parquet/{batch_id}.parquet", "attempts", rows
        )
        attempts_df = stream_table(spark, f"{tmp_path}/in", "attempts")
        ledger.record_attempts(
            attempts_df, ledger_table, f"{tmp_path}/checkpoint"
        ).awaitTermination()
    assert lookups == [[("a", 5), ("b", 7)], [("c", 8)]]
    assert to_multiset(ledger_table.read(), "url", "attempt_seq") == to_multiset(
        [("a", 5), ("b", 7), ("c", 8)]
    )


def test_deduplicates_pages_from_many_crawls_without_reading_profiles_table(
    spark, tmp_path
):
    profiles_table = open_profiles(spark, f"{tmp_path}/collected")

    def process_page(page_no, names, stream_name):
        card_template = '<div data-view-name="people-search-result"><a href="/in/{0[0]}">{0}</a></div>'
        page = {
            "page_no": page_no,
            "html": "<main>" + "".join(map(card_template.format, names)),
        }
        rows = [page | {"crawl_id": crawl_id} for crawl_id in range(1000)]
        write_table(
            tmp_path / f"{stream_name}/captures.parquet/{page_no}.parquet",
            "captures",
            rows,
        )
        captures_df = stream_table(spark, f"{tmp_path}/{stream_name}", "captures")
        query = profiles.extract_profiles(
            captures_df, profiles_table, f"{tmp_path}/{stream_name}/state"
        )
        query.awaitTermination()

    process_page(1, ["ann", "ann again"], "first")
    with executions(spark) as recorded_executions:
        process_page(2, ["ann later", "bo", "bo again"], "first")
    assert not any("-increment" in execution.plan for execution in recorded_executions)
    process_page(3, ["bo anew", "cy"], "second")
    counts_df = profiles_table.read().groupBy("name").count()
    assert to_multiset(counts_df) == to_multiset(
        (name, 1000) for name in ("ann", "bo", "cy")
    )


def test_single_row_batch_avoids_full_scan_of_large_ledger(spark, tmp_path):
    ledger_table = open_ledger(spark, f"{tmp_path}/a")
    totals_table = ledger.open_totals_table(spark, f"{tmp_path}/b")
    url_col = F.explode(F.sequence(F.lit(1), F.lit(100_000)).cast("array<string>"))
    import_log(
        ledger_table,
        table(spark, "status_log", {"status": "pending"}).withColumn("url", url_col),
    )

    def write_and_stream_row(table_name, row):
        write_table(
            tmp_path / f"in/{table_name}.parquet/{row['seq']}.parquet",
            table_name,
            [row],
        )
        return stream_table(spark, f"{tmp_path}/in", table_name)

    def log_success(seq):
        updates_df = write_and_stream_row(
            "status_log", {"seq": seq, "url": str(seq), "status": "success"}
        )
        ledger.track_totals(
            updates_df, ledger_table, totals_table, f"{tmp_path}/log"
        ).awaitTermination()

    log_success(2)
    with executions(spark) as recorded_executions:
        log_success(3)
        attempts_df = write_and_stream_row("attempts", {"seq": 1, "url": "4"})
        ledger.record_attempts(
            attempts_df, ledger_table, f"{tmp_path}/attempts"
        ).awaitTermination()
        load_url_lists(ledger_table, table(spark, "url_lists", {"url": "5"}))
    assert 0 < sum(execution.rows_read for execution in recorded_executions) < 5_000
    assert to_multiset(
        totals_table.read(), "success", "pending", "total"
    ) == to_multiset([(2, 99_998, 100_000)])
