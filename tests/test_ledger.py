from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rostersift.jobs import cleanup
from rostersift.jobs.ledger import (
    import_log,
    load_url_lists,
    open_ledger,
    queue_candidates,
    queue_crawled,
    set_statuses,
)
from rostersift.operators.ledger import LEDGER_COLUMNS, rank_remaining_work
from rostersift.plans.ledger import run_ledger_report, work_queue_job
from rostersift.plans.starting_ledger import get_or_create_ledger
from rostersift.sources.tables import load_tables
from tests.support.frames import NOON, ORIGIN, to_multiset, executions, table

REMOVED = {"more_visible": True, "remove_found": True, "connect_after": True}
FAILED_ATTEMPT = {"step_error": "tab closed"}


@pytest.fixture
def ledger(spark, tmp_path):
    return open_ledger(spark, str(tmp_path / "ledger"))


def create_status_log_df(spark, **statuses):
    return table(
        spark, "status_log", *({"url": url, "status": s} for url, s in statuses.items())
    )


def create_url_list_df(spark, *urls):
    return table(spark, "url_lists", *({"url": url} for url in urls))


def collect_statuses(ledger):
    return sorted(map(tuple, ledger.read().select("url", "status").collect()))


def test_new_ledger_is_empty_with_expected_schema(ledger):
    assert ledger.read().dtypes == list(LEDGER_COLUMNS.items())
    assert ledger.read().isEmpty()


def test_import_log_upserts_whole_row_by_sequence_not_timestamp(spark, ledger):
    old_timestamp = datetime(2020, 1, 1)
    first = {"seq": 1, "url": "a", "status": "pending", "message": "queued"}
    second = {"seq": 2, "url": "a", "status": "success", "ts": old_timestamp}
    changes = [
        import_log(ledger, table(spark, "status_log", entry)).first().change
        for entry in (first, second, second, first)
    ]
    assert changes == ["inserted", "replaced", "kept", "kept"]
    assert to_multiset(ledger.read(), "status", "message", "ts") == to_multiset(
        [("success", "", old_timestamp)]
    )


def test_manual_status_update_sets_empty_message_and_current_timestamp(spark, ledger):
    status_log_df = table(
        spark, "status_log", {"url": "a", "status": "failed", "message": "old"}
    )
    import_log(ledger, status_log_df)
    updates_df = create_status_log_df(spark, a="connected", b="pending").select(
        "account_id", "url", "status"
    )
    set_statuses(ledger, updates_df)
    import_log(ledger, status_log_df)
    assert collect_statuses(ledger) == [("a", "connected"), ("b", "pending")]
    assert all(row.message == "" and row.ts > NOON for row in ledger.read().collect())


def test_url_load_resets_legacy_statuses_deduplicates_and_is_idempotent(spark, ledger):
    import_log(ledger, create_status_log_df(spark, a="success", b="legacy_done"))
    urls_df = create_url_list_df(spark, "a", "b", "c", "c", None)
    first_load, second_load = (load_url_lists(ledger, urls_df) for _ in range(2))
    assert first_load.totals == {
        "new_count": 2,
        "existing_count": 2,
        "rejected_count": 1,
        "total_count": 4,
    }
    assert to_multiset(first_load.queued, "url", "was_reset") == to_multiset(
        [("b", True), ("c", False)]
    )
    assert second_load.totals["new_count"] == 0
    assert second_load.queued.isEmpty()
    assert collect_statuses(ledger) == [
        ("a", "success"),
        ("b", "pending"),
        ("c", "pending"),
    ]


def test_candidates_and_crawled_profiles_are_queued_only_once(spark, ledger):
    inbox_tables = (
        table(spark, "messages", *[{"conversation_id": "c", "sender": "Ann Lee"}] * 3),
        table(spark, "contacts", {"first_name": "Ann", "last_name": "Lee", "url": "a"}),
        table(spark, "accounts", {"owner_name": "Owner"}),
    )
    crawl_tables = table(
        spark, "page_results", {"profiles": [{"url": "/in/b"}]}
    ), table(spark, "crawls", {})
    assert [
        queue_candidates(ledger, *inbox_tables).totals["new_count"] for _ in range(2)
    ] == [1, 0]
    assert [
        queue_crawled(ledger, *crawl_tables).totals["new_count"] for _ in range(2)
    ] == [1, 0]


def test_plan_batches_enforces_limits_and_reports_invalid_requests(spark, ledger):
    requests = {
        1: (True, 7),
        2: (False, 7),
        3: (False, None),
        4: (True, 2),
        5: (False, 0),
    }
    log_entries = [
        {"account_id": n, "url": url, "status": "pending"}
        for n in requests
        for url in "hgfedcba"
    ]
    import_log(ledger, table(spark, "status_log", *log_entries))
    runs = [
        {"run_id": n, "account_id": n, "dry_run": dry_run, "num_profiles": limit}
        for n, (dry_run, limit) in requests.items()
    ]
    plan = cleanup.plan_batches(ledger.read(), table(spark, "cleanup_runs", *runs))
    expected = {1: "hgfed", 2: "hgfedcb", 3: "hgfedcba", 4: "hg"}
    assert to_multiset(plan.batches, "run_id", "ordinal", "url") == to_multiset(
        (run_id, *ranked_url)
        for run_id, urls in expected.items()
        for ranked_url in enumerate(urls, 1)
    )
    assert to_multiset(plan.invalid_requests, "run_id") == to_multiset([(5,)])


def test_cleanup_resumes_without_reprocessing_or_duplicates(spark, ledger, tmp_path):
    import_log(
        ledger,
        create_status_log_df(spark, a="pending", b="success", c=None, d="pending"),
    )
    visits = [
        ("a", FAILED_ATTEMPT),
        ("c", FAILED_ATTEMPT),
        ("a", REMOVED),
        ("a", FAILED_ATTEMPT),
        ("b", FAILED_ATTEMPT),
        ("c", FAILED_ATTEMPT),
    ]
    attempts = [
        outcome | {"url": url} for url, outcome in [*visits, ("outside", REMOVED)]
    ]
    cleanup.apply_attempts(ledger, table(spark, "attempts", *attempts[:2]))
    cleanup.apply_attempts(ledger, table(spark, "attempts", *attempts))
    report = cleanup.run_cleanup(
        ledger, table(spark, "attempts", *attempts), str(tmp_path)
    )
    assert to_multiset(ledger.read(), "url", "status", "writes") == to_multiset(
        [
            ("a", "success", 2),
            ("b", "success", 0),
            ("c", "failed", 2),
            ("d", "pending", 0),
        ]
    )
    assert to_multiset(report.runs, "success", "failed", "skipped") == to_multiset(
        [(2, 5, 0)]
    )
    assert to_multiset(
        report.accounts, "success", "failed", "outstanding"
    ) == to_multiset([(2, 1, 2)])


def test_run_cycle_returns_same_totals_on_rerun(spark, ledger):
    import_log(ledger, create_status_log_df(spark, a="done", b="pending"))
    urls_df = create_url_list_df(spark, "a", "b", "c")
    attempts_df = table(
        spark, "attempts", REMOVED | {"url": "a"}, FAILED_ATTEMPT | {"url": "c"}
    )
    load_url_lists(ledger, urls_df)
    for _ in range(2):
        totals_df = cleanup.run_cycle(ledger, urls_df, attempts_df)
        assert to_multiset(
            totals_df, "enqueued", "success", "failed", "pending"
        ) == to_multiset([(2, 1, 1, 1)])


def test_work_queue_is_ordered_by_last_write_regardless_of_source(spark, ledger):
    import_log(
        ledger,
        create_status_log_df(spark, tried="pending", z="failed", y=None, reset="done"),
    )
    load_url_lists(ledger, create_url_list_df(spark, "x", "reset", "w", "x"))
    messages = [
        {"conversation_id": "c", "sender": name} for name in ["A A"] * 3 + ["B B"] * 4
    ]
    contacts = [{"first_name": name, "last_name": name, "url": name} for name in "AB"]
    accounts_df = table(spark, "accounts", {"owner_name": "Owner"})
    queue_candidates(
        ledger,
        table(spark, "messages", *messages),
        table(spark, "contacts", *contacts),
        accounts_df,
    )
    pages_df = table(
        spark, "page_results", {"profiles": [{"url": "/in/2"}, {"url": "/in/1"}]}
    )
    queue_crawled(ledger, pages_df, table(spark, "crawls", {}))
    cleanup.apply_attempts(
        ledger, table(spark, "attempts", FAILED_ATTEMPT | {"url": "tried"})
    )
    set_statuses(
        ledger,
        create_status_log_df(spark, last="pending").select(
            "account_id", "url", "status"
        ),
    )
    ledger.compact()

    crawled_urls = [f"{ORIGIN}/in/2", f"{ORIGIN}/in/1"]
    expected = list(
        enumerate([*"zyx", "reset", *"wBA", *crawled_urls, "tried", "last"], 1)
    )
    assert to_multiset(
        rank_remaining_work(ledger.read()), "ordinal", "url"
    ) == to_multiset(expected)
    plan = cleanup.plan_batches(
        ledger.read(), table(spark, "cleanup_runs", {"num_profiles": 8})
    )
    assert to_multiset(plan.batches, "ordinal", "url") == to_multiset(expected[:8])


def test_small_batch_applies_partial_limit_before_shuffle(spark, ledger):
    import_log(ledger, create_status_log_df(spark, a="pending"))
    with executions(spark) as captured_executions:
        cleanup.plan_batches(
            ledger.read(), table(spark, "cleanup_runs", {"dry_run": True})
        )
    assert any(
        "row_number(), 1000, Partial" in execution.plan
        for execution in captured_executions
    )


def test_timed_out_run_drops_attempts_from_later_calls(spark, ledger, tmp_path):
    import_log(ledger, create_status_log_df(spark, a="pending", b="pending"))
    cleanup.apply_attempts(
        ledger, table(spark, "attempts", {"url": "a", "timed_out": True})
    )
    late_attempts_df = table(spark, "attempts", REMOVED | {"url": "b", "seq": 2})
    report = cleanup.run_cleanup(ledger, late_attempts_df, str(tmp_path))
    assert collect_statuses(ledger) == [("a", "failed"), ("b", "pending")]
    assert to_multiset(report.runs, "success", "dropped", "ended") == to_multiset(
        [(0, 1, "timeout")]
    )


def test_overlapping_runs_report_state_as_of_each_run_end(spark, ledger):
    import_log(
        ledger,
        create_status_log_df(spark, a="pending", b="failed", c=None, d="success"),
    )
    steps = [
        (1, "a", FAILED_ATTEMPT),
        (2, "b", REMOVED),
        (1, "d", FAILED_ATTEMPT),
        (2, "a", REMOVED),
    ]
    attempts = [
        outcome | {"run_id": run_id, "url": url} for run_id, url, outcome in steps
    ]
    attempts += [attempts[0] | {"seq": 1}, {"run_id": 3, "account_id": 9, "url": "a"}]
    assert to_multiset(
        cleanup.report_runs(ledger, table(spark, "attempts", *attempts))
    ) == to_multiset(
        [(1, 1, 3, 1, 2, 2, 1, 0), (2, 1, 3, 2, 1, 3, 0, 0), (3, 9, 0, 0, 0, 0, 0, 0)]
    )


def test_incremental_attempts_match_single_batch_after_failure(
    spark, odd_dir, monkeypatch
):
    (attempts_df,) = load_tables(spark, odd_dir, "attempts")
    is_first_batch = F.col("seq") <= attempts_df.agg(F.median("seq")).first()[0]
    batch_ledger = get_or_create_ledger(spark, odd_dir)
    incremental_ledger = get_or_create_ledger(spark, odd_dir)
    cleanup.apply_attempts(batch_ledger, attempts_df)

    cleanup.report_runs(incremental_ledger, attempts_df.filter(is_first_batch))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(incremental_ledger, "add", lambda df: 1 / 0)
        cleanup.report_runs(incremental_ledger, attempts_df.filter(~is_first_batch))
    report_df = cleanup.report_runs(
        incremental_ledger, attempts_df.filter(~is_first_batch)
    )
    assert to_multiset(report_df) == to_multiset(run_ledger_report(spark, odd_dir))
    assert to_multiset(incremental_ledger.read().drop("commit_no")) == to_multiset(
        batch_ledger.read().drop("commit_no")
    )


def test_work_queue_job_is_idempotent(spark, odd_dir, ledger):
    first_result = to_multiset(work_queue_job(spark, odd_dir, ledger.folder))
    version = ledger.version()
    assert to_multiset(work_queue_job(spark, odd_dir, ledger.folder)) == first_result
    assert ledger.version() == version
