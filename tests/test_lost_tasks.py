"""Fault tolerance tests: jobs persist the same output when tasks fail partway and are retried."""

from rostersift.jobs.cleanup import run_cycle
from rostersift.jobs.extraction import extract_searches
from rostersift.jobs.ledger import import_log, open_ledger
from rostersift.jobs.review import review_uploads
from rostersift.sources.csv_lists import PROFILE_LIST
from rostersift.sources.tables import load_tables
from tests.support.frames import to_multiset, flaky


def assert_tolerates_task_failures(job, tables, output_dir):
    expected = to_multiset(job(*tables, f"{output_dir}/steady"))
    assert expected
    assert to_multiset(job(*map(flaky, tables), f"{output_dir}/flaky")) == expected


def test_inbox_review_tolerates_task_failures(spark, odd_dir, tmp_path):
    tables = load_tables(spark, odd_dir, "export_files", "accounts")
    assert_tolerates_task_failures(review_uploads, tables, tmp_path)


def test_extraction_tolerates_task_failures(spark, odd_dir, tmp_path):
    def run_extraction(captures_df, crawls_df, output_dir):
        extract_searches(captures_df, crawls_df, output_dir)
        return PROFILE_LIST.read(spark, output_dir)

    assert_tolerates_task_failures(
        run_extraction, load_tables(spark, odd_dir, "captures", "crawls"), tmp_path
    )


def test_ledger_cycle_tolerates_task_failures(spark, odd_dir, tmp_path):
    def run_ledger_cycle(status_log_df, url_lists_df, attempts_df, output_dir):
        ledger = open_ledger(spark, output_dir)
        import_log(ledger, status_log_df)
        run_cycle(ledger, url_lists_df, attempts_df)
        return ledger.read()

    tables = load_tables(spark, odd_dir, "status_log", "url_lists", "attempts")
    assert_tolerates_task_failures(run_ledger_cycle, tables, tmp_path)
