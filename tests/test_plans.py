"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from rostersift.operators.candidates import find_removal_candidates
from rostersift.plans import inbox, ledger, pages
from rostersift.plans.catalog import get_named_queries
from rostersift.sources.tables import load_tables
from tests.support.frames import (
    UNSCALABLE_PLAN_PATTERN,
    executions,
    get_executed_plan,
    settings,
)

QUERIES = get_named_queries()


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables_with_scalable_plan(
    spark, empty_dir, no_broadcast, name
):
    with executions(spark) as sql_executions:
        rows = QUERIES[name](spark, empty_dir).collect()
    assert sql_executions
    assert not any(
        re.search(UNSCALABLE_PLAN_PATTERN, execution.plan)
        for execution in sql_executions
    )
    assert len(rows) == (10 if name == "candidate_threshold_sweep" else 0)


@pytest.mark.parametrize(
    "name",
    [
        "inbox_review_job",
        "url_load_job",
        "contact_export_refresh",
        "message_export_ingest",
    ],
)
def test_upload_content_is_scanned_once(spark, odd_dir, name):
    with executions(spark) as sql_executions:
        QUERIES[name](spark, odd_dir).collect()
    assert (
        sum(
            "regexp_extract_all(content" in execution.plan
            for execution in sql_executions
        )
        == 1
    )


def test_messages_are_scanned_once_with_column_pruning(spark, sample_dir, no_broadcast):
    tables = load_tables(spark, sample_dir, "messages", "contacts", "accounts")
    for result_df in (
        find_removal_candidates(*tables),
        inbox.conversation_summary(spark, sample_dir),
    ):
        read_schemas = re.findall(
            r"messages\.parquet.*ReadSchema: (.*)", get_executed_plan(result_df)
        )
        assert read_schemas == [
            "struct<account_id:bigint,conversation_id:string,sender:string>"
        ]


@pytest.mark.parametrize(
    "query",
    [
        pages.search_page_cards,
        pages.card_links,
        pages.signed_in_flags,
        pages.profile_check_job,
    ],
)
def test_pages_are_parsed_once(spark, odd_dir, query):
    assert get_executed_plan(query(spark, odd_dir)).count("ArrowEvalPython") == 1


def test_error_report_pushes_down_filter_and_prunes_html(spark, odd_dir):
    plan = get_executed_plan(pages.http_error_report(spark, odd_dir))
    assert plan.count("GreaterThanOrEqual(http_status,400)") == 3
    assert "html" not in plan


def test_url_lookup_pushes_down_filter(spark, odd_dir):
    result_df = ledger.outstanding_urls(spark, odd_dir).filter("url = '/in/p1'")
    assert "EqualTo(url,/in/p1)" in get_executed_plan(result_df)
