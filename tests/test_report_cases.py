"""Tests for ties, nulls and thresholds in reports, on synthetic rows with hand-computed results."""

from datetime import date, datetime

import pytest

from rostersift.plans import attempts, crawls, inbox, ledger
from rostersift.schemas import TABLE_SCHEMAS
from tests.support.frames import NOON, ORIGIN, to_multiset, write_table

DAY_1, DAY_2, DAY_3 = (datetime(2025, 1, day) for day in (1, 2, 3))
ANN, BO, OWNER = "Ann Lee", "Bo Ray", "Owner"
A, B, C = (f"{ORIGIN}/in/{name}" for name in "abc")
REMOVED = {"more_visible": True, "remove_found": True, "connect_after": True}
FAILED_ATTEMPT = {"step_error": ""}


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given rows. Accounts 1 to 3 exist, and all other tables are empty."""

    def run_query(query, **tables):
        tables["accounts"] = [
            {"account_id": account_id, "owner_name": OWNER} for account_id in (1, 2, 3)
        ]
        for name in TABLE_SCHEMAS:
            write_table(tmp_path / f"{name}.parquet", name, tables.get(name, []))
        return to_multiset(query(spark, str(tmp_path)))

    return run_query


def make_message_rows(conversation_id, sender, count=1, **columns):
    return [{"conversation_id": conversation_id, "sender": sender} | columns] * count


def contact(name, url, **columns):
    first_name, last_name = name.split()
    return {"first_name": first_name, "last_name": last_name, "url": url} | columns


def make_status_log_rows(url, *statuses, **columns):
    return [{"url": url, "status": status} | columns for status in statuses]


def test_message_at_reply_timestamp_counts_as_answered(run):
    messages = (
        make_message_rows("c", OWNER, sent_at=DAY_1)
        + make_message_rows("c", ANN, 3, sent_at=DAY_2)
        + make_message_rows("c", BO, sent_at=DAY_1)
        + make_message_rows("c", BO, 2, sent_at=DAY_3)
        + make_message_rows("c", BO, sent_at=None)
        + make_message_rows("d", BO, 3, sent_at=DAY_3)
    )
    assert run(inbox.unanswered_streaks, messages=messages) == to_multiset(
        [(1, "c", ANN, 3, DAY_1, DAY_2, DAY_2), (1, "d", BO, 3, None, DAY_3, DAY_3)]
    )


def test_cross_account_sender_must_be_flagged_by_two_known_accounts(run):
    messages = (
        make_message_rows("c", ANN, 3, sender_url="/in/a?x=1")
        + make_message_rows("c", ANN, 3, sender_url=A, account_id=2)
        + make_message_rows("c", ANN, 2, sender_url=A, account_id=3)
        + make_message_rows("d", BO, 3, sender_url=B)
        + make_message_rows("d", BO, 3, sender_url=B, account_id=9)
    )
    assert run(inbox.cross_account_senders, messages=messages) == to_multiset(
        [(A, 2, 3, 8, 2 / 3)]
    )


def test_sender_match_status_depends_on_distinct_url_count(run):
    messages = [
        row
        for name in (ANN, BO, "Cy Fox", "Di Oak")
        for row in make_message_rows("c", name)
    ]
    contacts = [
        *[contact(ANN, A)] * 2,
        contact(BO, B),
        contact(BO, C),
        contact("Cy Fox", None),
    ]
    assert run(
        inbox.unreplied_sender_matches, messages=messages, contacts=contacts
    ) == to_multiset(
        [
            (1, "c", ANN, 1, 2, 1, "unique", A),
            (1, "c", BO, 1, 2, 2, "ambiguous", None),
            (1, "c", "Cy Fox", 1, 1, 0, "no_url", None),
            (1, "c", "Di Oak", 1, 0, 0, "not_a_contact", None),
        ]
    )


def test_funnel_counts_duplicates_and_includes_inactive_accounts(run):
    messages = (
        make_message_rows("c", ANN, 3)
        + make_message_rows("d", BO, 2)
        + make_message_rows("e", BO)
        + make_message_rows("e", OWNER)
    )
    messages += make_message_rows(None, ANN) + make_message_rows("c", None)
    contacts = [contact(ANN, A), contact(ANN, A), contact(BO, B), contact(BO, None)]
    assert run(inbox.inbox_funnel, messages=messages, contacts=contacts) == to_multiset(
        [(1, 9, 4, 3, 2, 3, 2, 1), (2, *[0] * 7), (3, *[0] * 7)]
    )


def test_threshold_sweep_does_not_sum_across_conversations(run):
    messages = (
        make_message_rows("c", ANN, 2)
        + make_message_rows("d", ANN, 2)
        + make_message_rows("c", BO, 3, account_id=2)
    )
    contacts = [contact(ANN, A), contact(ANN, C), contact(BO, B, account_id=2)]
    assert run(
        inbox.candidate_threshold_sweep, messages=messages, contacts=contacts
    ) == to_multiset(
        [
            (1, 3, 2),
            (2, 3, 2),
            (3, 1, 1),
            *((threshold, 0, 0) for threshold in range(4, 11)),
        ]
    )


def test_review_sheet_breaks_latest_message_ties_by_content(run):
    contents = [(None, "z"), (DAY_1, "y"), (DAY_2, "a"), (DAY_2, "b"), (DAY_2, None)]
    messages = [
        row
        for sent_at, text in contents
        for row in make_message_rows("c", ANN, sent_at=sent_at, content=text)
    ]
    messages += make_message_rows("short", ANN, 2, sent_at=DAY_3)
    contacts = [contact(ANN, A), contact(ANN, B), contact(ANN, B)]
    assert run(
        inbox.candidate_review_sheet, messages=messages, contacts=contacts
    ) == to_multiset((1, ANN, url, 1, 5, DAY_1, DAY_2, "b", True) for url in (A, B))


def test_profile_url_message_count_ignores_sender_name(run):
    messages = make_message_rows("c", ANN, sender_url=A) + make_message_rows(
        "c", None, 2, sender_url="/in/a?x"
    )
    messages += make_message_rows("d", BO, 2, sender_url=B) + make_message_rows(
        "e", BO, 3, sender_url=C
    )
    contacts = [contact(BO, "/in/a"), contact(BO, A), contact(BO, B)]
    actual = run(inbox.candidates_by_profile_url, messages=messages, contacts=contacts)
    assert actual == to_multiset([(1, "c", A, 3)])


def test_null_company_forms_its_own_group(run):
    contacts = [*[contact(ANN, A)] * 2, contact(BO, B), contact(BO, B, company="Acme")]
    contacts += [contact(ANN, None, company="Acme"), contact(ANN, A, account_id=9)]
    actual = run(
        inbox.candidates_by_company,
        messages=make_message_rows("c", ANN, 3),
        contacts=contacts,
    )
    assert actual == to_multiset([(None, 2, 1, 0.5), ("Acme", 1, 0, 0.0)])


def test_name_ambiguity_is_scoped_to_account(run):
    contacts = [contact(ANN, url) for url in (B, A, A, None)]
    contacts += [
        contact(BO, B),
        contact(BO, B),
        contact(BO, C, account_id=2),
        contact("bo ray", A),
    ]
    assert run(inbox.ambiguous_contact_names, contacts=contacts) == to_multiset(
        [(1, ANN, 2, [A, B])]
    )


def test_top_five_breaks_ties_by_code_point(run):
    messages = [row for name in "édcbaZ" for row in make_message_rows(name, name)]
    messages += (
        make_message_rows(None, "é")
        + make_message_rows("é", None)
        + make_message_rows(None, None, 9)
    )
    expected = [
        (1, "é", 2, 1),
        *((1, name, 1, rank) for rank, name in enumerate("Zabc", 2)),
    ]
    assert run(inbox.top_senders, messages=messages) == to_multiset(expected)
    assert run(inbox.top_conversations, messages=messages) == to_multiset(expected)


def test_crawl_changes_skip_dry_runs_and_empty_crawls(run):
    profiles_by_crawl = {
        1: {A: "Ann", B: "Bo", C: "Cy"},
        2: {A: "Dry"},
        3: {},
        4: {B: "Bob", C: "Cy"},
    }
    profiles_by_crawl[4]["/in/d"] = "Di"
    pages = [
        {
            "crawl_id": crawl_id,
            "profiles": [{"url": url, "name": name} for url, name in profiles.items()],
        }
        for crawl_id, profiles in profiles_by_crawl.items()
    ]
    crawl_rows = [
        {"crawl_id": crawl_id, "search_url": "s", "dry_run": crawl_id == 2}
        for crawl_id in profiles_by_crawl
    ]
    assert run(
        crawls.crawl_changes, page_results=pages, crawls=crawl_rows
    ) == to_multiset(
        [
            (4, A, 1, "disappeared", "Ann", None, "Unknown", None),
            (4, B, 1, "changed", "Bo", "Bob", "Unknown", "Unknown"),
            (4, f"{ORIGIN}/in/d", 1, "appeared", None, "Di", None, "Unknown"),
        ]
    )


def test_duplicate_profile_is_counted_under_first_location(run):
    url_locations = [(A, None), (B, ""), (C, "Oslo"), ("/in/c?x", "Rome")]
    url_locations += [("/in/d", "oslo"), ("invalid", "Rome")]
    pages = [
        {
            "profiles": [
                {"url": url, "location": location} for url, location in url_locations
            ]
        }
    ]
    assert run(
        crawls.profiles_by_location, page_results=pages, crawls=[{}]
    ) == to_multiset(
        [(1, "Unknown", 2, 0.5), (1, "Oslo", 1, 0.25), (1, "oslo", 1, 0.25)]
    )


def test_transitions_label_unrecognized_statuses_and_deduplicate_writes(run):
    log_rows = make_status_log_rows(
        "a", "pending", None, "done", "success"
    ) + make_status_log_rows(None, "failed")
    log_rows += make_status_log_rows("a", "pending", seq=1) + make_status_log_rows(
        "a", "pending", account_id=2
    )
    assert run(ledger.status_transitions, status_log=log_rows) == to_multiset(
        [
            ("absent", "pending", 2, 2),
            ("pending", "unrecognized", 1, 1),
            ("unrecognized", "unrecognized", 1, 1),
            ("unrecognized", "success", 1, 1),
        ]
    )


def test_null_status_resets_consecutive_failures(run):
    log_rows = make_status_log_rows(
        "a", "failed", None, logged_at=DAY_1
    ) + make_status_log_rows("a", "failed", logged_at=DAY_3)
    log_rows += make_status_log_rows("a", "failed", "failed", logged_at=DAY_2)
    log_rows += make_status_log_rows("b", "failed", "failed", None, "failed", "failed")
    assert run(ledger.stuck_urls, status_log=log_rows) == to_multiset(
        [(1, "a", 3, 4, DAY_3, "")]
    )


def test_backlog_ignores_stale_out_of_order_writes(run):
    log_rows = make_status_log_rows(
        "a", "pending", logged_at=DAY_3
    ) + make_status_log_rows("b", None, logged_at=DAY_1)
    log_rows += make_status_log_rows(
        "a", "success", logged_at=DAY_2
    ) + make_status_log_rows("b", "done", logged_at=DAY_3)
    assert run(ledger.ledger_daily_backlog, status_log=log_rows) == to_multiset(
        [
            (1, date(2025, 1, 1), 1, 1, 1, 0),
            (1, date(2025, 1, 2), 1, 2, 1, 1),
            (1, date(2025, 1, 3), 2, 2, 0, 1),
        ]
    )


def test_url_with_trailing_slash_is_not_a_variant(run):
    statuses = {
        A: None,
        "/in/a": "success",
        "/in/a?x": "done",
        "/in/a/": "pending",
        "in/a": None,
    }
    log_rows = [
        row
        for url, status in statuses.items()
        for row in make_status_log_rows(url, status)
    ]
    assert run(ledger.ledger_url_variants, status_log=log_rows) == to_multiset(
        [(1, A, ["/in/a", "/in/a?x", A], 1, 1)]
    )


def test_audit_skips_accounts_without_contacts(run):
    log_rows = (
        make_status_log_rows("/in/a", "success")
        + make_status_log_rows(B, "pending")
        + make_status_log_rows("bad", None)
    )
    log_rows += make_status_log_rows(C, "success") + make_status_log_rows(
        C, "pending", account_id=2
    )
    contacts = [
        contact(ANN, f"{A}?x"),
        contact(ANN, A),
        contact(BO, B),
        contact(BO, "bad"),
    ]
    assert run(
        ledger.ledger_contact_audit, status_log=log_rows, contacts=contacts
    ) == to_multiset(
        [(1, "/in/a", "success", "still_listed"), (1, "bad", None, "not_a_contact")]
    )


def test_review_includes_only_outstanding_contacts_in_shared_conversations(run):
    messages = (
        make_message_rows("c", ANN, 2)
        + make_message_rows("c", BO)
        + make_message_rows("c", OWNER, sent_at=DAY_1)
    )
    messages += (
        make_message_rows("d", ANN)
        + make_message_rows("d", OWNER)
        + make_message_rows("e", ANN)
        + make_message_rows("f", OWNER, sent_at=DAY_3)
    )
    actual = run(
        ledger.queued_contact_review,
        status_log=make_status_log_rows(A, None)
        + make_status_log_rows(B, "pending", "success"),
        contacts=[contact(ANN, A), contact(ANN, A), contact(BO, B)],
        messages=messages,
    )
    assert actual == to_multiset([(1, A, None, 2, DAY_1)])


def test_failure_reasons_report_first_matching_reason_and_daily_share(run):
    attempt_rows = [
        REMOVED,
        FAILED_ATTEMPT,
        FAILED_ATTEMPT | {"seq": 2},
        {},
        {"http_status": 400, "timed_out": True},
        FAILED_ATTEMPT,
    ]
    assert run(
        attempts.failure_reasons, attempts=[row | {"url": "a"} for row in attempt_rows]
    ) == to_multiset(
        (NOON.date(), reason, 1, 1, 0.25)
        for reason in ("step_error", "status_unknown", "http_error")
    )


def test_consecutive_dry_runs_match_same_next_live_attempt(run):
    cases = [
        (True, REMOVED),
        (True, REMOVED),
        (False, FAILED_ATTEMPT),
        (False, REMOVED),
        (True, FAILED_ATTEMPT),
    ]
    attempt_rows = [
        columns | {"url": "a", "dry_run": dry_run} for dry_run, columns in cases
    ]
    assert run(attempts.dry_run_vs_live, attempts=attempt_rows) == to_multiset(
        [("success", "failed", 2), ("failed", "none", 1)]
    )


def test_classifies_every_attempt_outcome(run):
    cases = [
        ("a", REMOVED | {"dry_run": True}, "nothing_to_write"),
        ("a", REMOVED, "applied"),
        ("a", FAILED_ATTEMPT, "finished_by_earlier_attempt"),
        ("b", FAILED_ATTEMPT, "not_outstanding"),
        ("c", {"timed_out": True}, "not_in_ledger"),
        ("a", FAILED_ATTEMPT, "after_run_end"),
    ]
    actual = run(
        attempts.attempt_fates,
        attempts=[columns | {"url": url} for url, columns, _ in cases],
        status_log=make_status_log_rows("a", None)
        + make_status_log_rows("b", "connected"),
    )
    assert actual == to_multiset(
        (seq, 1, 1, url, outcome) for seq, (url, _, outcome) in enumerate(cases, 1)
    )
