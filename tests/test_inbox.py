"""Inbox analysis tests using a synthetic inbox with one conversation per rule."""

import csv
from pathlib import Path

import pytest

from rostersift.jobs.review import review_inboxes
from rostersift.operators import candidates, inbox
from rostersift.sources.versions import get_current_version
from tests.support.frames import to_multiset, table

CONVERSATIONS = {
    "c1": {"Ann A": 3},
    "c2": {"Owner": 1, "Ann A": 5},
    "c3": {"Bo B": 4, "Cy C": 2},
    "c4": {"Cy C": 2},
    "c5": {"Owner": 2, None: 1},
    "c6": {None: 3},
    "c7": {"Di D": 3, "Zed Z": 3, "Ed": 3},
    "c8": {"Ann A": 3},
    None: {"Ann A": 3, "Owner": 1},
}
CONTACTS = [
    ("Ann", "A", "u1"),
    ("Bo", "B", "u2"),
    ("Bo", "B", "u3"),
    ("Cy", "C", "u4"),
    ("Di", "D", None),
    ("Ed", None, "u5"),
]


@pytest.fixture(scope="module")
def messages(spark):
    rows = [
        {"conversation_id": conversation_id, "sender": sender}
        for conversation_id, sender_counts in CONVERSATIONS.items()
        for sender, count in sender_counts.items()
        for _ in range(count)
    ]
    return table(spark, "messages", *rows)


@pytest.fixture(scope="module")
def contacts(spark):
    columns = ["first_name", "last_name", "url"]
    return table(spark, "contacts", *(dict(zip(columns, row)) for row in CONTACTS))


@pytest.fixture(scope="module")
def accounts(spark):
    return inbox.create_accounts(spark, {1: "Owner"})


def test_summary_includes_every_conversation(messages, accounts):
    assert to_multiset(
        inbox.summarize_conversations(messages, accounts).drop("account_id")
    ) == to_multiset(
        [
            ("c1", "Ann A", 3, 0),
            ("c2", "Ann A", 5, 1),
            ("c3", "Bo B", 4, 0),
            ("c3", "Cy C", 2, 0),
            ("c4", "Cy C", 2, 0),
            ("c5", None, 0, 2),
            ("c6", None, 0, 0),
            ("c7", "Di D", 3, 0),
            ("c7", "Zed Z", 3, 0),
            ("c7", "Ed", 3, 0),
            ("c8", "Ann A", 3, 0),
            (None, None, 0, 0),
        ]
    )


def test_candidates_include_all_name_matches_and_count_per_conversation(
    messages, contacts, accounts
):
    candidates_df = candidates.find_removal_candidates(messages, contacts, accounts)
    assert to_multiset(candidates_df, "from_count", "url") == to_multiset(
        [(3, "u1"), (3, "u1"), (4, "u2"), (4, "u3")]
    )


def test_never_answered_senders_are_aggregated_across_conversations(messages, accounts):
    senders_df = inbox.find_never_answered_senders(messages, accounts, min_messages=4)
    assert to_multiset(senders_df.drop("account_id")) == to_multiset(
        [("Bo B", 4, 1, 4), ("Cy C", 4, 2, 2)]
    )


def test_candidates_csv_is_sorted_and_overwritten_on_rerun(
    spark, messages, contacts, accounts, tmp_path
):
    assert (
        review_inboxes(
            messages, contacts, accounts, str(tmp_path), min_messages=1
        ).count()
        == 6
    )
    assert review_inboxes(messages, contacts, accounts, str(tmp_path)).count() == 4
    (part_file,) = Path(get_current_version(spark, f"{tmp_path}/candidates")).glob(
        "*.csv"
    )
    assert list(csv.reader(part_file.read_text().splitlines())) == [
        ["from name", "from count", "URL", "account_id"],
        ["Bo B", "4", "u2", "1"],
        ["Bo B", "4", "u3", "1"],
        ["Ann A", "3", "u1", "1"],
        ["Ann A", "3", "u1", "1"],
    ]
