"""Tests for holdout accuracy on the sample tables and model behavior on synthetic rows."""

import itertools
import string
from datetime import datetime

import numpy as np
import pytest

from rostersift.jobs.prediction import predict_retries, predict_unreplied
from rostersift.models.openings import build_opening_examples
from rostersift.models.themes import NO_THEME, cluster_unreplied_conversations
from rostersift.sources.tables import load_tables
from tests.support.frames import to_multiset, read_rows, table

PAST = datetime(2024, 5, 1)
RECENT = datetime(2025, 5, 1)
LATER = datetime(2025, 5, 2)
# Synthetic message content.
PITCH = "Our platform discount ends soon"
CHAT = "Lunch picnic tomorrow friend"


def message(conversation_id, sender, sent_at, content=None):
    return {
        "conversation_id": conversation_id,
        "sender": sender,
        "sent_at": sent_at,
        "content": content,
    }


def assert_accurate(prediction, label_col):
    rows = prediction.scores.collect()
    pos, neg = (
        np.array([r.score for r in rows if r[label_col] is label])
        for label in (True, False)
    )
    roc_auc = (np.sign(pos[:, None] - neg).mean() + 1) / 2
    assert all(0 <= row.score <= 1 for row in rows)
    assert len(pos) + len(neg) == prediction.quality.labelled_rows >= 300
    assert roc_auc >= 0.68
    assert prediction.quality.roc_auc == pytest.approx(roc_auc, abs=0.005)
    assert prediction.quality.mean_score == pytest.approx(
        len(pos) / (len(pos) + len(neg)), abs=0.1
    )


@pytest.fixture
def accounts(spark):
    return table(spark, "accounts", {"owner_name": "Owner"})


def test_predict_unreplied_is_accurate_and_deterministic(spark, sample_dir, tmp_path):
    tables = load_tables(spark, sample_dir, "messages", "accounts")
    first, second = (
        predict_unreplied(*tables, str(tmp_path), "2025-01-01") for _ in range(2)
    )
    assert_accurate(first, "unreplied")
    assert to_multiset(first.scores) == to_multiset(second.scores)


def test_score_depends_only_on_opening_message(spark, accounts, tmp_path):
    rows = [message(f"pitch {n}", "Ann", PAST, PITCH) for n in range(30)]
    rows += [message(f"chat {n}", "Bo", PAST, CHAT) for n in range(30)]
    rows += [message(f"chat {n}", "Owner", LATER) for n in range(30)]
    rows += [
        message(name, "Cy", RECENT, PITCH)
        for name in ("ignored", "answered", "tied", None)
    ]
    rows += [
        message("answered", "Owner", LATER, CHAT),
        message("answered", "Cy", LATER, CHAT),
    ]
    rows += [message("tied", "Owner", RECENT), message("ignored", "Owner", None)]
    rows += [message("friendly", "Cy", RECENT, CHAT), message("blank", "Cy", RECENT)]
    prediction = predict_unreplied(
        table(spark, "messages", *rows), accounts, str(tmp_path), "2025-01-01"
    )
    assert to_multiset(
        prediction.scores, "conversation_id", "unreplied"
    ) == to_multiset(
        [("ignored", True), ("answered", False), ("friendly", True), ("blank", True)]
    )
    scores = dict(prediction.scores.select("conversation_id", "score").collect())
    assert (
        scores["ignored"] == scores["answered"] > scores["blank"] > scores["friendly"]
    )


def test_predict_retries_is_accurate(spark, sample_dir, tmp_path):
    (status_log,) = load_tables(spark, sample_dir, "status_log")
    assert_accurate(
        predict_retries(status_log, str(tmp_path), "2025-08-15"), "resolved"
    )


def test_failure_label_comes_from_next_status_write(
    spark, odd_dir, small_blocks, tmp_path
):
    writes = {
        row["seq"]: row
        for row in read_rows(odd_dir, "status_log")
        if row["url"] is not None
    }
    expected, next_write_resolves = [], {}
    for seq, write in sorted(writes.items(), reverse=True):
        key = write["account_id"], write["url"]
        resolved = next_write_resolves.get(key)
        is_training_row = resolved is not None and write["logged_at"] < datetime(
            2025, 8, 31
        )
        if write["status"] == "failed" and not is_training_row:
            expected.append((seq, *key, resolved))
        next_write_resolves[key] = write["status"] in ("success", "not_connected")
    prediction = predict_retries(
        *load_tables(spark, odd_dir, "status_log"), str(tmp_path), "2025-08-31"
    )
    assert to_multiset(prediction.scores.drop("score")) == to_multiset(expected)


def test_clustering_recovers_and_labels_synthetic_themes(spark, accounts):
    rows = [
        message(f"pitch {n}", "Ann", PAST, f"Hello, {PITCH}") for n in range(12)
    ] * 3
    rows += [
        message(f"chat {n}", "Bo", None, "the " * 9000 + f"{CHAT}, hello")
        for n in range(9)
    ]
    rows += [message("blank", "Cy", PAST), message("answered", "Owner", PAST, PITCH)]
    clustered = cluster_unreplied_conversations(
        table(spark, "messages", *rows), accounts, theme_count=4
    ).collect()
    assert len(clustered) == 22
    actual = {
        (r.from_name, r.theme, r.theme_size, r.persistent_share)
        for r in clustered
        if r.theme_id
    }
    assert {
        (name, frozenset(theme.split(", ")), *rest) for name, theme, *rest in actual
    } == {
        ("Ann", frozenset(["platform", "discount", "ends", "soon"]), 12, 1.0),
        ("Bo", frozenset(CHAT.lower().split()), 9, 0.0),
    }
    assert [row.conversation_id for row in clustered if row.theme_id == NO_THEME] == [
        "blank"
    ]


@pytest.mark.parametrize("copies", [1, 3])
def test_single_distinct_text_yields_one_theme_labelled_by_its_terms(
    spark, accounts, copies
):
    rows = [message(f"pitch {n}", "Ann", PAST, PITCH) for n in range(copies)]
    clustered_df = cluster_unreplied_conversations(
        table(spark, "messages", *rows), accounts
    )
    assert to_multiset(clustered_df, "theme") == to_multiset(
        [("discount, ends, platform, soon",)] * copies
    )


def test_clustering_finds_theme_outside_top_thousand_terms(spark, accounts):
    suffixes = itertools.product(string.ascii_lowercase[:11], repeat=3)
    filler = " ".join(f"x{''.join(suffix)}" for suffix in suffixes)
    rows = [message(f"filler {n}", "Bo", PAST, filler) for n in range(40)]
    rows += [
        message(f"pitch {n}", "Ann", PAST, "crypto wallet offer") for n in range(25)
    ]
    clustered_df = cluster_unreplied_conversations(
        table(spark, "messages", *rows), accounts
    ).filter("from_name = 'Ann'")
    assert to_multiset(clustered_df, "theme", "theme_size") == to_multiset(
        [("crypto, offer, wallet", 25)] * 25
    )


def test_opening_combines_all_messages_at_earliest_timestamp(spark, accounts):
    rows = [message("split", "Ann", PAST, text) for text in (PITCH, CHAT)]
    rows += [
        message("split", "Ann", LATER, "later"),
        message("one", "Bo", PAST, f"{PITCH} {CHAT}"),
    ]
    first, second = build_opening_examples(
        table(spark, "messages", *rows), accounts
    ).collect()
    assert first.terms == second.terms
