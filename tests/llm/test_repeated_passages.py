"""Tests for repeated passage removal, using synthetic documents."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from rostersift.llm import repeated_passages
from rostersift.llm.difference_cover import PERFECT_COVERS, Cover
from rostersift.llm.repeated_passages import remove_repeated_passages
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    random_words,
)
from tests.support.frames import (
    UNSCALABLE_PLAN_PATTERN,
    to_multiset,
    get_executed_plan,
    flaky,
    settings,
)


def words_of(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def reference_repeated_passages(texts, width):
    """Yield each text's words and the positions of the words to remove."""
    seen = set()
    for words in map(words_of, texts):
        removed = set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        yield words, removed


def assert_matches_reference(docs, texts, width):
    rows = sorted(
        remove_repeated_passages(docs, width).collect(), key=lambda row: row.doc_id
    )
    for row, (words, removed) in zip(
        rows, reference_repeated_passages(texts, width), strict=True
    ):
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert [
            position for span in row.removed_spans for position in range(*span)
        ] == sorted(removed)
        assert words_of(row.text) == [
            word for position, word in enumerate(words) if position not in removed
        ]
    return rows


def generate_overlapping_texts(rng, width, num_texts):
    """Generate texts that share roughly window-sized spans at arbitrary offsets."""
    texts = [random_words(4 * width, 0)]
    for seed in range(1, num_texts):
        words = []
        for _ in range(rng.randrange(5)):
            source = rng.choice([*texts, words])
            start = rng.randrange(len(source) + 1)
            words += source[
                start : start + rng.choice([width - 1, width, width + 1, 3 * width])
            ]
            words += random_words(rng.randrange(3), seed) + ["x"] * rng.choice(
                [0, 0, width]
            )
        texts.append(words)
    rng.shuffle(texts)
    return [
        "".join(word + rng.choice([" ", "\n", " \t"]) for word in words)
        for words in texts
    ]


@pytest.mark.parametrize("period", PERFECT_COVERS)
def test_difference_cover_generates_every_residue(period):
    residues = PERFECT_COVERS[period]
    assert {(a - b) % period for a in residues for b in residues} == set(range(period))


def test_hashes_fewer_than_a_third_of_positions():
    cover = Cover(20)
    assert (cover.period, cover.anchor_words) == (13, 8)
    assert cover.is_anchor(np.arange(1300)).sum() == 400


@pytest.mark.parametrize("width", [1, 10, 20, 50])
def test_removed_spans_match_brute_force(spark, width):
    texts = generate_overlapping_texts(random.Random(width), width, 300)
    rows = assert_matches_reference(
        create_documents_df(spark, texts).repartition(7), texts, width
    )
    assert 0 < sum(row.n_removed for row in rows) < sum(row.n_words for row in rows)


def test_finds_match_with_later_anchor_occurrence(spark):
    passage = random_words(20, 1)
    partial_copies = [
        random_words(15, 2) + passage[start : start + 19] for start in (0, 1)
    ]
    full_copies = [random_words(shift, 10 + shift) + passage for shift in range(14)]
    texts = [" ".join(words) for words in partial_copies + full_copies]
    rows = assert_matches_reference(create_documents_df(spark, texts), texts, 20)
    assert [row.n_removed for row in rows] == [0] * 3 + [20] * 13


def test_preserves_whitespace_and_columns_for_edge_case_and_long_texts(spark):
    passage = "\n".join(random_words(20, 0))
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        passage,
        f" Before,\t\t{passage}\n\nafter. ",
        f"é {passage}",
    ]
    docs = create_documents_df(
        spark, texts, document="clash", spans=1, n_words="replaced", other_0=2
    )
    rows = assert_matches_reference(flaky(docs), texts, 20)
    assert [row.text for row in rows[: len(EDGE_CASE_TEXTS)]] == EDGE_CASE_TEXTS
    assert [row.text for row in rows[-3:]] == [passage, " Before,\t\tafter. ", "é "]
    assert {(row.document, row.spans, row.other_0) for row in rows} == {("clash", 1, 2)}


def test_duplicate_rows_get_same_result_and_null_id_sorts_first(spark):
    text_a, text_b = (" ".join(random_words(25, seed)) for seed in (1, 2))
    rows = [(5, text_a)] * 7 + [
        (6, text_a),
        (None, text_b),
        (1, text_b),
        (9, "a"),
        (9, "b"),
        (None, None),
    ]
    deduplicated_df = remove_repeated_passages(create_df(spark, DOCUMENT_SCHEMA, rows))
    expected = [(5, 0)] * 7 + [(6, 25), (None, 0), (1, 25), (9, 0), (9, 0), (None, 0)]
    assert to_multiset(deduplicated_df, "doc_id", "n_removed") == to_multiset(expected)


def test_deduplicates_passage_across_texts_with_same_id(spark):
    passage = " ".join(random_words(20, 0))
    deduplicated_df = remove_repeated_passages(
        create_df(spark, DOCUMENT_SCHEMA, [(1, passage), (1, f"x {passage}")])
    )
    assert to_multiset(deduplicated_df, "n_removed") == to_multiset([(0,), (20,)])


def test_batch_emits_common_anchor_as_unseen_at_most_twice():
    shared_prefix = " ".join(random_words(21, 0))
    texts = [
        f"{shared_prefix} {' '.join(random_words(20, seed))}" for seed in range(1, 500)
    ]
    docs = pa.record_batch({"text": texts, "doc_id": range(499), "variant": [0] * 499})
    rows = repeated_passages._classify_ngrams_locally(
        docs, repeated_passages._hash_anchors(Cover(20), docs)
    )
    unseen = rows["run"].to_numpy()[
        rows["verdict"].to_numpy() == repeated_passages._UNSEEN
    ]
    assert np.unique(unseen, return_counts=True)[1].max() == 2


def test_texts_are_shuffled_once_without_broadcast(spark, tmp_path):
    create_documents_df(
        spark, generate_overlapping_texts(random.Random(0), 20, 50)
    ).write.parquet(str(tmp_path / "docs"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            remove_repeated_passages(spark.read.parquet(str(tmp_path / "docs")))
        )
    assert re.search(r"ReusedExchange \[document#\d+, text#", plan)
    assert not re.search(UNSCALABLE_PLAN_PATTERN, plan)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
