import math
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rostersift.llm import queries
from rostersift.llm.quality import (
    Condition,
    fit_quality_rules,
    score_quality,
    tree_paths,
)
from rostersift.llm.text_statistics import STATISTICS, measure
from tests.llm.plain_statistics import statistics_of
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    random_words,
)
from tests.support.frames import read_rows

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on synthetic clean and noisy text, with some duplicate, null, invalid and unmatched labels."""
    texts = [
        (" " if n % 2 else "### ").join(random_words(20 + n, n)) for n in range(60)
    ]
    labels = [
        *((n, n % 2) for n in range(60)),
        (1, 1),
        (None, 0),
        (2, None),
        (3, 7),
        (999, 1),
    ]
    docs = create_documents_df(spark, texts, label="clash", place=1)
    return fit_quality_rules(
        docs, create_df(spark, LABEL_SCHEMA, labels, text="clash"), trees=5
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    rows = queries.score_document_quality(spark, sample_dir).collect()
    is_correct = [
        r.predicted == labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert len(is_correct) > 50
    assert sum(is_correct) / len(is_correct) >= 0.95


def test_compiled_rules_match_reference_scores_on_edge_cases(spark, model):
    def rule_matches(rule, statistics):
        return all(
            (statistics[name] <= threshold) == (operator == "<=")
            for name, operator, threshold in rule
        )

    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        "### ".join(random_words(30, 0)),
        " ".join(random_words(30, 0)),
    ]
    docs = create_documents_df(spark, texts, statistics="clash", score="clash", words=1)
    rows = sorted(score_quality(docs, model).drop("text").collect())
    assert 0 < len(model.weights) < 30
    for row, statistics in zip(rows, map(statistics_of, texts), strict=True):
        matched_weights = [
            weight
            for rule, weight in model.weights.items()
            if rule_matches(rule, statistics)
        ]
        assert row.statistics.asDict() == pytest.approx(statistics)
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-model.intercept - sum(matched_weights)))
        )
    assert [row.predicted for row in rows[-2:]] == [0, 1]


def test_score_threshold_is_inclusive(spark, model):
    docs = create_documents_df(spark, ["text"])
    score = score_quality(docs, model).first().score
    thresholds = score, math.nextafter(score, 2)
    assert [
        score_quality(docs, model, threshold).first().predicted
        for threshold in thresholds
    ] == [1, 0]


def assert_metrics_match_reference(texts):
    expected = [pytest.approx(statistics_of(text)) for text in texts]
    assert measure(pa.array(texts, pa.string())).to_pylist() == expected


def test_sample_document_statistics_match_reference(sample_dir):
    assert_metrics_match_reference(
        [row["text"] or "" for row in read_rows(sample_dir, "documents")]
    )


@settings(deadline=None)
@given(st.lists(st.text() | st.text("aB1.#漢 \n\t\r\x1c\xa0"), min_size=1))
def test_arbitrary_text_statistics_match_reference(texts):
    assert_metrics_match_reference(texts)


def test_statistics_match_hand_computed_values():
    blank_stats, text_stats = measure(
        pa.array([" \n", "Go go go go\n\n Öl 42 |.\nGo go go go"])
    ).to_pylist()
    assert set(blank_stats.values()) == {0}
    assert text_stats == pytest.approx(
        {
            "words": 11,
            "mean_word_length": 2,
            "short_word_share": 1,
            "letterless_word_share": 2 / 11,
            "lower_case_share": 15 / 22,
            "upper_case_share": 3 / 22,
            "digit_share": 2 / 22,
            "symbol_share": 1 / 22,
            "distinct_word_share": 5 / 11,
            "top_word_share": 6 / 11,
            "echoed_word_share": 4 / 10,
            "repeated_pair_share": 4 / 10,
            "words_per_line": 11 / 3,
            "repeated_line_share": 1 / 3,
            "closed_line_share": 1 / 3,
        }
    )


def test_extracts_one_rule_per_tree_branch():
    tree = """DecisionTreeClassificationModel: depth=2
  If (feature 0 <= 5.0)
   If (feature 0 <= 1.0E-4)
    Predict: 0.0
   Else (feature 0 > 1.0E-4)
    Predict: 1.0
  Else (feature 0 > 5.0)
   Predict: 0.0"""
    paths = [[("<=", 5)], [("<=", 1e-4)], [("<=", 5), (">", 1e-4)], [(">", 5)]]
    assert list(tree_paths(tree)) == [
        tuple(Condition(STATISTICS[0], *split) for split in path) for path in paths
    ]


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1)], 2 / 3)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = create_documents_df(spark, ["text"])
    prior_model = fit_quality_rules(docs, create_df(spark, LABEL_SCHEMA, labels))
    assert score_quality(docs, prior_model).first().score == pytest.approx(score)


def test_empty_input_returns_no_rows(spark, model):
    assert score_quality(create_documents_df(spark, []), model).collect() == []
