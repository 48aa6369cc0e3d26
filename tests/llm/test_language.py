import math
import random
import re
import timeit
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rostersift.llm import queries
from rostersift.llm.arrays import StringIndex
from rostersift.llm.language import (
    UNSEEN_FREQUENCY,
    fit_familiarity_floors,
    fit_language_model,
    identify_languages,
)
from rostersift.operators.ordered import DEFAULT_MIN_BLOCK_ROWS, MIN_BLOCK_ROWS_SETTING
from tests.llm.support import create_documents_df, create_df
from tests.support.frames import to_multiset, read_rows, settings

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Synthetic training texts.
TRAINING_TEXTS = {
    "en": "The thing, the other thing and nothing",
    "de": "Die Übung und die Zeitung",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(1, text, lang) for lang, text in TRAINING_TEXTS.items()] * 2
    return fit_language_model(
        create_df(spark, LABELLED_SCHEMA, [*rows, (None, None, "en"), (2, "zz", None)])
    )


def plain_gains(word):
    """Compute reference per-language gains for one word using n-gram backoff."""

    def extract_features(word, order):
        padded = f" {word} " if order > 1 else word
        ngrams = [padded[i : i + order] for i in range(len(padded) - order + 1)]
        return ngrams if order else [word]

    for order in (0, 5, 4, 3, 2, 1):
        counts = {
            lang: Counter(
                f
                for w in re.findall(r"\w+", text.lower())
                for f in extract_features(w, order)
            )
            for lang, text in TRAINING_TEXTS.items()
        }
        known_features = [
            f
            for f in extract_features(word, order)
            if any(f in counter for counter in counts.values())
        ]
        if known_features:
            return {
                lang: sum(
                    math.log(c[f] / c.total() / UNSEEN_FREQUENCY)
                    for f in known_features
                    if c[f]
                )
                / len(known_features)
                for lang, c in counts.items()
            }
    return None


@pytest.mark.parametrize("word", ["the", "übung", "leitung", "bing", "ind", "gn", "eü"])
def test_word_score_matches_reference_backoff(model, word):
    gains = plain_gains(word)
    best_lang = max(sorted(gains), key=gains.get)
    probability = 1 / sum(math.exp(gain - gains[best_lang]) for gain in gains.values())
    (prediction,) = model.predict(pa.array([word])).to_pylist()
    assert prediction == {"lang_pred": best_lang, "score": pytest.approx(probability)}


def test_document_scores_match_reference_backoff(spark, model):
    rng = random.Random(0)
    tokens = [
        "The",
        "thing,",
        "ÜBUNG",
        "und",
        "leitung",
        "bing-ind",
        "gn.",
        "eü",
        "qq",
        "42",
        "\n",
    ]
    texts = [
        " ".join(["other", *rng.choices(tokens, k=length)]) for length in range(60)
    ]
    for row in identify_languages(create_documents_df(spark, texts), model).collect():
        words = re.findall(r"[^\W\d]+", row.text.lower())
        word_gains = [gains for gains in map(plain_gains, words) if gains]
        totals = {
            lang: sum(gains[lang] for gains in word_gains)
            for lang in sorted(TRAINING_TEXTS)
        }
        best_lang = max(totals, key=totals.get)
        normalizer = sum(
            math.exp((total - totals[best_lang]) / len(words) ** 0.5)
            for total in totals.values()
        )
        assert (row.lang_pred, row.score) == (
            best_lang,
            pytest.approx(len(word_gains) / len(words) / normalizer),
        )


@given(st.lists(st.binary(max_size=3), unique=True), st.lists(st.binary(max_size=3)))
def test_string_index_matches_list_index(values, extra_keys):
    lookup_keys = [*extra_keys, *values[::-1]]
    indices = StringIndex(pa.array(values, pa.binary())).find(
        pa.array(lookup_keys, pa.binary())
    )
    assert indices.tolist() == [
        values.index(key) if key in values else -1 for key in lookup_keys
    ]


def test_lookup_time_is_roughly_independent_of_index_size():
    def time_lookup(index_size):
        values = pa.array(range(index_size)).cast(pa.string()).cast(pa.binary())
        index = StringIndex(values)
        return min(timeit.repeat(lambda: index.find(values[:100]), number=1, repeat=20))

    assert time_lookup(1_000_000) < 10 * time_lookup(1_000)


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    rows = queries.predict_document_languages(spark, sample_dir).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels)
    assert all(0 <= row.score <= 1 for row in rows)
    assert len(is_correct) > 150
    assert sum(is_correct) / len(is_correct) >= 0.98


def test_handles_edge_case_texts(spark, model):
    ends_in_german = "the " * 300_000 + "die " * 400_000
    texts = [None, "", "12 %!", "\u0301", "漢字", "THE", "THE", ends_in_german]
    docs = create_documents_df(spark, texts, lang="de", score="clash")
    rows = sorted(identify_languages(docs, model).collect())
    assert [row.lang_pred for row in rows] == [*["und"] * 4, "de", "en", "en", "de"]
    assert [round(row.score) for row in rows] == [0, 0, 0, 0, 0, 1, 1, 1]


def test_downsampling_preserves_rare_language(spark):
    rows = [
        *((doc_id, TRAINING_TEXTS["en"], "en") for doc_id in range(300)),
        (0, TRAINING_TEXTS["de"], "de"),
    ]
    sampled_model = fit_language_model(
        create_df(spark, LABELLED_SCHEMA, rows), docs_per_language=20
    )
    assert sampled_model.languages.to_pylist() == ["de", "en"]


def test_keeps_rarest_feature_and_rejects_model_over_max_entries(spark):
    # A single-letter word has five features.
    labelled_df = create_df(
        spark, LABELLED_SCHEMA, [(1, "a " * 100 + "b " * 10 + "c", "en")]
    )
    full_model = fit_language_model(labelled_df, max_entries=15)
    assert (
        full_model.predict(pa.array(list("abc"))).field("score").to_pylist()
        == [1.0] * 3
    )
    with pytest.raises(ValueError, match="docs_per_language"):
        fit_language_model(labelled_df, max_entries=14)


@pytest.mark.parametrize("block_rows", [DEFAULT_MIN_BLOCK_ROWS, 8])
def test_familiarity_floors_use_exact_quantiles_of_all_held_out_texts(
    spark, model, block_rows
):
    # (known, unknown) word counts for the synthetic texts. Some ratios occur more than once.
    word_counts = {
        "en": [(known, unknown) for known in range(1, 51) for unknown in range(61)],
        "de": [(1, 3), (3, 1)],
        "nl": [(1, 1)],
    }
    texts = [
        ("the " * k + "qq " * u, lang)
        for lang, counts in word_counts.items()
        for k, u in counts
    ]
    texts += [(None, "de"), ("42", "de"), ("", "fr"), ("qq", None)]
    held_out_df = create_df(
        spark, LABELLED_SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(texts)]
    )
    with settings(spark, {MIN_BLOCK_ROWS_SETTING: str(block_rows)}):
        floors = fit_familiarity_floors(held_out_df, model)
    known_ratios = {
        lang: [k / (k + u) for k, u in counts] for lang, counts in word_counts.items()
    }
    expected = {
        lang: 2 / 3 * np.quantile(ratios, 0.05) for lang, ratios in known_ratios.items()
    }
    assert floors == pytest.approx(expected, rel=1e-12)


def test_handles_empty_tables(spark, model):
    assert identify_languages(create_documents_df(spark, []), model).collect() == []
    empty_model = fit_language_model(create_df(spark, LABELLED_SCHEMA, []))
    predictions = identify_languages(create_documents_df(spark, ["the"]), empty_model)
    assert to_multiset(predictions, "lang_pred", "score") == to_multiset([("und", 0.0)])
