"""Language identification by words first and character n-grams after (HeLI; Jauhiainen, 2016).

A word that any language knows is scored by its log frequency in each language. An unseen word
backs off to its longest character n-grams of which any is known, and takes their mean. A language
that lacks a feature gets the log of ``UNSEEN_FREQUENCY`` for it.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersift.llm import arrays
from rostersift.llm.arrays import StringIndex, Words
from rostersift.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    map_texts,
    struct_array,
    iter_text_slices,
    sanitize_text,
)
from rostersift.operators.keyed import skew_join
from rostersift.operators.ordered import with_window_columns, hot_key_blocks
from rostersift.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
LONGEST_NGRAM = 5
UNSEEN_FREQUENCY = 1e-7

# Features are told apart by their order, which is the length of an n-gram and 0 for a word.
_BACKOFF = [0, *range(LONGEST_NGRAM, 0, -1)]
# Languages of one script share most shorter n-grams, so those cannot tell that a text is foreign.
_FAMILIAR_NGRAM = 4


class LanguageModel:
    """Relative frequencies of features, from rows of lang, order, feature and frequency."""

    def __init__(self, frequencies: pa.Table):
        self.languages = pc.unique(frequencies["lang"]).sort()
        self._tables = {
            order: _FeatureTable(
                frequencies.filter(pc.field("order") == order), self.languages
            )
            for order in _BACKOFF
        }

    def predict(
        self, texts: pa.Array, with_familiarity: bool = False
    ) -> pa.StructArray:
        """lang_pred and score of each text, and on request its familiarity."""
        tokens, words = _words(texts)
        gains = self._word_gains(words.distinct)
        per_word = np.column_stack([gains, gains.any(axis=1), np.ones(len(gains))])
        totals = tokens.sum(words.sum(per_word))
        gains = totals[:, :-2]
        known = totals[:, -2]
        word_count = np.maximum(totals[:, -1], 1)

        # Words are not independent, so their evidence counts only by the root of their number.
        odds = np.exp(
            (gains - gains.max(axis=1, keepdims=True)) / np.sqrt(word_count)[:, None]
        )
        best = self.languages.take(gains.argmax(axis=1))
        found = {"lang_pred": best, "score": known / word_count / odds.sum(axis=1)}
        if with_familiarity:
            familiar = tokens.sum(words.sum(self._word_familiarity(words.distinct)))
            found["familiarity"] = familiar / word_count
        return struct_array(found)

    def _word_familiarity(self, words: pa.Array) -> np.ndarray:
        """1 for a word that any language knows, and else the known share of its long n-grams."""
        shares = self._tables[0].known_shares(*_features(words, 0), len(words))
        unseen = np.flatnonzero(shares == 0)
        ngrams, owners = _features(words.take(unseen), _FAMILIAR_NGRAM)
        shares[unseen] = self._tables[_FAMILIAR_NGRAM].known_shares(
            ngrams, owners, len(unseen)
        )
        return shares

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        """For each word and language, how far its log frequency lies above that of the unseen."""
        gains = np.zeros((len(words), len(self.languages)))
        unseen = np.arange(len(words))
        for order, table in self._tables.items():
            features, owners = _features(words.take(unseen), order)
            gains[unseen] = table.mean_gains(features, owners, len(unseen))
            unseen = unseen[~gains[unseen].any(axis=1)]
        return gains


def fit_language_model(
    labelled: DataFrame, docs_per_language: int = 2_500, max_entries: int = 5_000_000
) -> LanguageModel:
    """Count the features of the rows (doc_id, text, lang) whose lang is not null.

    A language with more than ``docs_per_language`` rows is sampled down to about that many, by a
    hash of doc_id. The model keeps every feature of the sample. It is broadcast, so more than
    ``max_entries`` of them are an error, which a smaller sample avoids.
    """
    with scratch_scope(labelled.sparkSession):
        sample = _sample_per_language(labelled, docs_per_language)
        schema = "lang string, order long, feature binary, uses long"
        counts = map_batches(sample, _count_features, schema).groupBy(
            "lang", "order", "feature"
        )
        counts = materialize(counts.agg(F.sum("uses").alias("uses")), "feature-counts")
        totals = counts.groupBy("lang", "order").agg(F.sum("uses").alias("total"))
        frequencies = (
            skew_join(counts, materialize(totals, "feature-totals"), ["lang", "order"])
            .withColumn("frequency", F.col("uses") / F.col("total"))
            .drop("uses", "total")
        )
        if (entries := counts.count()) > max_entries:
            raise ValueError(
                f"The sample has {entries} features, and only {max_entries} may be broadcast. "
                "Lower docs_per_language, or raise max_entries if the executors have the memory."
            )
        model = LanguageModel(frequencies.toArrow())
    # The rows and their sorted copies took several times the memory of the model.
    pa.default_memory_pool().release_unused()
    return model


def fit_familiarity_floors(
    held_out: DataFrame,
    model: LanguageModel,
    quantile: float = 0.05,
    margin: float = 2 / 3,
) -> dict[str, float]:
    """For each language, the least familiarity of a text that is taken to be in it.

    That is ``margin`` times the exact ``quantile`` of all its rows (text, lang) that have a letter.
    The model must not have learned from them. The quantile passes over a few wrong labels, and the
    margin leaves room for short texts and names. A language without such rows gets no floor.
    """
    if not 0 <= quantile <= 1:
        raise ValueError("quantile must be from 0 to 1.")
    labelled = held_out.select("lang", sanitize_text().alias("text"))
    labelled = labelled.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    with scratch_scope(held_out.sparkSession):
        scored = identify_languages(labelled, model, with_familiarity=True)
        return {
            lang: margin * low
            for lang, low in _familiarity_quantiles(scored, quantile).collect()
        }


def is_familiar(floors: Mapping[str, float]) -> Column:
    """Whether a row's familiarity reaches the floor of its lang_pred, if that has one."""
    by_language = F.create_map(
        *(F.lit(part) for entry in floors.items() for part in entry)
    )
    floor = F.try_element_at(
        by_language.cast("map<string, double>"), F.col("lang_pred")
    )
    return F.col("familiarity") >= F.zeroifnull(floor)


def identify_languages(
    docs: DataFrame, model: LanguageModel, with_familiarity: bool = False
) -> DataFrame:
    """Add lang_pred and score, from the text alone.

    The score, from 0 to 1, is the probability of the best language among the learned ones, times
    the share of words that the model knows anything about. So an unknown script scores 0. Ties go
    to the first language by name. A text that is null or has no letter is ``und`` with score 0, as
    is every text if the model has learned nothing.

    The score cannot tell an unlearned language in a learned script. The familiarity, added on
    request, can: it is the share of words that were seen in training, where an unseen word counts
    by the share of its 4-grams that were.

    Texts of any length are scored whole, and each row on its own, repeated or not. Other columns
    stay, unless they have one of the added names. An empty table gives no rows.
    """
    blank = {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
    schema = "lang_pred string, score double"
    if with_familiarity:
        blank["familiarity"], schema = F.lit(0.0), f"{schema}, familiarity double"
    if not len(model.languages):
        return docs.withColumns(blank)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    # Every word of a slice has a score for each language.
    slice_bytes = min(SLICE_BYTES, 8 * SLICE_BYTES // len(model.languages))
    found = map_texts(
        lambda texts: shared.value.predict(texts, with_familiarity), schema, slice_bytes
    )
    has_letter = F.col("text").rlike(r"\p{L}")
    return docs.withColumns(
        {
            name: F.when(has_letter, found[name]).otherwise(value)
            for name, value in blank.items()
        }
    )


class _FeatureTable:
    """The features of one order, each with its gain in the languages that have it."""

    def __init__(self, rows: pa.Table, languages: pa.Array):
        rows = rows.sort_by([("feature", "ascending"), ("lang", "ascending")])
        encoded = rows["feature"].combine_chunks().dictionary_encode()
        self._features = StringIndex(encoded.dictionary)
        self._sizes = np.bincount(encoded.indices.to_numpy())
        self._starts = arrays.lengths_to_offsets(self._sizes)
        self._languages = pc.index_in(rows["lang"], languages).to_numpy()
        # However large the sample, a feature that was seen stays likelier than one that was not.
        self._gains = np.log(
            np.maximum(rows["frequency"].to_numpy() / UNSEEN_FREQUENCY, 2)
        )
        self._language_count = len(languages)

    def mean_gains(
        self, features: pa.Array, owners: np.ndarray, word_count: int
    ) -> np.ndarray:
        """For each word, the mean gains of its known features; zeros if it has none."""
        found = self._features.find(features)
        found, owners = found[found >= 0], owners[found >= 0]
        sizes = self._sizes[found]
        width = self._language_count
        entries = arrays.expand_ranges(self._starts[found], sizes)
        cells = np.repeat(owners, sizes) * width + self._languages[entries]
        sums = np.bincount(cells, self._gains[entries], word_count * width).reshape(
            -1, width
        )
        return sums / np.maximum(np.bincount(owners, minlength=word_count), 1)[:, None]

    def known_shares(
        self, features: pa.Array, owners: np.ndarray, word_count: int
    ) -> np.ndarray:
        """For each word, the share of its features that are known; zero if it has none."""
        is_known = self._features.find(features) >= 0
        counts = np.bincount(owners, minlength=word_count)
        return np.bincount(owners[is_known], minlength=word_count) / np.maximum(
            counts, 1
        )


def _sample_per_language(labelled: DataFrame, docs_per_language: int) -> DataFrame:
    """lang and text of about so many rows of each language, chosen by a hash of doc_id."""
    labelled = labelled.filter(F.isnotnull("lang"))
    sizes = materialize(
        labelled.groupBy("lang").agg(F.count("*").alias("docs")), "languages"
    )
    draw = F.pmod(F.xxhash64("doc_id"), "docs")
    return (
        skew_join(labelled.select("doc_id", "text", "lang"), sizes, ["lang"])
        .filter(draw < docs_per_language)
        .select("lang", sanitize_text().alias("text"))
    )


def _familiarity_quantiles(scored: DataFrame, quantile: float) -> DataFrame:
    """Each lang with the ``quantile`` of its familiarity, interpolated as by ``percentile``.

    That function would hold all values of a language in the memory of one task.
    """
    keys, order = ["lang"], [F.col("familiarity")]
    counts = materialize(scored.groupBy("lang", "familiarity").count(), "familiarities")
    block = hot_key_blocks(counts, keys, order)
    ranked = with_window_columns(
        counts, keys, order, block, totals={"so_far": F.col("count")}
    )
    places = counts.groupBy("lang").agg(
        ((F.sum("count") - 1) * quantile).alias("place")
    )
    below, above = (
        F.min(F.when(F.col("so_far") > rank, F.col("familiarity")))
        for rank in (F.floor("place"), F.ceil("place"))
    )
    between = below + F.min("place") % 1 * (above - below)
    return skew_join(ranked, places, keys).groupBy("lang").agg(between)


def _count_features(batches: Batches) -> Batches:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for part in iter_text_slices(texts):
                tokens, words = _words(texts[part])
                token_uses = np.bincount(tokens.codes)
                word_uses = np.bincount(
                    words.codes, token_uses[arrays.offsets_to_run_ids(words.offsets)]
                )
                for order in _BACKOFF:
                    features, owners = _features(words.distinct, order)
                    encoded = features.dictionary_encode()
                    uses = np.bincount(encoded.indices.to_numpy(), word_uses[owners])
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(uses)),
                            "order": np.full(len(uses), order),
                            "feature": encoded.dictionary,
                            "uses": uses.astype(np.int64),
                        }
                    )


def _words(texts: pa.Array) -> tuple[Words, Words]:
    """The texts as tokens between white space, and the distinct tokens as lower-case words."""
    tokens = Words.split(texts)
    runs = pc.split_pattern_regex(pc.utf8_lower(tokens.distinct), r"[^\pL\pM]+")
    return tokens, Words.from_lists(runs)


def _features(words: pa.Array, order: int) -> tuple[pa.BinaryArray, np.ndarray]:
    """All features of one order, and the word that each is from. Spaces mark a word's ends."""
    if order == 0:
        return words.cast(pa.binary()), np.arange(len(words))
    edge = " " if order > 1 else ""
    data, offsets = arrays.flat_bytes(
        pc.binary_join_element_wise(edge, words, edge, "")
    )
    char_bounds = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    first_chars = np.searchsorted(char_bounds, offsets)
    counts = np.maximum(np.diff(first_chars) - order + 1, 0)
    at = arrays.expand_ranges(first_chars[:-1], counts)
    starts = char_bounds[at]
    lengths = char_bounds[at + order] - char_bounds[at]
    content = data[arrays.expand_ranges(starts, lengths)]
    owners = np.repeat(np.arange(len(words)), counts)
    return arrays.binary_array(content, arrays.lengths_to_offsets(lengths)), owners
