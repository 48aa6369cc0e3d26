"""Document statistics that distinguish prose from menus, markup, all-caps and repetitive text."""

import functools
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from rostersift.llm import arrays
from rostersift.llm.arrays import Words
from rostersift.llm.tasks import map_texts, struct_array

STATISTICS = [
    "words",
    "mean_word_length",
    "short_word_share",
    "letterless_word_share",
    "lower_case_share",
    "upper_case_share",
    "digit_share",
    "symbol_share",
    "distinct_word_share",
    "top_word_share",
    "echoed_word_share",
    "repeated_pair_share",
    "words_per_line",
    "repeated_line_share",
    "closed_line_share",
]
SHORT_WORD_LENGTH = 3
# Punctuation expected in prose. All other punctuation is counted as symbols.
PROSE_MARKS = ".,;:'\"()-’“”。，、"
SENTENCE_ENDS = '.!?"”。'

_LOWER, _UPPER, _DIGIT, _SYMBOL, _PROSE_MARK = range(5)
# Higher code points are clipped to this one, so they are all classified as letters.
_LAST_CLASSIFIED = 0x20000


def text_statistics() -> Column:
    """Return a struct column of ``STATISTICS``. All fields are 0 for null or empty text.

    Words are split on whitespace and blank lines are ignored. Case, digit and symbol shares are
    relative to the number of characters in words. ``echoed_word_share`` measures consecutive
    duplicate words, and ``closed_line_share`` measures lines ending in terminal punctuation.
    """
    return map_texts(measure, ", ".join(f"{name} double" for name in STATISTICS))


def measure(texts: pa.Array) -> pa.StructArray:
    """Compute ``STATISTICS`` for each text."""
    words = Words.split(texts)
    stats = (
        _compute_spelling_stats(words)
        | _compute_repetition_stats(words)
        | _compute_layout_stats(texts, np.diff(words.offsets))
    )
    return struct_array({name: stats[name] for name in STATISTICS})


def _compute_spelling_stats(words: Words) -> dict[str, np.ndarray]:
    code_points, offsets = arrays.code_points(words.distinct)
    char_classes = _build_char_class_table().take(code_points, mode="clip")
    lower, upper, digits, symbols = (
        arrays.sum_runs(char_classes == kind, offsets)
        for kind in (_LOWER, _UPPER, _DIGIT, _SYMBOL)
    )
    lengths = np.diff(offsets)
    word_count = np.diff(words.offsets)
    char_count = words.sum(lengths)
    return {
        "words": word_count.astype(float),
        "mean_word_length": _share(char_count, word_count),
        "short_word_share": _share(words.sum(lengths <= SHORT_WORD_LENGTH), word_count),
        "letterless_word_share": _share(words.sum(lower + upper == 0), word_count),
        "lower_case_share": _share(words.sum(lower), char_count),
        "upper_case_share": _share(words.sum(upper), char_count),
        "digit_share": _share(words.sum(digits), char_count),
        "symbol_share": _share(words.sum(symbols), char_count),
    }


def _compute_repetition_stats(words: Words) -> dict[str, np.ndarray]:
    word_count = np.diff(words.offsets)
    text_ids = arrays.offsets_to_run_ids(words.offsets)
    distinct_count, mode_count = _count_distinct_and_mode(
        text_ids, words.codes, len(word_count)
    )

    is_same_text = text_ids[1:] == text_ids[:-1]
    first = words.codes[:-1][is_same_text]
    second = words.codes[1:][is_same_text]
    text_ids = text_ids[1:][is_same_text]
    bigram_count = np.maximum(word_count - 1, 0)
    bigrams = first.astype(np.int64) * len(words.distinct) + second
    distinct_bigram_count, _ = _count_distinct_and_mode(
        text_ids, bigrams, len(word_count)
    )
    consecutive_repeats = np.bincount(
        text_ids[first == second], minlength=len(word_count)
    )
    return {
        "distinct_word_share": _share(distinct_count, word_count),
        "top_word_share": _share(mode_count, word_count),
        "echoed_word_share": _share(consecutive_repeats, bigram_count),
        "repeated_pair_share": _share(
            bigram_count - distinct_bigram_count, bigram_count
        ),
    }


def _compute_layout_stats(
    texts: pa.Array, word_count: np.ndarray
) -> dict[str, np.ndarray]:
    raw_lines = pc.split_pattern(texts, "\n")
    trimmed = pa.ListArray.from_arrays(
        raw_lines.offsets, pc.ascii_trim_whitespace(raw_lines.values)
    )
    lines = Words.from_lists(trimmed)
    line_count = np.diff(lines.offsets)
    distinct_count, _ = _count_distinct_and_mode(
        arrays.offsets_to_run_ids(lines.offsets), lines.codes, len(texts)
    )
    last_chars = pc.utf8_slice_codeunits(lines.distinct, -1)
    is_terminal = pc.is_in(last_chars, pa.array(list(SENTENCE_ENDS))).to_numpy(
        zero_copy_only=False
    )
    return {
        "words_per_line": _share(word_count, line_count),
        "repeated_line_share": _share(line_count - distinct_count, line_count),
        "closed_line_share": _share(lines.sum(is_terminal), line_count),
    }


def _count_distinct_and_mode(
    texts: np.ndarray, values: np.ndarray, text_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct value count and the frequency of its most common value."""
    stride = int(values.max(initial=0)) + 1
    keys, counts = np.unique(texts * stride + values, return_counts=True)
    text_ids = keys // stride
    mode_count = np.zeros(text_count, np.int64)
    np.maximum.at(mode_count, text_ids, counts)
    return np.bincount(text_ids, minlength=text_count), mode_count


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


@functools.cache
def _build_char_class_table() -> np.ndarray:
    def classify(char: str) -> int:
        category = unicodedata.category(char)
        if category[0] in "LM":
            return _UPPER if category == "Lu" else _LOWER
        if category[0] == "N":
            return _DIGIT
        return _PROSE_MARK if char in PROSE_MARKS else _SYMBOL

    return np.array(
        [classify(chr(code)) for code in range(_LAST_CLASSIFIED + 1)], np.uint8
    )
