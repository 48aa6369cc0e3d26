"""Regex patterns that take their slot positions from the benchmark item.

A document's own template only has placeholders for single words that look like values. It does not
align with the item's template if a name has two words or is not capitalized, or if a number has
several parts. Each span of an item is therefore also converted to a regex over lowercase words, in
which a slot can match multiple words and a repeated value is a backreference.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersift.llm.templates import (
    NAME,
    NUMBER,
    NUMBER_WORDS,
    PRONOUN,
    PRONOUNS,
    UNIT,
    UNITS,
)

# Items are split into spans of this many words to limit regex depth.
PATTERN_WORDS = 64
# Minimum number of distinct literal words per pattern, since a name slot can match any word.
MIN_FIXED_WORDS = 8

_NUMERAL = rf"(?:\d\S*+|{'|'.join(NUMBER_WORDS)})"
_NAME_PART = r"\p{L}\S*+"
# Regex for each slot type. Only a name's first word must repeat, as surnames are often omitted.
_SLOT_PATTERNS = {
    NUMBER: f"{_NUMERAL}(?: (?:and )?{_NUMERAL}){{0,7}}",
    UNIT: "|".join(rf"\Q{unit}\E" for unit in UNITS),
    NAME: _NAME_PART,
}
_EXTRA_NAME_PARTS = f"(?: {_NAME_PART}){{0,3}}?"


def build_span_patterns(items: DataFrame) -> DataFrame:
    """Build a regex for each eligible span from the items' words and types.

    Returns item_key, stretch (the span index), pattern and pattern_words.
    """
    span_indices = F.sequence(F.lit(0), F.floor((F.size("words") - 1) / PATTERN_WORDS))
    spans = items.select(
        "item_key", "words", "types", F.explode(span_indices).alias("stretch")
    )
    start = F.col("stretch") * PATTERN_WORDS + 1
    slices = {
        name: F.slice(name, start.cast("int"), PATTERN_WORDS)
        for name in ("words", "types")
    }
    literal_words = F.array_distinct(
        F.filter("words", lambda _, at: F.isnull(F.get("types", at)))
    )
    has_wildcard_slot = F.arrays_overlap("types", F.lit([NAME, NUMBER]))
    pattern = F.concat(
        F.lit(" "), F.array_join(F.transform("words", _word_pattern), " "), F.lit(" ")
    )
    return (
        spans.withColumns(slices)
        .filter(has_wildcard_slot & (F.size(literal_words) >= MIN_FIXED_WORDS))
        .withColumns({"pattern": pattern, "pattern_words": F.size("words")})
        .drop("words", "types")
        .distinct()
    )


def contains_pattern(words: Column, pattern: Column) -> Column:
    """Check whether any span of the lowercase ``words`` matches ``pattern``."""
    return F.rlike(F.concat_ws(" ", F.lit(""), words, F.lit("")), pattern)


def _word_pattern(word: Column, at: Column) -> Column:
    """Return the regex for one word, or null if it continues the preceding name or number."""
    slot_type = F.get("types", at)
    slot_starts = F.filter(F.sequence(F.lit(0), at), _opens_slot)
    first_match = F.array_min(
        F.filter(slot_starts, lambda index: _is_same_value(index, at))
    )

    def exclude_other_name(index: Column) -> Column:
        is_first = F.array_position("words", F.get("words", index)) == index + 1
        is_other_name = (F.get("types", index) == NAME) & (
            F.get("words", index) != word
        )
        return F.when(
            (slot_type == NAME) & is_other_name & is_first,
            _format_slot_pattern(r"(?!\k<s%d> )", index),
        )

    value_pattern = F.create_map(
        *(F.lit(part) for entry in _SLOT_PATTERNS.items() for part in entry)
    )[slot_type]
    capture_group = F.concat(
        F.array_join(F.transform(slot_starts, exclude_other_name), ""),
        _format_slot_pattern("(?<s%d>", at),
        value_pattern,
        F.lit(")"),
    )
    slot_pattern = F.when(
        first_match < at, _format_slot_pattern(r"\k<s%d>", first_match)
    ).otherwise(capture_group)
    return (
        F.when(slot_type.isNull(), word)
        .when(slot_type == PRONOUN, f"(?:{'|'.join(PRONOUNS)})")
        .when(
            _opens_slot(at),
            F.concat(
                slot_pattern, F.when(slot_type == NAME, _EXTRA_NAME_PARTS).otherwise("")
            ),
        )
    )


def _continues_slot(at: Column) -> Column:
    slot_type = F.get("types", at)
    return (
        slot_type.isin(NAME, NUMBER) & (slot_type == F.get("types", at - 1))
    ).eqNullSafe(True)


def _opens_slot(at: Column) -> Column:
    return F.get("types", at).isin(list(_SLOT_PATTERNS)) & ~_continues_slot(at)


def _is_same_value(left: Column, right: Column) -> Column:
    """Check whether the slots starting at positions ``left`` and ``right`` hold the same value.

    Multi-word numbers are always treated as distinct, since they may differ after the first word.
    """
    slot_type = F.get("types", left)
    is_comparable = (slot_type == NAME) | ~(
        _continues_slot(left + 1) | _continues_slot(right + 1)
    )
    is_match = (F.get("words", left) == F.get("words", right)) & (
        slot_type == F.get("types", right)
    )
    return is_match & is_comparable


def _format_slot_pattern(pattern: str, slot_index: Column) -> Column:
    return F.format_string(pattern, slot_index)
