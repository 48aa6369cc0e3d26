"""Pure-Python reference implementation for validating the vectorised text statistics."""

import itertools
import re
import string
import unicodedata
from collections import Counter

from rostersift.llm.text_statistics import PROSE_MARKS, SENTENCE_ENDS, SHORT_WORD_LENGTH


def kind_of(char):
    category = "Lo" if ord(char) >= 0x20000 else unicodedata.category(char)
    if category[0] in "LM":
        return "upper_case" if category == "Lu" else "lower_case"
    if category[0] == "N":
        return "digit"
    return "prose" if char in PROSE_MARKS else "symbol"


def mean(values):
    values = list(values)
    return sum(values) / max(len(values), 1)


def duplicate_ratio(values):
    return (len(values) - len(set(values))) / max(len(values), 1)


def statistics_of(text):
    words = re.findall(r"\S+", text or "", re.ASCII)
    bigrams = list(itertools.pairwise(words))
    stripped_lines = (
        line.strip(string.whitespace) for line in (text or "").split("\n")
    )
    lines = list(filter(None, stripped_lines))
    char_classes = list(map(kind_of, "".join(words)))
    letter_classes = {"upper_case", "lower_case"}
    return {
        "words": len(words),
        "mean_word_length": mean(map(len, words)),
        "short_word_share": mean(len(word) <= SHORT_WORD_LENGTH for word in words),
        "letterless_word_share": mean(
            letter_classes.isdisjoint(map(kind_of, word)) for word in words
        ),
        **{
            f"{char_class}_share": char_classes.count(char_class)
            / max(len(char_classes), 1)
            for char_class in (*letter_classes, "digit", "symbol")
        },
        "distinct_word_share": len(set(words)) / max(len(words), 1),
        "top_word_share": max(Counter(words).values(), default=0) / max(len(words), 1),
        "echoed_word_share": mean(first == second for first, second in bigrams),
        "repeated_pair_share": duplicate_ratio(bigrams),
        "words_per_line": len(words) / max(len(lines), 1),
        "repeated_line_share": duplicate_ratio(lines),
        "closed_line_share": mean(line[-1] in SENTENCE_ENDS for line in lines),
    }
