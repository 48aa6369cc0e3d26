"""Check leak detection on synthetic questions against a brute-force matcher that compares all window pairs."""

import itertools
import random

from rostersift.llm.decontamination import find_leaks
from tests.llm.support import create_documents_df, create_df, random_words
from tests.support.frames import to_multiset

WINDOW, LEAST_MATCHED = 8, 13
SLOT_VALUES = {
    "name": ["Cy", "Di", "Ed"],
    "number": ["4", "90", "seven"],
    "unit": ["km", "kg", "days"],
}
SLOT_TYPE_BY_VALUE = {
    value: slot_type for slot_type, values in SLOT_VALUES.items() for value in values
}


def made_up_question(seed):
    """Generate a question with a slot at most every third word, so each window has distinctive literal text."""
    rng = random.Random(seed)
    words = random_words(rng.randint(10, 45), seed)
    for position in range(0, len(words), 3):
        words[position] = rng.choice(
            [words[position], rng.choice(list(SLOT_TYPE_BY_VALUE))]
        )
    return words


def perturb_question(question, rng):
    """Randomly remap slot values and replace or drop up to four words. The question may stay unchanged."""
    substitutions = {}
    for values in rng.sample(
        list(SLOT_VALUES.values()), rng.randint(0, len(SLOT_VALUES))
    ):
        substitutions |= zip(values, rng.sample(values, len(values)))
    words = [substitutions.get(word, word) for word in question]
    for position in rng.sample(range(len(words)), rng.randint(0, 4)):
        words[position] = rng.choice(
            SLOT_VALUES.get(SLOT_TYPE_BY_VALUE.get(words[position]), ["other", None])
        )
    return ["before", *filter(None, words), "after"]


def iter_windows(words):
    for start in range(len(words) - WINDOW + 1):
        window = words[start : start + WINDOW]
        yield range(start, start + WINDOW), window, [
            SLOT_TYPE_BY_VALUE.get(word, word) for word in window
        ]


def matched_words(text, question):
    pairs = itertools.product(iter_windows(question), iter_windows(text))
    matches = [
        (span, item_words, doc_words)
        for (span, item_words, item_template), (_, doc_words, doc_template) in pairs
        if item_template == doc_template
    ]
    bindings = {
        pair
        for _, item_words, doc_words in matches
        for pair in zip(item_words, doc_words)
        if pair[0] in SLOT_TYPE_BY_VALUE
    }
    names = [
        replacement
        for value, replacement in bindings
        if SLOT_TYPE_BY_VALUE[value] == "name"
    ]
    is_consistent = len(dict(bindings)) == len(bindings) and len(set(names)) == len(
        names
    )
    return len(
        {
            i
            for span, item_words, doc_words in matches
            if is_consistent or item_words == doc_words
            for i in span
        }
    )


def test_perturbed_question_leaks_match_brute_force(spark):
    rng = random.Random(0)
    questions = list(map(made_up_question, range(20)))
    texts = [
        perturb_question(question, rng) for question in questions for _ in range(25)
    ]
    expected = [
        (doc_id, item_id, num_matched)
        for doc_id, text in enumerate(texts)
        for item_id, question in enumerate(questions)
        if (num_matched := matched_words(text, question))
        >= min(LEAST_MATCHED, len(question))
    ]
    items_df = create_df(
        spark, "item_id long, text string", enumerate(map(" ".join, questions))
    )
    leaks_df = find_leaks(create_documents_df(spark, map(" ".join, texts)), items_df)
    assert len(texts) / 4 < len(expected) < len(texts) * 0.9
    assert to_multiset(leaks_df, "doc_id", "item_id", "matched_words") == to_multiset(
        expected
    )
