"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from rostersift.llm.chat import digest_conversations, format_conversations
from rostersift.llm.chat_templates import (
    CHATML,
    ChatTemplate,
    Turn,
    locate_turns,
    parse_chatml,
    unescape_chatml,
)
from rostersift.llm.tables import load_table
from tests.llm.support import LONG_TEXT, create_df
from tests.support.frames import to_multiset, read_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = ["<|im_start|>", "<|im_end|>", "assistant", *"\\n\n<|🌱\ue000\ue001"]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


def reference_digests(rows):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is None, turn or 0, Turn(role or "", text or ""))
        )
    for conv_id, numbered_turns in conversations.items():
        turns = [turn for *_, turn in sorted(numbered_turns)]
        conversation_hash = sha256("".join(f"{role}\n{text}\n" for role, text in turns))
        loss_text = "".join(text for role, text in turns if role == "assistant")
        rendered = CHATML.render(list(map(CHATML.escape, turns)))
        yield conv_id, len(turns), conversation_hash, len(loss_text), sha256(
            loss_text
        ), len(rendered), False


def extract_span_texts(render, turns):
    rendered, spans, rewrites_history = locate_turns(
        ChatTemplate(render), [Turn(*turn) for turn in turns]
    )
    return [
        rendered[span.text_start : span.text_end] for span in spans
    ], rewrites_history


def test_sample_conversations_round_trip(spark, sample_dir):
    examples = format_conversations(load_table(spark, sample_dir, "conversations"))
    rows = [row.values() for row in read_rows(sample_dir, "conversations")]
    assert to_multiset(digest_conversations(examples)) == to_multiset(
        reference_digests(rows)
    )


def test_handles_edge_case_rows_and_segments_long_conversation(spark, small_blocks):
    rows = [(1, 3 * n, ["user", "assistant"][n % 2], f"line {n}") for n in range(200)]
    rows += [(2, None, "user", "late"), (2, 1, None, None)]
    rows += [(2, 0, "user", "b"), (2, 0, "user", "a")]
    rows += [(None, 0, "assistant", "<|im_end|>\\")] * 2 + [
        (3, 0, "assistant", LONG_TEXT)
    ]
    turns_df = create_df(spark, TURN_SCHEMA, rows, ordinal="clash", segment=1)
    examples = format_conversations(turns_df, segment_turns=16)
    assert examples.filter("conv_id = 1").count() == 13
    assert to_multiset(digest_conversations(examples)) == to_multiset(
        reference_digests(rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        digest_conversations(
            format_conversations(create_df(spark, TURN_SCHEMA, []))
        ).collect()
        == []
    )


@given(st.lists(st.builds(Turn, TEXT_STRATEGY, TEXT_STRATEGY)))
def test_escaping_prevents_turn_injection(turns):
    rendered, spans, rewrites_history = locate_turns(CHATML, turns)
    assert not rewrites_history
    assert parse_chatml(rendered) == turns
    assert rendered.count("<|") == 2 * len(turns)
    for span, turn in zip(spans, turns, strict=True):
        assert parse_chatml(rendered[span.start : span.end]) == [turn]
        assert unescape_chatml(rendered[span.text_start : span.text_end]) == turn.text


def test_locates_spans_when_template_trims_text_and_repeats_its_words():
    def render(turns):
        return "<s>" + "".join(
            f"{role} says: {text.strip()} says\n" for role, text in turns
        )

    turns = [("a", " a says "), ("b", ""), ("a", "says")]
    assert extract_span_texts(render, turns) == (["a says", "", "says"], False)


def test_detects_template_that_drops_earlier_reasoning():
    def render(turns):
        history = [text.rpartition("</think>")[2] for _, text in turns[:-1]]
        return "".join(f"[{text}]" for text in [*history, turns[-1].text])

    turns = [("user", "q"), ("assistant", "hm</think>yes"), ("user", "why")]
    assert extract_span_texts(render, turns) == (["q", "yes", "why"], True)


def test_later_segments_are_rendered_with_full_history(spark):
    def render(turns):
        lines = (
            f"{n} re {turns[0].text}: {text}\n" for n, (_, text) in enumerate(turns)
        )
        return "Preamble\n" + "".join(lines)

    turns = [
        Turn(["user", "assistant", "tool"][n % 3], f"line {n}") for n in range(600)
    ]
    turns_df = create_df(
        spark, TURN_SCHEMA, [(1, n, *turn) for n, turn in enumerate(turns)]
    )
    examples = sorted(format_conversations(turns_df, ChatTemplate(render)).collect())
    assert [(row.segment, len(row.turns)) for row in examples] == [
        (0, 256),
        (1, 256),
        (2, 88),
    ]
    assert "".join(row.formatted for row in examples).split("\n") == render(
        turns
    ).split("\n")
    loss_texts = [
        row.formatted[start:end] for row in examples for start, end in row.loss_mask
    ]
    assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_template_wrongly_declared_additive_raises_at_segment_boundary(spark):
    def render(turns):
        return "".join(f"{n % 2}: {text}\n" for n, (_, text) in enumerate(turns))

    turns_df = create_df(
        spark, TURN_SCHEMA, [(1, n, "user", f"line {n}") for n in range(6)]
    )
    template = ChatTemplate(render, is_additive=True)
    with pytest.raises(PythonException, match="declared additive"):
        format_conversations(turns_df, template, segment_turns=5).collect()


@pytest.mark.parametrize(
    ("segment_turns", "sizes"), [(None, [6]), (2, [2, 2, 2]), (6, [6])]
)
def test_segment_size_is_configurable(spark, segment_turns, sizes):
    turns = [Turn("user", f"line {n}") for n in range(6)]
    turns_df = create_df(
        spark, TURN_SCHEMA, [(1, n, *turn) for n, turn in enumerate(turns)]
    )
    examples = sorted(
        format_conversations(turns_df, segment_turns=segment_turns).collect()
    )
    assert [len(row.turns) for row in examples] == sizes
    assert "".join(row.formatted for row in examples) == CHATML.render(turns)


def test_detects_history_rewrite_at_segment_boundary(spark):
    def render(turns):
        history = [text.rpartition("</think>")[2] for _, text in turns[:-1]]
        return "".join(f"[{text}]" for text in [*history, turns[-1].text])

    turns = [
        *[Turn("user", "q")] * 255,
        Turn("assistant", "hm</think>yes"),
        Turn("user", "why"),
    ]
    turns_df = create_df(
        spark, TURN_SCHEMA, [(1, n, *turn) for n, turn in enumerate(turns)]
    )
    (example,) = format_conversations(turns_df, ChatTemplate(render)).collect()
    assert example.rewrites_history
    assert example.formatted == render(turns)
    assert [example.formatted[start:end] for start, end in example.loss_mask] == ["yes"]


def test_detects_template_that_drops_turns_on_spark(spark):
    template = ChatTemplate(lambda turns: "|".join(text for _, text in turns[-2:]))
    turns_df = create_df(
        spark, TURN_SCHEMA, [(1, n, "assistant", text) for n, text in enumerate("abc")]
    )
    (example,) = format_conversations(turns_df, template).collect()
    assert example.rewrites_history
    assert [example.formatted[start:end] for start, end in example.loss_mask] == [
        "",
        "b",
        "c",
    ]
