"""Chat templates and helpers that locate each turn using only the rendered output."""

import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

# ChatML special tokens.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Two private-use characters. Diffing their renderings locates a turn's text.
_PROBE_CHARS = ""
_CHATML_TURN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


class Span(NamedTuple):
    """Code point offsets of a turn and its text in the rendered output. Ends are exclusive."""

    start: int
    text_start: int
    text_end: int
    end: int


@dataclass(frozen=True)
class ChatTemplate:
    """Rendering and escaping rules for a chat format.

    ``render`` can be any function of the turns so far. ``escape`` is applied once to each turn
    before rendering.

    ``is_additive`` declares that ``render(a + b) == render(a) + render(b)`` for any turns, so a
    long conversation can be rendered in separate segments. ``check_segment_boundary`` checks this.
    """

    render: Callable[[Sequence[Turn]], str]
    escape: Callable[[Turn], Turn] = lambda turn: turn
    is_additive: bool = False


def locate_turns(
    template: ChatTemplate, turns: Sequence[Turn]
) -> tuple[str, list[Span], bool]:
    """Return the rendered text, each turn's span, and whether the template rewrites history.

    Renders every prefix of the turns. A turn's span is what it appends to the previous output. If a
    turn modifies that output instead, earlier spans are invalid. Each text is then located in the
    final output, and its span covers only the text, or is empty if the template dropped it.
    """
    turns = [template.escape(turn) for turn in turns]
    previous, spans = "", []
    for index in range(len(turns)):
        prefix = turns[: index + 1]
        rendered = template.render(prefix)
        if not rendered.startswith(previous):
            final = template.render(turns)
            text_spans = (
                _find_text_span(template, turns, i, final, 0) for i in range(len(turns))
            )
            return (
                final,
                [Span(start, start, end, end) for start, end in text_spans],
                True,
            )
        text_span = _find_text_span(template, prefix, index, rendered, len(previous))
        spans.append(Span(len(previous), *text_span, len(rendered)))
        previous = rendered
    return previous, spans, False


def check_segment_boundary(
    template: ChatTemplate, before: Sequence[Turn], after: Sequence[Turn]
) -> None:
    """Raise ``ValueError`` unless adjacent turn lists render the same together and separately."""
    before, after = (
        [template.escape(turn) for turn in turns] for turns in (before, after)
    )
    if template.render(before + after) != template.render(before) + template.render(
        after
    ):
        raise ValueError(
            "The template is declared additive, but renders turns differently behind earlier ones. "
            "Set is_additive=False, so that it sees every true prefix."
        )


def parse_chatml(rendered: str) -> list[Turn]:
    """Parse ``CHATML`` output back into the original turns."""
    return [
        Turn(*map(unescape_chatml, parts)) for parts in _CHATML_TURN.findall(rendered)
    ]


def unescape_chatml(escaped: str) -> str:
    """Reverse the ``CHATML`` escaping of a role or text."""
    return re.sub(
        r"\\(.)", lambda match: "\n" if match[1] == "n" else match[1], escaped
    )


def _find_text_span(
    template: ChatTemplate,
    turns: list[Turn],
    index: int,
    rendered: str,
    search_start: int,
) -> tuple[int, int]:
    """Locate a turn's text by substituting probe characters and diffing the rendered output."""
    before = turns[:index]
    role = turns[index].role
    after = turns[index + 1 :]
    variants = [
        template.render([*before, Turn(role, probe), *after])[search_start:]
        for probe in _PROBE_CHARS
    ]
    if variants[0] == variants[1]:
        return search_start, search_start
    variants.append(rendered[search_start:])
    prefix_len = len(os.path.commonprefix(variants))
    suffix_len = len(
        os.path.commonprefix([variant[prefix_len:][::-1] for variant in variants])
    )
    return search_start + prefix_len, len(rendered) - suffix_len


def _render_chatml(turns: Sequence[Turn]) -> str:
    return "".join([f"{TURN_START}{role}\n{text}{TURN_END}\n" for role, text in turns])


def _escape_chatml(turn: Turn) -> Turn:
    """Insert a backslash into every ``<|`` to prevent special token injection."""
    role, text = (part.replace("\\", "\\\\").replace("<|", "<\\|") for part in turn)
    return Turn(role.replace("\n", "\\n"), text)


CHATML = ChatTemplate(_render_chatml, _escape_chatml, is_additive=True)
