"""HTML column functions: an Arrow UDF that flattens a page, and expressions that query the result.

A parsed page holds its ``text``, its distinct start ``tags`` and its ``elements`` in document order.
Each element is a struct of six integers. ``at`` is its index, its descendants lie between ``at`` and
``stop``, and its text is the byte range from ``text_from`` to ``text_to``. Ancestry, visibility and
text checks are therefore range comparisons, and text is only copied when a result needs it.
"""

import itertools
import operator
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from rostersift.functions import markup
from rostersift.functions.arrays import count_below, bind_once, prefix_scan

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)

ELEMENT_FIELDS = ("at", "tag", "parent", "stop", "text_from", "text_to")
PAGE_SCHEMA = f"""
    text binary, tags array<struct<name: string, attributes: map<string, string>>>,
    elements array<struct<{", ".join(f"{name}: int" for name in ELEMENT_FIELDS)}>>"""

_SPACES = r" \t\f\r"
# Replaces each byte of hidden text so that offsets stay valid. Never occurs in parsed page text.
_MASK_CHAR = "\0"
_DISPLAY_PATTERN = r"(?:^|;)\s*display\s*:\s*([\w-]+)"
_HTML_BATCH_BYTES = 2**20


class Selector(NamedTuple):
    """Matches elements by tag, with optional filters on one attribute, the role and an ancestor.

    The attribute must equal ``equals``, contain ``contains`` or include ``word`` as a
    whitespace-separated token, as in a class list. All three checks are case-sensitive.
    """

    tag: str
    attribute: str | None = None
    equals: str | None = None
    contains: str | None = None
    word: str | None = None
    role: str | None = None
    inside: "Selector | None" = None


def parse_page(html: Column) -> Column:
    """Parse HTML into ``PAGE_SCHEMA``, treating null as empty. Assign the result to its own column."""
    return parse_page_array(html)[0]


def parse_page_array(*html_columns: Column) -> Column:
    """Parse HTML columns into an array of pages in one UDF call, avoiding a Python worker per column."""
    tag_type = pa.struct(
        {"name": pa.string(), "attributes": pa.map_(pa.string(), pa.string())}
    )
    pages_per_row = len(html_columns)

    def parse_to_arrow(pages: list[str]) -> pa.ListArray:
        texts, tags, elements = zip(*map(markup.parse, pages))
        element_values = np.array(list(itertools.chain(*elements)), np.int32)
        fields = np.ascontiguousarray(element_values.reshape(-1, len(ELEMENT_FIELDS)).T)
        offsets = pa.array(
            itertools.accumulate(map(len, elements), initial=0), pa.int32()
        )
        columns = [
            pa.array(texts, pa.binary()),
            pa.array(tags, pa.list_(tag_type)),
            pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(fields, ELEMENT_FIELDS)
            ),
        ]
        page_structs = pa.StructArray.from_arrays(columns, ["text", "tags", "elements"])
        return pa.ListArray.from_arrays(
            np.arange(0, len(pages) + 1, pages_per_row, np.int32), page_structs
        )

    @F.arrow_udf(f"array<struct<{PAGE_SCHEMA}>>")
    def parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            pages, buffered_size = [], 0
            for row_number, row in enumerate(batch, 1):
                pages += (page or "" for page in row.as_py())
                buffered_size += sum(map(len, pages[-pages_per_row:]))
                if buffered_size >= _HTML_BATCH_BYTES or row_number == len(batch):
                    yield parse_to_arrow(pages)
                    pages, buffered_size = [], 0

    # Mark the UDF nondeterministic so the optimizer does not inline it into downstream expressions.
    return parse.asNondeterministic()(F.array(*map(F.make_valid_utf8, html_columns)))


def select(page: Column, selector: Selector) -> Column:
    """Return the elements that match ``selector``, in document order."""

    def matches(tag: Column) -> Column:
        condition = tag["name"] == selector.tag
        if selector.role is not None:
            condition &= tag["attributes"]["role"] == selector.role
        if selector.attribute is None:
            return condition
        value = tag["attributes"][selector.attribute]
        if selector.equals is not None:
            condition &= value == selector.equals
        if selector.word is not None:
            condition &= F.array_contains(F.split(value, r"\s+"), selector.word)
        return condition & value.contains(selector.contains or "")

    matched_elements = _filter_by_tags(page, F.transform(page["tags"], matches))
    if selector.inside is None:
        return matched_elements

    def filter_by_ancestors(ancestors: Column) -> Column:
        def is_descendant(element: Column) -> Column:
            return (
                F.get(ancestors, count_below(ancestors, "at", element["at"]) - 1)[
                    "stop"
                ]
                > element["at"]
            )

        return F.filter(matched_elements, is_descendant)

    return bind_once(_outermost(select(page, selector.inside)), filter_by_ancestors)


def descendants(elements: Column, ancestor: Column) -> Column:
    """Return the descendants of ``ancestor`` among ``elements``, which must be in document order."""
    stop = count_below(elements, "at", ancestor["stop"])
    start = count_below(elements, "at", ancestor["at"] + 1)
    return bind_once(start, lambda offset: F.slice(elements, offset + 1, stop - offset))


def attribute(page: Column, element: Column, name: str) -> Column:
    """Return the decoded value of an element's attribute, or null if it is missing."""
    return F.get(page["tags"], element["tag"])["attributes"][name]


def is_visible(page: Column, element: Column) -> Column:
    """Check that neither the element nor any ancestor is hidden by an attribute or inline style."""

    def hides_element(candidate: Column) -> Column:
        is_ancestor_or_self = (candidate["at"] <= element["at"]) & (
            candidate["stop"] > element["at"]
        )
        return is_ancestor_or_self & _is_hidden_tag(
            F.get(page["tags"], candidate["tag"])
        )

    return element.isNotNull() & ~F.exists(page["elements"], hides_element)


def visible_text(page: Column) -> Column:
    """Return the page text with hidden content masked, preserving byte offsets."""

    def mask_hidden(text: Column, hidden: Column) -> Column:
        def get_end_offset(index: Column) -> Column:
            return F.zeroifnull(F.get(hidden, index)["text_to"])

        def mask_segment(element: Column, index: Column) -> Column:
            mask = F.repeat(
                F.lit(_MASK_CHAR), element["text_to"] - element["text_from"]
            )
            return F.concat(
                _slice_text(text, get_end_offset(index - 1), element["text_from"]), mask
            )

        suffix = _slice_text(text, get_end_offset(F.size(hidden) - 1), F.length(text))
        return F.concat(
            F.array_join(F.transform(hidden, mask_segment), ""), suffix
        ).cast("binary")

    hidden_roots = _outermost(
        _filter_by_tags(page, F.transform(page["tags"], _is_hidden_tag))
    )
    return bind_once(
        page["text"],
        lambda text: bind_once(hidden_roots, lambda hidden: mask_hidden(text, hidden)),
    )


def element_text(text: Column, element: Column) -> Column:
    """Extract an element's text from the page text, with line feeds only at markup line breaks."""
    return F.replace(
        _slice_text(text, element["text_from"], element["text_to"]), F.lit(_MASK_CHAR)
    )


def find_phrase_spans(text: Column, phrase: str) -> Column:
    """Return the byte span (``text_from``, ``text_to``) of each match of ``phrase`` in the page text."""
    pattern = _phrase_pattern(phrase)
    padded = F.concat(F.lit("\n"), text.cast("string"))
    segment_lengths = F.transform(
        F.split(padded, f"(?={pattern})"), lambda segment: F.octet_length(segment)
    )
    matches = F.regexp_extract_all(padded, F.lit(f"(?=({pattern}))"), 1)

    def build_spans(start_offsets: Column) -> Column:
        def build_span(match: Column, index: Column) -> Column:
            start = F.get(start_offsets, index) - 1
            stop = start + F.octet_length(match)
            return F.struct(start.alias("text_from"), stop.alias("text_to"))

        return F.transform(matches, build_span)

    return bind_once(prefix_scan(segment_lengths, operator.add), build_spans)


def nearest_ancestor_containing(
    page: Column, spans: Column, element: Column, max_levels: int
) -> Column:
    """Return the index of the nearest ancestor within ``max_levels`` that contains a span, or -1."""

    def make_state(index: Column, contains_span: Column) -> Column:
        return F.struct(
            index.alias("at"), contains_span.eqNullSafe(True).alias("shows")
        )

    def check_ancestor(ancestor: Column) -> Column:
        first_span = F.get(
            spans, count_below(spans, "text_from", ancestor["text_from"])
        )
        return make_state(ancestor["at"], first_span["text_to"] <= ancestor["text_to"])

    def visit_parent(state: Column, _: Column) -> Column:
        parent = F.get(page["elements"], F.get(page["elements"], state["at"])["parent"])
        is_done = state["shows"] | state["at"].isNull()
        return F.when(is_done, state).otherwise(bind_once(parent, check_ancestor))

    def get_match_index(state: Column) -> Column:
        return F.when(state["shows"], state["at"]).otherwise(-1)

    initial_state = make_state(element["at"], F.lit(False))
    return F.aggregate(
        F.array_repeat(F.lit(0), max_levels),
        initial_state,
        visit_parent,
        get_match_index,
    )


def rendered_text(text: Column) -> Column:
    """Normalize text as a browser does: collapse ASCII whitespace, trim lines and drop empty ones."""
    lines = F.regexp_replace(
        F.regexp_replace(text, f"[{_SPACES}]+", " "), r" ?\n[ \n]*", "\n"
    )
    return F.trim(lines, F.lit(" \n"))


def contains_phrase(text: Column, phrase: str) -> Column:
    """Return whether the text, once rendered, contains the literal phrase, ignoring case."""
    return text.rlike(_phrase_pattern(phrase))


def utf16_length(text: Column) -> Column:
    """Return the length in UTF-16 code units, as a browser reports it (most emoji count as two)."""
    return F.shiftright(F.octet_length(F.encode(text, "UTF-16LE")), 1)


def _filter_by_tags(page: Column, tag_mask: Column) -> Column:
    elements = page["elements"]
    return bind_once(
        tag_mask,
        lambda mask: F.filter(elements, lambda element: F.get(mask, element["tag"])),
    )


def _outermost(elements: Column) -> Column:
    """Drop elements nested inside another element of the array, which must be in document order."""

    def drop_nested(candidates: Column) -> Column:
        def filter_roots(max_stops: Column) -> Column:
            return F.filter(
                candidates,
                lambda x, i: x["at"] >= F.zeroifnull(F.get(max_stops, i - 1)),
            )

        return bind_once(prefix_scan(candidates["stop"], F.greatest), filter_roots)

    return bind_once(elements, drop_nested)


def _is_hidden_tag(tag: Column) -> Column:
    display_values = F.regexp_extract_all(
        F.lower(tag["attributes"]["style"]), F.lit(_DISPLAY_PATTERN), 1
    )
    is_display_none = F.try_element_at(display_values, F.lit(-1)).eqNullSafe("none")
    return tag["attributes"]["hidden"].isNotNull() | is_display_none


def _slice_text(text: Column, start: Column, stop: Column) -> Column:
    # Slice by byte offset, because a character offset requires scanning all preceding text.
    return F.substring(text, start + 1, stop - start).cast("string")


def _phrase_pattern(phrase: str) -> str:
    words = (r"\x00*+".join(map(re.escape, word)) for word in phrase.split())
    return "(?iu:{})".format(rf"\x00*+[{_SPACES}][\x00{_SPACES}]*+".join(words))
