"""Rules for locating elements on the site's pages. Pass custom rules when its markup changes."""

import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from rostersift.functions.arrays import bind_once
from rostersift.functions.html import Selector, select, contains_phrase, element_text


@dataclass(frozen=True)
class Pattern:
    """A selector with an optional case-insensitive phrase that the element's text must contain."""

    selector: Selector
    text: str | None = None

    def first_match(self, page: Column) -> Column:
        """Return the first matching element, or null. Hidden elements and text are included."""
        elements = select(page, self.selector)

        def filter_by_phrase(text: Column) -> Column:
            return F.filter(
                elements,
                lambda elem: contains_phrase(element_text(text, elem), self.text),
            )

        return F.get(
            (
                elements
                if self.text is None
                else bind_once(page["text"], filter_by_phrase)
            ),
            0,
        )


def first_passing_pattern(
    page: Column,
    patterns: Sequence[Pattern],
    predicate: Callable[[Pattern, Column], Column],
) -> Column:
    """Return the 1-based index of the first pattern whose first match passes ``predicate``, or null."""

    def try_pattern(index: int, pattern: Pattern) -> Column:
        match = pattern.first_match(page)
        return bind_once(
            match,
            lambda elem: F.when(elem.isNotNull() & predicate(pattern, elem), index),
        )

    return F.coalesce(
        *itertools.starmap(try_pattern, enumerate(patterns, 1)), F.lit(None).cast("int")
    )


def any_match(page: Column, patterns: Sequence[Pattern]) -> Column:
    """Return whether any pattern matches an element on the page."""
    return first_passing_pattern(page, patterns, lambda *_: F.lit(True)).isNotNull()


_MENU_BUTTON = Selector("button", "class", word="artdeco-dropdown__trigger")


@dataclass(frozen=True)
class PageRules:
    """Extraction rules for result cards and controls. Patterns are listed in fallback order."""

    card: Selector = Selector("div", "data-view-name", equals="people-search-result")
    # A link refers to another person if an ancestor within this many levels contains the phrase.
    excluded_phrase: str = "mutual connection"
    excluded_levels: int = 8
    location_paragraph: int = 3

    next_page: tuple[Pattern, ...] = (
        Pattern(Selector("button", "aria-label", contains="Next")),
        Pattern(Selector("button", "aria-label", contains="next")),
        Pattern(Selector("button"), text="Next"),
        Pattern(Selector("button", "aria-label", contains="Next page")),
    )
    more: tuple[Pattern, ...] = (
        Pattern(_MENU_BUTTON._replace(inside=Selector("main")), text="More"),
        Pattern(
            _MENU_BUTTON._replace(inside=Selector("div", "class", word="ph5")),
            text="More",
        ),
    )
    connect: tuple[Pattern, ...] = (Pattern(Selector("button"), text="Connect"),)
    remove: tuple[Pattern, ...] = (
        Pattern(
            Selector(
                "div", "aria-label", contains="Remove your connection", role="button"
            )
        ),
    )
    signed_in: tuple[Pattern, ...] = (
        Pattern(Selector("nav", "aria-label", equals="Main navigation")),
        Pattern(Selector("header", "data-test-id", equals="global-nav")),
        Pattern(Selector("div", "data-test-id", equals="feed-container")),
        Pattern(Selector("main", role="main")),
    )
    # Redirect targets for signed-out visitors, and paths that require authentication.
    sign_in_paths: tuple[str, ...] = ("/login", "/uas/login")
    member_paths: tuple[str, ...] = ("/feed", "/search")


DEFAULT_RULES = PageRules()
