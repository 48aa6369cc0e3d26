"""Extract cards, links and the Next button from saved search-result pages.

Each page is parsed once, in the task that reads it. Each link is then reduced once to a few numeric
fields, regardless of how many cards enclose it. Pages are deduplicated last, so only the extracted
values are shuffled. The large column expressions are cached per rule set.
"""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersift.functions import html
from rostersift.functions.arrays import count_below, bind_once
from rostersift.functions.html import Selector
from rostersift.functions.http import http_error_message, is_http_error
from rostersift.functions.page_rules import (
    DEFAULT_RULES,
    PageRules,
    Pattern,
    first_passing_pattern,
)
from rostersift.functions.text import collapse_space, location_or_unknown, strip_badge
from rostersift.functions.urls import DEFAULT_SITE, Site, absolute_url
from rostersift.operators.spreading import ensure_min_partitions
from rostersift.schemas import PAGE_KEY

NO_RESULT_AREA = "No main element"
RESULT_COLUMNS = [*PAGE_KEY, "timed_out", "has_next", "error", "profiles"]


def extract_card_links(
    captures: DataFrame, rules: PageRules = DEFAULT_RULES, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Every profile link of every card, marking mutual connections and the card's own link."""
    page = F.col("page")
    card = F.col("card")
    link = F.col("link")

    def build_page_links(text: Column) -> Column:
        def add_text_and_href(link: Column) -> Column:
            link_with_text = link.withField("link_text", _link_text(text, link))
            return link_with_text.withField("href", html.attribute(page, link, "href"))

        return F.transform(
            _extract_profile_links(page, text, rules, site), add_text_and_href
        )

    return (
        _with_parsed_page(captures)
        .withColumn("page_links", bind_once(html.visible_text(page), build_page_links))
        .select(
            *PAGE_KEY,
            "page_links",
            F.posexplode(find_result_cards(page, rules)).alias("nth", "card"),
        )
        .withColumn("links", html.descendants(F.col("page_links"), card))
        .withColumn("own_at", _select_primary_link(F.col("links"), card)["at"])
        .select(
            *PAGE_KEY,
            "nth",
            card,
            "own_at",
            F.posexplode("links").alias("index", "link"),
        )
        .select(
            *PAGE_KEY,
            (F.col("nth") + 1).alias("card_pos"),
            (F.col("index") + 1).alias("link_pos"),
            "link.href",
            "link.link_text",
            _is_mutual(link, card).alias("is_mutual"),
            link["at"].eqNullSafe(F.col("own_at")).alias("chosen"),
        )
        .distinct()
    )


def extract_cards(
    captures: DataFrame, rules: PageRules = DEFAULT_RULES, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Extract the URL, name and location of each card that has a primary link."""
    return (
        _with_parsed_page(captures)
        .select(*PAGE_KEY, F.inline(_extract_profiles(rules, site)))
        .distinct()
    )


def compute_page_stats(
    captures: DataFrame, rules: PageRules = DEFAULT_RULES, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Count the cards found and extracted per page, with an error if it has no result area."""
    counts = _with_parsed_page(captures).select(
        *PAGE_KEY,
        F.array_size(find_result_cards(F.col("page"), rules)).alias("total_containers"),
        F.array_size(_extract_profiles(rules, site)).alias("final_count"),
    )
    error = F.when(F.col("total_containers").isNull(), NO_RESULT_AREA).alias("error")
    return counts.distinct().select(*PAGE_KEY, error, "total_containers", "final_count")


def detect_next_page(
    captures: DataFrame, rules: PageRules = DEFAULT_RULES
) -> DataFrame:
    """Detect whether each page has an enabled Next button, and which pattern matched it."""
    return (
        _with_parsed_page(captures)
        .select(*PAGE_KEY, _match_next_page_pattern(rules).alias("pattern_no"))
        .distinct()
        .select(
            *PAGE_KEY, F.col("pattern_no").isNotNull().alias("has_next"), "pattern_no"
        )
    )


def extract_results(
    captures: DataFrame, rules: PageRules = DEFAULT_RULES, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Convert each capture to a row in the ``page_results`` format, for the crawl operators.

    Pages with a timeout or an HTTP error are not parsed. Duplicates are kept, since those operators
    count each page once. Also supports streaming DataFrames.
    """
    return with_results(captures, rules, site).select(RESULT_COLUMNS)


def with_results(captures: DataFrame, rules: PageRules, site: Site) -> DataFrame:
    """Add the ``extract_results`` columns and the parsed ``page`` to the captures."""
    status = F.col("http_status")
    parsable_html = F.when(F.col("timed_out") | is_http_error(status), None).otherwise(
        F.col("html")
    )
    error = F.when(
        is_http_error(status), http_error_message(status, F.col("url"))
    ).when(F.col("profiles").isNull(), NO_RESULT_AREA)
    return (
        _with_parsed_page(captures.withColumn("html", parsable_html))
        .withColumn("profiles", _extract_profiles(rules, site))
        .withColumns(
            {"has_next": _match_next_page_pattern(rules).isNotNull(), "error": error}
        )
    )


def find_result_cards(page: Column, rules: PageRules) -> Column:
    """Return the cards in the page's first ``main`` element, or null if there is no ``main``."""

    def find_cards_in(main: Column) -> Column:
        cards = bind_once(
            html.select(page, rules.card),
            lambda matches: html.descendants(matches, main),
        )
        return F.when(main.isNotNull(), cards)

    return bind_once(F.get(html.select(page, Selector("main")), 0), find_cards_in)


def _with_parsed_page(captures: DataFrame) -> DataFrame:
    return ensure_min_partitions(captures).withColumn(
        "page", html.parse_page(F.col("html"))
    )


def _extract_profile_links(
    page: Column, text: Column, rules: PageRules, site: Site
) -> Column:
    """Extract the page's profile links as comparable structs.

    The link with the longer text compares greater, with ties going to the earlier link.
    ``mutual_block`` is the position of the nearest ancestor that contains the excluded phrase.
    """
    anchors = html.select(page, Selector("a", "href", contains=site.profile_marker))

    def build_links(phrase_spans: Column) -> Column:
        def build_link_struct(link: Column) -> Column:
            mutual_block = html.nearest_ancestor_containing(
                page, phrase_spans, link, rules.excluded_levels
            )
            return F.struct(
                html.utf16_length(_link_text(text, link)).alias("length"),
                (-link["at"]).alias("earliness"),
                mutual_block.alias("mutual_block"),
                *(
                    link[name].alias(name)
                    for name in ("at", "tag", "text_from", "text_to")
                ),
            )

        return F.transform(anchors, build_link_struct)

    return bind_once(html.find_phrase_spans(text, rules.excluded_phrase), build_links)


def _link_text(text: Column, link: Column) -> Column:
    return html.rendered_text(html.element_text(text, link))


def _is_mutual(link: Column, card: Column) -> Column:
    # Both are ancestors of the link, so the one that starts later is nested inside the other.
    return link["mutual_block"] > card["at"]


def _select_primary_link(links: Column, card: Column) -> Column:
    """Of a card's links that are not to mutual connections, the first with the longest text."""
    return F.array_max(F.filter(links, lambda link: ~_is_mutual(link, card)))


@functools.cache
def _extract_profiles(rules: PageRules, site: Site) -> Column:
    """Extract a profile per card with a primary link, in page order; null without a result area."""
    page = F.col("page")

    def index_page(text: Column) -> Column:
        return F.struct(
            text.alias("text"),
            _extract_profile_links(page, text, rules, site).alias("links"),
            html.select(page, Selector("p")).alias("paragraphs"),
        )

    def parse_cards(index: Column) -> Column:
        text = index["text"]
        links = index["links"]
        paragraphs = index["paragraphs"]

        def parse_card(card: Column, card_index: Column) -> Column:
            def extract_location(paragraph: Column) -> Column:
                raw_location = F.when(
                    paragraph["at"] < card["stop"], html.element_text(text, paragraph)
                )
                return bind_once(collapse_space(raw_location), location_or_unknown)

            def build_profile(link: Column) -> Column:
                offset = count_below(paragraphs, "at", card["at"] + 1)
                paragraph = F.get(paragraphs, offset + (rules.location_paragraph - 1))
                profile = F.struct(
                    (card_index + 1).alias("card_pos"),
                    absolute_url(html.attribute(page, link, "href"), site).alias("url"),
                    strip_badge(_link_text(text, link)).alias("name"),
                    bind_once(paragraph, extract_location).alias("location"),
                )
                return F.when(link.isNotNull(), profile)

            return bind_once(
                _select_primary_link(html.descendants(links, card), card), build_profile
            )

        return F.array_compact(F.transform(find_result_cards(page, rules), parse_card))

    return bind_once(bind_once(html.visible_text(page), index_page), parse_cards)


@functools.cache
def _match_next_page_pattern(rules: PageRules) -> Column:
    """Return the number of the first pattern whose first match is enabled, or null."""

    def is_enabled(_: Pattern, button: Column) -> Column:
        return html.attribute(F.col("page"), button, "disabled").isNull()

    return first_passing_pattern(F.col("page"), rules.next_page, is_enabled)
