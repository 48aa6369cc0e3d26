"""Tests for saved page parsing: synthetic HTML cases and full-table checks against a reference."""

from collections import Counter
from dataclasses import replace
from itertools import count

import pytest
from pyspark.sql import functions as F

from rostersift.functions.html import Selector, parse_page
from rostersift.functions.page_rules import DEFAULT_RULES, Pattern
from rostersift.functions.urls import Site
from rostersift.operators import profile_pages, search_pages
from rostersift.plans import pages, streams
from tests.support import plain_html
from tests.support.frames import ORIGIN, to_multiset, read_rows, table

CARD_OPEN_TAG = '<div data-view-name="people-search-result">'
MUTUAL_CONNECTION_HTML = '<div><a href="/in/friend">A friend with a long name</a> is a mutual connection</div>'


@pytest.fixture
def captures(data_dir):
    """Return distinct captures keyed by (crawl_id, page_no), with the parsed HTML in ``page``."""
    return {
        (row["crawl_id"], row["page_no"]): row | {"page": plain_html.parse(row["html"])}
        for row in read_rows(data_dir, "captures")
    }


@pytest.fixture
def visits(data_dir):
    rows = read_rows(data_dir, "profile_pages")
    return [row | {"page": plain_html.parse(row["html"])} for row in rows]


def has_http_error(row):
    return (row["http_status"] or 0) >= 400


def reference_profiles(capture):
    if capture is None or capture["timed_out"] or has_http_error(capture):
        return []
    return [
        (url, name.split("\n")[0].strip(), location)
        for _, url, name, location in plain_html.extract_profiles(capture["page"])
        if "/in/" in url and url.startswith("http")
    ]


def stop_reason(crawl, page_no, capture):
    if (max_pages := crawl["max_pages"]) is None:
        max_pages = 2 if crawl["dry_run"] else 100
    if capture is None:
        return "missing_page"
    reasons = {
        "timeout": capture["timed_out"],
        "error": has_http_error(capture)
        or plain_html.find_result_cards(capture["page"]) is None,
        "empty": not reference_profiles(capture),
        "cap": page_no >= max_pages,
        "last_page": not plain_html.match_next_page_pattern(capture["page"]),
    }
    return next((reason for reason, applies in reasons.items() if applies), None)


def test_extract_cards_selects_primary_profile_link(spark):
    card_bodies = [
        f'<p><a href="/in/ann?x=1">Ann • 1st</a><p>Boss<p> Oslo,&nbsp;\nNO </p>{MUTUAL_CONNECTION_HTML}',
        f'<div><a href="/in/bo">Bo</a>{MUTUAL_CONNECTION_HTML}</div>',
        '<a href="/in/cy">Cy</a><a href="/in/di">Di</a> 2 mutual connections',
        '<a href="/in/abc">abc</a><a href="/in/sprout">🌱🌱</a><p></p><p></p><p> </p>',
        '<a href="/company/acme">Acme</a>',
    ]
    html = (
        "<main>"
        + "".join(f"{CARD_OPEN_TAG}{body}</div>" for body in card_bodies)
        + "</main>"
    )
    cards_df = search_pages.extract_cards(table(spark, "captures", {"html": html}))
    assert to_multiset(cards_df, "card_pos", "url", "name", "location") == to_multiset(
        [
            (1, f"{ORIGIN}/in/ann", "Ann", "Oslo, NO"),
            (3, f"{ORIGIN}/in/cy", "Cy", "Unknown"),
            (4, f"{ORIGIN}/in/sprout", "🌱🌱", "Unknown"),
        ]
    )


def unclosed_cards(count):
    """Build a page whose cards lack a closing tag, so each card nests inside the previous one."""
    template = f'{CARD_OPEN_TAG}<div><p><a href="/in/{{0}}">Name {{0:05}}</a><p>Boss<p>Town {{0}}</div>{MUTUAL_CONNECTION_HTML}'
    return "<main>" + "".join(map(template.format, range(count)))


def test_extracts_all_unclosed_cards(spark):
    cards_df = search_pages.extract_cards(
        table(spark, "captures", {"html": unclosed_cards(500)})
    )
    expected = (
        (n + 1, f"{ORIGIN}/in/{n}", f"Name {n:05}", f"Town {n}") for n in range(500)
    )
    assert to_multiset(cards_df, "card_pos", "url", "name", "location") == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    "page_of",
    [
        unclosed_cards,
        lambda count: f"<main>{CARD_OPEN_TAG}<div>{MUTUAL_CONNECTION_HTML * count}",
        lambda count: f'<main>{CARD_OPEN_TAG}<p><a href="/in/{"long" * count}">'
        + "<p>again" * count,
    ],
    ids=["unclosed cards", "links in one wrapper", "a link that is reopened"],
)
def test_parsed_page_size_scales_at_most_linearly_with_html(spark, page_of):
    captures_df = table(
        spark, "captures", *({"html": page_of(count)} for count in (500, 4000))
    )
    parsed = captures_df.select(F.length("html"), parse_page(F.col("html"))).toArrow()
    small_ratio, large_ratio = (
        parsed[1].take([i]).nbytes / parsed[0][i].as_py() for i in range(2)
    )
    assert large_ratio < 1.05 * small_ratio


def test_is_mutual_requires_full_visible_phrase_in_nearby_ancestor(spark):
    link = '<a href="/in/a">A</a>'
    expected_flags = {
        f"<div>{link} 2 MU<b>TUAL\n con</b><i hidden>é</i>nections</div>": True,
        f"<div>🌱 mutual <i hidden>x</i> connection {'<span>' * 7}{link}</div>": True,
        f"<div>mutual connection {'<span>' * 8}{link}</div>": False,
        f"<div>{link}<i hidden>mutual connection</i></div>": False,
        f"<div>{link} mutual<i hidden> </i>connection</div>": False,
        f"<div>{link} mutual<br>connection</div>": False,
        f"m<span>utual connection {link} mutual connectio</span>n": False,
    }
    html = "<main>" + "".join(f"{CARD_OPEN_TAG}{body}</div>" for body in expected_flags)
    links_df = search_pages.extract_card_links(table(spark, "captures", {"html": html}))
    assert to_multiset(links_df, "card_pos", "is_mutual") == to_multiset(
        enumerate(expected_flags.values(), 1)
    )


def test_nested_cards_classify_shared_links_independently(spark):
    html = f'{unclosed_cards(12)}{CARD_OPEN_TAG}<a href="/in/last">Last</a> mutual connection'
    expected = (
        (card_pos, *link)
        for card_pos, card in enumerate(
            plain_html.find_result_cards(plain_html.parse(html)), 1
        )
        for link in plain_html.extract_profile_links(card)
    )
    links_df = search_pages.extract_card_links(table(spark, "captures", {"html": html}))
    assert to_multiset(links_df.drop("crawl_id", "page_no", "link_pos")) == to_multiset(
        expected
    )


def test_invalid_utf8_does_not_fail_parsing(spark):
    corrupted = f'<main>{CARD_OPEN_TAG}<a href="/in/a">A'.encode() + b"\xff"
    captures_df = table(spark, "captures", {}).withColumn(
        "html", F.lit(corrupted).cast("string")
    )
    assert to_multiset(search_pages.extract_cards(captures_df), "name") == to_multiset(
        [("A\ufffd",)]
    )


def test_card_rules_and_site_are_configurable(spark):
    rules = replace(
        DEFAULT_RULES, card=Selector("li", "class", word="hit"), excluded_phrase="knows"
    )
    html = '<main><li class="big hit"><a href="/u/a">Al</a><i><a href="/u/b">Bobby</a> knows</i>'
    captures_df = table(spark, "captures", {"html": html})
    cards_df = search_pages.extract_cards(
        captures_df, rules, Site("https://people.test", "/u/")
    )
    assert to_multiset(cards_df, "url", "name") == to_multiset(
        [("https://people.test/u/a", "Al")]
    )


def test_control_patterns_are_configurable(spark):
    rules = replace(
        DEFAULT_RULES, more=(*DEFAULT_RULES.more, Pattern(Selector("summary"), "Mehr"))
    )
    visits_df = table(spark, "profile_pages", {"html": "<summary>mehr</summary>"})
    assert not profile_pages.with_controls(visits_df).first().more_visible
    assert profile_pages.with_controls(visits_df, rules).first().more_visible


def test_cards_match_reference(spark, data_dir, captures):
    expected = [
        (*key, *profile)
        for key, row in captures.items()
        for profile in plain_html.extract_profiles(row["page"])
    ]
    assert to_multiset(pages.search_page_cards(spark, data_dir)) == to_multiset(
        expected
    )


def test_links_match_reference(spark, data_dir, captures):
    expected = [
        (*key, card_pos, link_pos, *link)
        for key, row in captures.items()
        for card_pos, card in enumerate(
            plain_html.find_result_cards(row["page"]) or [], 1
        )
        for link_pos, link in enumerate(plain_html.extract_profile_links(card), 1)
    ]
    assert to_multiset(pages.card_links(spark, data_dir)) == to_multiset(expected)


def test_page_stats_match_reference(spark, data_dir, captures):
    def reference_stats(page):
        if (cards := plain_html.find_result_cards(page)) is None:
            return "No main element", None, None
        return None, len(cards), len(list(plain_html.extract_profiles(page)))

    expected = [(*key, *reference_stats(row["page"])) for key, row in captures.items()]
    assert to_multiset(pages.search_page_stats(spark, data_dir)) == to_multiset(
        expected
    )


def test_next_page_flags_match_reference(spark, data_dir, captures):
    matches = {
        key: plain_html.match_next_page_pattern(row["page"])
        for key, row in captures.items()
    }
    expected = [
        (*key, pattern_no is not None, pattern_no)
        for key, pattern_no in matches.items()
    ]
    assert to_multiset(pages.next_page_flags(spark, data_dir)) == to_multiset(expected)


def test_controls_match_reference(spark, data_dir, visits):
    expected = [
        (row["visit_id"], *plain_html.detect_controls(row["page"])) for row in visits
    ]
    assert to_multiset(pages.profile_page_controls(spark, data_dir)) == to_multiset(
        expected
    )


def test_signed_in_flags_match_reference(spark, data_dir, captures, visits):
    expected = [
        ("search", *key, plain_html.signed_in(row["page"], row["url"]))
        for key, row in captures.items()
    ] + [
        (
            "profile",
            row["visit_id"],
            0,
            plain_html.signed_in(row["page"], row["final_url"] or ""),
        )
        for row in visits
    ]
    assert to_multiset(pages.signed_in_flags(spark, data_dir)) == to_multiset(expected)


def test_selector_health_matches_reference(spark, data_dir, captures, visits):
    results = [
        ("search", row, plain_html.find_result_cards(row["page"]))
        for row in captures.values()
    ]
    results += [
        ("profile", row, any(plain_html.detect_controls(row["page"])[:2]))
        for row in visits
    ]
    total, matched = Counter(), Counter()
    for source, row, recognized in results:
        if row["html"] is not None and not has_http_error(row):
            total[source, row["captured_at"].date()] += 1
            matched[source, row["captured_at"].date()] += bool(recognized)
    expected = [
        (*key, total[key], matched[key], matched[key] / total[key]) for key in total
    ]
    assert to_multiset(pages.selector_health(spark, data_dir)) == to_multiset(expected)


def test_profile_check_matches_reference(spark, data_dir, visits):
    def reference_outcome(row):
        has_more, has_connect, has_remove = plain_html.detect_controls(row["page"])
        has_more_after, has_connect_after, _ = plain_html.detect_controls(
            plain_html.parse(row["html_after"])
        )
        if has_http_error(row):
            return None, None, None
        if not has_more and has_connect:
            return "not_connected", False, "Already not connected"
        if not has_more:
            return "unknown", False, "Could not determine connection status"
        if not has_remove:
            return "connected", False, "Could not find 'Remove connection' option"
        if row["dry_run"]:
            message = (
                "[DRY RUN] Successfully found all selectors - would remove connection"
            )
            return "connected", True, message
        if row["html_after"] is not None and (has_connect_after or not has_more_after):
            return "connected", True, "Successfully removed"
        return "connected", False, "Removal verification failed"

    expected = [
        (row["visit_id"], row["url"], *reference_outcome(row)) for row in visits
    ]
    assert to_multiset(pages.profile_check_job(spark, data_dir)) == to_multiset(
        expected
    )


def test_extraction_reads_each_crawl_until_stop_condition(spark, data_dir, captures):
    expected = []
    for crawl in read_rows(data_dir, "crawls"):
        crawl_id, rows_by_url = crawl["crawl_id"], {}
        for page_no in count(1):
            capture = captures.get((crawl_id, page_no))
            profiles = reference_profiles(capture)
            for url, name, location in profiles:
                rows_by_url.setdefault(
                    url, (crawl_id, url, name, location, page_no, len(rows_by_url) + 1)
                )
            if stop_reason(crawl, page_no, capture):
                break
        expected += rows_by_url.values()
    assert to_multiset(pages.search_extraction_job(spark, data_dir)) == to_multiset(
        expected
    )


def test_saved_crawl_stops_match_reference(spark, data_dir, captures):
    saved_crawl_ids = {crawl_id for crawl_id, _ in captures}
    expected = []
    for crawl in (
        row
        for row in read_rows(data_dir, "crawls")
        if row["crawl_id"] in saved_crawl_ids
    ):
        for page_no in count(1):
            if reason := stop_reason(
                crawl, page_no, captures.get((crawl["crawl_id"], page_no))
            ):
                pages_read = page_no if reason in ("cap", "last_page") else page_no - 1
                expected.append((crawl["crawl_id"], reason, pages_read))
                break
    stops_df = pages.saved_crawl_stops(spark, data_dir)
    assert to_multiset(
        stops_df, "crawl_id", "stop_reason", "pages_read"
    ) == to_multiset(expected)


def test_streaming_extraction_ignores_stop_conditions_and_page_caps(
    spark, data_dir, captures
):
    expected = {}
    for (crawl_id, page_no), capture in sorted(captures.items()):
        for url, name, location in reference_profiles(capture):
            expected.setdefault(
                (crawl_id, url), (crawl_id, url, page_no, name, location)
            )
    assert to_multiset(streams.stream_page_extraction(spark, data_dir)) == to_multiset(
        expected.values()
    )
