"""Reference HTML extraction built on ``html.parser``, used to verify the library's output."""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

from tests.support.frames import ORIGIN


@dataclass(eq=False)
class Node:
    tag: str
    attributes: dict
    parent: "Node | None"
    children: list = field(default_factory=list)

    def __getitem__(self, attribute):
        return self.attributes.get(attribute) or ""

    def find(self, tag):
        nodes = (child for child in self.children if isinstance(child, Node))
        return [
            match
            for node in nodes
            for match in [node] * (node.tag == tag) + node.find(tag)
        ]

    def ancestors(self):
        return [self.parent, *self.parent.ancestors()] if self.parent else []

    def visible(self):
        return not any(
            "hidden" in node.attributes
            or "display:none" in node["style"].lower().replace(" ", "")
            for node in [self, *self.ancestors()]
        )

    def all_text(self):
        return "".join(
            child if isinstance(child, str) else child.all_text()
            for child in self.children
        )

    def text(self):
        lines = (
            re.sub(r"[ \t\n\f\r]+", " ", line).strip(" ")
            for line in self._shown().split("\0")
        )
        return "\n".join(filter(None, lines))

    def _shown(self):
        if not self.visible() or self.tag in ("script", "style"):
            return ""
        inner_text = "".join(
            child if isinstance(child, str) else child._shown()
            for child in self.children
        )
        return f"\0{inner_text}\0" if self.tag in ("br", "p", "div") else inner_text


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node("", {}, None)

    def handle_starttag(self, tag, attrs):
        if (
            tag in ("p", "div", "ul", "section", "footer", "main")
            and self.current.tag == "p"
        ):
            self.current = self.current.parent
        node = Node(tag, dict(attrs), self.current)
        self.current.children.append(node)
        if tag not in ("br", "img", "meta", "input"):
            self.current = node

    def handle_endtag(self, tag):
        for node in [self.current, *self.current.ancestors()]:
            if node.tag == tag:
                self.current = node.parent
                return

    def handle_data(self, data):
        self.current.children.append(data)


def parse(html):
    builder = _TreeBuilder()
    builder.feed(re.sub(r"<[/!]?[-a-zA-Z][^>]*\Z|<!\Z", "", html or ""))
    builder.close()
    return builder.root


def find_result_cards(page):
    """Return the result cards in the first ``<main>``, or None if that element is missing."""
    for main in page.find("main"):
        return [
            div
            for div in main.find("div")
            if div["data-view-name"] == "people-search-result"
        ]
    return None


def extract_profile_links(card):
    """Return ``(href, text, is_mutual, is_selected)`` for each profile link in the card."""
    anchors = [anchor for anchor in card.find("a") if "/in/" in anchor["href"]]

    def is_mutual(anchor):
        nearest_ancestors = anchor.ancestors()[: anchor.ancestors().index(card)][:8]
        return any(
            "mutual connection" in node.text().lower() for node in nearest_ancestors
        )

    candidates = [anchor for anchor in anchors if not is_mutual(anchor)]
    selected = max(
        candidates, key=lambda anchor: len(anchor.text().encode("utf-16")), default=None
    )
    return [
        (anchor["href"], anchor.text(), is_mutual(anchor), anchor is selected)
        for anchor in anchors
    ]


def extract_profiles(page):
    """Yield the position, URL, name and location of each card with a non-mutual profile link."""
    for position, card in enumerate(find_result_cards(page) or [], 1):
        for href, text, _, is_selected in extract_profile_links(card):
            if is_selected:
                url = (ORIGIN if href.startswith("/") else "") + href.split("?")[0]
                raw_location = "".join(
                    paragraph.text() for paragraph in card.find("p")[2:3]
                )
                location = " ".join(raw_location.split()) or "Unknown"
                yield position, url, text.split("•")[0].strip(), location


def match_next_page_pattern(page):
    predicates = [
        lambda button: "Next" in button["aria-label"],
        lambda button: "next" in button["aria-label"],
        lambda button: "next" in button.all_text().lower(),
        lambda button: "Next page" in button["aria-label"],
    ]
    for pattern_no, predicate in enumerate(predicates, 1):
        matches = list(filter(predicate, page.find("button")))
        if matches and "disabled" not in matches[0].attributes:
            return pattern_no
    return None


def detect_controls(page):
    """Return whether the More button is visible, Connect is visible and Remove is present."""

    def is_first_more_button_visible(containers):
        buttons = [
            button
            for container in containers
            for button in container.find("button")
            if "artdeco-dropdown__trigger" in button["class"].split()
            and "more" in button.all_text().lower()
        ]
        return bool(buttons) and buttons[0].visible()

    divs = page.find("div")
    connect_buttons = [
        button
        for button in page.find("button")
        if "connect" in button.all_text().lower()
    ]
    return (
        is_first_more_button_visible(page.find("main"))
        or is_first_more_button_visible(
            div for div in divs if "ph5" in div["class"].split()
        ),
        bool(connect_buttons)
        and connect_buttons[0].visible()
        and "Connect" in connect_buttons[0].all_text(),
        any(
            d["role"] == "button" and "Remove your connection" in d["aria-label"]
            for d in divs
        ),
    )


def signed_in(page, url):
    markers = [
        ("nav", "aria-label", "Main navigation"),
        ("header", "data-test-id", "global-nav"),
        ("div", "data-test-id", "feed-container"),
        ("main", "role", "main"),
    ]
    if re.search(r"example\.com/(uas/)?login", url):
        return False
    if any(
        node[name] == value for tag, name, value in markers for node in page.find(tag)
    ):
        return True
    is_profile_url = "example.com/in/" in url and "login" not in url
    return is_profile_url or bool(re.search(r"example\.com/(feed|search)", url))
