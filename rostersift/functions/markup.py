"""Parse an HTML page into a flat list of elements, with browser-style error recovery.

This is the only step of page extraction that Spark's built-in functions cannot express. Element
selection, visibility and text extraction are handled by column expressions. The module depends
only on the standard library and is shipped to the executors with the UDF that calls it.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from html import unescape
from html.entities import html5

# Tag categories from the HTML standard's tree construction rules.
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_FORMATTING = set("a b big code em font i nobr s small strike strong tt u".split())
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCKS = _HEADINGS | set(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption
    figure footer form header hgroup hr li main menu nav ol p pre search section summary table
    ul""".split()
)
_TABLE_FRAME = {"table", "tbody", "tfoot", "thead", "tr"}
_TABLE_PARENTS = {"td": _TABLE_FRAME, "th": _TABLE_FRAME, "tr": _TABLE_FRAME - {"tr"}}
_TABLE_PARENTS |= dict.fromkeys(["caption", "tbody", "tfoot", "thead"], {"table"})
_SCOPE = set("applet caption marquee object table td th".split())
_BUTTON_SCOPE = _SCOPE | {"button"}
_SPECIAL = _BLOCKS | _TABLE_FRAME | _BUTTON_SCOPE
_RAW_TEXT = set(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_FOREIGN = {"math", "svg"}
_LINE_BREAKS = {"br", "div", "p"}
# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_ENDS = {
    "button": ({"button"}, _SCOPE),
    "li": ({"li"}, _SPECIAL - {"address", "div", "p"}),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, _SPECIAL - {"address", "div", "p"})),
}

_IN_TAG = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+)[^>=]*+)*+"""
_TOKEN = re.compile(
    rf"""(?:<(?:
        (/?)([a-zA-Z][^\s/>]*+)({_IN_TAG})>                         # a start or end tag
      | !--(?:-?>|.*?(?:--!?>|\Z))                                  # a comment
      | /?[a-zA-Z].*                                                # a tag that the page ends in
      | (?!/\Z)[!?/][^>]*+>?                                        # a declaration
    ))?([^<]*+(?:<(?![a-zA-Z!?]|/.)[^<]*+)*+)                       # and the text after it""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_RAW_MARKS = {
    tag: re.compile(rf"(?ai)<!(?=--)|-->|</?{tag}(?=[\s/>])") for tag in _RAW_TEXT
}
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(?:#\w+;?|([a-zA-Z0-9]++(?:;|(?!=))))", re.ASCII)
# Eight digits already exceed the Unicode range, and int() rejects strings with thousands of digits.
_CHARACTER_NUMBER = re.compile(r"&#0*(\d{1,8})\d*", re.ASCII)


def parse(html: str) -> tuple[bytes, list[tuple[str, dict[str, str]]], list[list[int]]]:
    """Parse any page into its text, distinct start tags and elements, in linear time and space.

    Elements are in document order. Each holds its own index, its start tag index, its parent index
    (or -1), the index after its last descendant, and its start and end byte offsets in the text.
    """
    text, tags, elements = bytearray(), {}, []
    stack = [("", [-1], iter(_DomTree(html).root.children))]
    while stack:
        tag, element, children = stack[-1]
        for child in children:
            if isinstance(child, str):
                text += unescape(child).replace("\n", " ").replace("\0", "").encode()
                continue
            if tag := child[0]:
                tag_index = tags.setdefault(child[:2], len(tags))
                elements.append(
                    element := [len(elements), tag_index, element[0], 0, len(text), 0]
                )
            stack.append((tag, element, iter(child[2])))
            break
        else:
            stack.pop()
            if tag:
                element[3], element[5] = len(elements), len(text) + (
                    tag in _LINE_BREAKS
                )
        if tag in _LINE_BREAKS:
            text += b"\n"
    return (
        bytes(text),
        [(tag, _parse_attributes(markup)) for tag, markup in tags],
        elements,
    )


def _parse_attributes(markup: str) -> dict[str, str]:
    attrs = {}
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(markup):
        value = double_quoted or single_quoted or unquoted
        attrs.setdefault(
            name.lower(), _ENTITY.sub(_decode_entity, value) if "&" in value else value
        )
    return attrs


def _decode_entity(entity: re.Match) -> str:
    """Decode an attribute entity. Names must match in full, so ``?a=1&region=2`` stays intact."""
    return unescape(entity[0]) if entity[1] is None or entity[1] in html5 else entity[0]


class _Open:
    """An entry in the linked stack of open elements. ``depth`` grows upward and is 0 once closed."""

    __slots__ = "tag markup depth below above siblings children content".split()

    def __init__(self, tag: str, markup: str, depth: int):
        self.tag = tag
        self.markup = markup
        self.depth = depth
        self.above = None

    def place(self, parent: "_Open", children: list) -> None:
        """Insert the element into the tree. Misplaced table ``content`` is foster-parented."""
        self.siblings = (
            parent.children if self.tag in _TABLE_PARENTS else parent.content
        )
        self.below, parent.above, self.children = parent, self, children
        self.content = parent.content if self.tag in _TABLE_FRAME else children
        if self.tag == "table":
            self.content = []
            self.siblings.append(("", "", self.content))
        self.siblings.append((self.tag, self.markup, children))


class _DomTree:
    """A page's DOM tree. Each node is either a string or a ``(tag, markup, children)`` tuple."""

    def __init__(self, html: str):
        self.root = self._top = _Open("", "", 0)
        self.root.children = self.root.content = []
        self._by_tag: dict[str, list[_Open]] = defaultdict(list)
        self._interrupted: dict[str, str] = {}
        for is_end, tag, markup, text in self._tokens(
            _CHARACTER_NUMBER.sub(r"&#\1", html)
        ):
            if is_end:
                self._end_tag(tag)
            elif tag:
                self._start_tag(tag, markup)
            if text and not (self._top.tag in _TABLE_FRAME and text.isspace()):
                if self._interrupted:
                    self._resume_formatting()
                self._top.content.append(text)

    def _tokens(self, html: str) -> Iterator[tuple[str, str, str, str]]:
        """Yield each tag with its trailing text, skipping templates and raw text content."""
        position, template_depth = 0, 0
        while position < len(html):
            match = _TOKEN.match(html, position)
            is_end, tag, markup, text = match.groups("")
            position, tag = match.end(), tag.lower()
            if tag in _RAW_TEXT and not is_end and not self._closes_itself(tag, markup):
                position = _find_raw_text_end(html, tag, match.start(4))
                continue
            if tag == "template":
                template_depth = max(template_depth + (-1 if is_end else 1), 0)
                is_end = ""
                tag = ""
            if not template_depth:
                yield is_end, tag, markup, text

    def _closes_itself(self, tag: str, markup: str) -> bool:
        return markup.endswith("/") and bool(
            tag in _FOREIGN or self._find(_FOREIGN, _BLOCKS)
        )

    def _start_tag(self, tag: str, markup: str) -> None:
        if tag == "a":
            self._end_formatting(tag)
        elif tag in _IMPLIED_ENDS:
            self._close(self._find(*_IMPLIED_ENDS[tag]))
        if tag in _BLOCKS:
            if self._by_tag["p"]:
                self._close(self._find(["p"], _BUTTON_SCOPE))
            if tag in _HEADINGS and self._top.tag in _HEADINGS:
                self._close(self._top)
        elif tag in _TABLE_PARENTS:
            if not (parent := self._find(_TABLE_PARENTS[tag], ())):
                return
            self._close(parent.above)
            if parent.tag == "table" and tag in ("tr", "td", "th"):
                self._push("tbody", "")
            if parent.tag != "tr" and tag in ("td", "th"):
                self._push("tr", "")
        elif self._interrupted:
            self._resume_formatting()
        self._push(tag, markup)
        if tag in _VOID or (markup and self._closes_itself(tag, markup)):
            self._close(self._top)

    def _end_tag(self, tag: str) -> None:
        if tag in ("body", "html"):
            return
        if tag == self._top.tag:
            self._close(self._top)
        elif tag in _FORMATTING:
            self._end_formatting(tag)
        elif tag in ("p", "br"):
            self._close(self._find([tag], _BUTTON_SCOPE) or self._push(tag, ""))
        elif tag in _TABLE_PARENTS or tag == "table":
            self._close(self._find([tag], ["table"]))
        else:
            matching_tags = _HEADINGS if tag in _HEADINGS else [tag]
            self._close(
                self._find(matching_tags, _SCOPE if tag in _SPECIAL else _SPECIAL)
            )

    def _end_formatting(self, tag: str) -> None:
        """Close a formatting element, reparenting its open blocks and cloning it into each one.

        This is the HTML standard's adoption agency algorithm, which defines the limits 8 and 3.
        """
        if self._interrupted.pop(tag, None) is not None or not (
            element := self._find([tag], _SCOPE)
        ):
            return
        for _ in range(8):
            intermediate_nodes, block = [], element.above
            while block and block.tag not in _SPECIAL:
                intermediate_nodes.append(block)
                block = block.above
            if not block:
                return self._close(element)
            parent = element.below
            block_children = block.siblings.pop()[2]
            open_child = block.above
            for node in intermediate_nodes:
                if node.tag in _FORMATTING and node in intermediate_nodes[-3:]:
                    node.place(parent, [])
                    parent = node
                else:
                    node.depth = 0
            block.place(parent, [])
            element.place(block, block_children)
            element.depth, element.above = block.depth + 0.5, open_child
            if open_child:
                open_child.below = element
            else:
                self._top = element

    def _resume_formatting(self) -> None:
        """Reopen formatting elements that were implicitly closed with their enclosing block."""
        while self._interrupted:
            self._push(*self._interrupted.popitem())

    def _find(
        self, tags: Collection[str], boundary_tags: Collection[str]
    ) -> _Open | None:
        """Return the innermost open element in ``tags``, unless a boundary tag is open inside it."""
        match = self.root
        for stack in map(self._by_tag.get, tags):
            while stack and not stack[-1].depth:
                stack.pop()
            if stack and stack[-1].depth > match.depth:
                match = stack[-1]
        boundary = match.depth and boundary_tags and self._find(boundary_tags, ())
        return (
            match
            if match.depth and not (boundary and boundary.depth > match.depth)
            else None
        )

    def _push(self, tag: str, markup: str) -> _Open:
        parent, self._top = self._top, _Open(tag, markup, self._top.depth + 1)
        self._top.place(parent, [])
        self._by_tag[tag].append(self._top)
        return self._top

    def _close(self, element: _Open | None) -> None:
        while element and element.depth:
            closed, self._top = self._top, self._top.below
            closed.depth, self._top.above = 0, None
            if closed.tag in _SCOPE:
                self._interrupted.clear()
            elif closed.tag in _FORMATTING and closed is not element:
                self._interrupted[closed.tag] = closed.markup


def _find_raw_text_end(html: str, tag: str, start: int) -> int:
    """Return the end tag's offset. In a script, ``<!--`` then ``<script`` escapes one end tag."""
    escape_level = 0
    for match in _RAW_MARKS[tag].finditer(html, start):
        if match[0].startswith("</"):
            if escape_level < 2:
                return match.start()
            escape_level = 1
        elif match[0] == "-->":
            escape_level = 0
        elif tag == "script":
            escape_level = (
                (escape_level or 1) if match[0] == "<!" else (escape_level and 2)
            )
    return len(html)
