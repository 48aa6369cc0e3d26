"""HTML parser tests using synthetic markup, most of it intentionally malformed."""

import time

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rostersift.functions.arrays import bind_once
from rostersift.functions.html import parse_page, visible_text, element_text
from rostersift.functions.markup import parse

# Each case is (HTML, tag name, text a browser renders for each element with that tag).
CASES = [
    ("<P>a<p>b<div>c</div>d", "p", ["a", "b"]),
    ("<p>a<div>b</div></p>", "p", ["a", ""]),
    ("<p>a<button><p>b</button>c", "p", ["a b c", "b"]),
    ("<div><p>a</div>b", "p", ["a"]),
    ("<div>a</span></li>b</div>c", "div", ["ab"]),
    ("<span><div>a</span>b</div>", "div", ["ab"]),
    ("<div/>a</div>", "div", ["a"]),
    ("<body><div>a</body></html>b", "div", ["ab"]),
    ("<ul><li><div>a<li>b<ul><li>c</ul></ul>", "li", ["a", "bc", "c"]),
    ("<table><tr><td>a<td><div>b<tr><td>c</table>d", "td", ["a", "b", "c"]),
    ("<button>a<button>b", "button", ["a", "b"]),
    ("<h1>a</h2>b", "h1", ["a"]),
    ("<p>a<br>b</br>c<img>d", "p", ["a b cd"]),
    ("<a>1<a>2</a>3", "a", ["1", "2"]),
    ("<p><a>1<p>2</a>3", "a", ["1", "2"]),
    ("<a>1<p>2</a>3</p>", "a", ["1", "2"]),
    ("<a>1<p>2</a>3</p>", "p", ["23"]),
    ("<a><div><p>1<p>2</div></a>3", "a", ["1 2"]),
    ("<p>1 < 2 &amp; 3 &gt; 2&#33;", "p", ["1 < 2 & 3 > 2!"]),
    ("<p>a<!-- <p>b -->c<!-->d<?php ?>e", "p", ["acde"]),
    ("<p>a<SCRIPT>'<p>b</p>'</script >c<style>p{}</style>", "p", ["ac"]),
    ("<template><p>a</p></template>", "p", []),
    ("<template><template></template><p>a</p></template><p>b", "p", ["b"]),
    ("<template><script></template></script><p>a</template><p>b", "p", ["b"]),
    ("<script/><p>a</script><p>b", "p", ["b"]),
    ("<xmp><p>a</xmp><noframes><p>b</noframes><noembed><p>c</noembed><p>d", "p", ["d"]),
    ("<svg><title /></svg><p>a", "p", ["a"]),
    ('<svg><style type="text/css"/></svg><p>a', "p", ["a"]),
    ("<p><svg hidden/>a<math><mi hidden/>b</math>", "p", ["ab"]),
    ("<svg></svg><title/><p>a", "p", []),
    ("<div>a<td>b</div><div>c<tr></div>", "div", ["ab", "c"]),
    ("<table><tr><td><a>1</a></td></tr><a>2</a></table><a>3", "a", ["2", "1", "3"]),
    ('<p title="a>b" x=y/>c', "p", ["c"]),
    ('<p>a<a href="/in/cut>b', "p", ["a"]),
    ("<p>a<!-- cut", "p", ["a"]),
    ("<p>a</", "p", ["a</"]),
    ("<p>a<script>cut", "p", ["a"]),
    ("<p>a<b hidden>b<i>c</i></b>d", "p", ["ad"]),
    ('<p>a<b aria-hidden="true" class="hidden">b</b>', "p", ["ab"]),
    ("<p>a<b style='DISPLAY : None !important'>b</b>", "p", ["a"]),
    (
        "<p>a<b style='display:none;display:block'>b</b><i style='border:none'>c",
        "p",
        ["abc"],
    ),
    ("<div hidden><p>a</p></div>", "p", [""]),
    ("<h2 hidden>x<h3><a>Ann</a></h3>", "a", ["Ann"]),
    ("<script><!--<script></script><p>a</p>--></script><p>b", "p", ["b"]),
    ("<script><!--<script>--></script><p>a", "p", ["a"]),
    ("<script><!--><script></script><p>a", "p", ["a"]),
    ("<script><!--</script><p>a", "p", ["a"]),
    ("<style><!--<style></style><p>a", "p", ["a"]),
    (f"<a>{'<span>' * 1000}Ann</a> Sales lead", "a", ["Ann"]),
    (f"<a>{'<span>' * 1000}<div>Ann</a> Sales lead", "a", ["", "Ann"]),
    ("<b><a>1<div>2</b>3</a>4</div>", "a", ["1", "", "23"]),
    ("<b><a>1</b>2</a>3", "a", ["1", "2"]),
    ("<div><table>a<tr><td>b</td>c</table>d", "div", ["acbd"]),
    (
        "<p>é<b hidden>🌱<i hidden>x</i>y</b>ü<i hidden>z</i><i hidden></i>\0!",
        "p",
        ["éü!"],
    ),
    (f"<p>&#{'0' * 5000}65;&#{'9' * 5000};&#0;", "p", ["A\ufffd\ufffd"]),
]


@pytest.fixture(scope="module")
def shown(spark):
    """Map the HTML of each test case to the tag name and visible text of each of its elements."""
    page = F.col("page")

    def describe_elements(text):
        def get_tag_and_text(element):
            return F.array(
                F.get(page["tags"], element["tag"])["name"], element_text(text, element)
            )

        return F.transform(page["elements"], get_tag_and_text)

    pages_df = spark.createDataFrame(
        [case[:1] for case in CASES], "html string"
    ).coalesce(1)
    parsed_df = pages_df.withColumn("page", parse_page(F.col("html")))
    return dict(
        parsed_df.select(
            "html", bind_once(visible_text(page), describe_elements)
        ).collect()
    )


@pytest.mark.parametrize(("html", "tag", "expected"), CASES, ids=range(len(CASES)))
def test_visible_text_matches_browser_rendering(shown, html, tag, expected):
    assert [
        " ".join(text.split()) for name, text in shown[html] if name == tag
    ] == expected


@pytest.mark.parametrize(
    ("markup", "href"),
    [
        ("HREF='/in/a'", "/in/a"),
        ("href = /in/a class=b", "/in/a"),
        ('data-href="x" href="1" href="2"', "1"),
        ('href="/in/a?b=1&amp;c=&#50;"', "/in/a?b=1&c=2"),
        ('href="/in/a?b=1&region=2&copy=3"', "/in/a?b=1&region=2&copy=3"),
        ("href", ""),
        ('title="href=x"', None),
    ],
)
def test_parses_attributes(markup, href):
    _, [(_, attributes)], _ = parse(f"<a {markup}>")
    assert attributes.get("href") == href


TAGS = "a b p div li ul td tr table button span br h1 script main svg template tbody".split()
HTML_FRAGMENTS = (
    [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
    + list("x<>\"'=&")
    + ["<!--"]
)


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=60).map("".join))
def test_arbitrary_input_parses_to_well_nested_elements(html):
    text, _, elements = parse(html)
    root = [-1, None, None, len(elements), 0, len(text)]
    for index, (position, _, parent, stop, text_start, text_end) in enumerate(elements):
        *_, parent_stop, parent_text_start, parent_text_end = [*elements, root][parent]
        assert parent < position == index < stop <= parent_stop
        assert parent_text_start <= text_start <= text_end <= parent_text_end


@given(
    st.lists(st.sampled_from([*HTML_FRAGMENTS[:24], "<i>", "</i>", "x"]), max_size=80)
)
def test_reparenting_elements_does_not_drop_or_duplicate_text(fragments):
    assert parse("".join(fragments))[0].count(b"x") == fragments.count("x")


def test_link_directly_inside_table_is_foster_parented():
    _, tags, elements = parse(
        "<div><table><td><a>in</a></td></tr></tbody><a>out</a></table>"
    )
    assert [(tags[tag][0], parent) for _, tag, parent, *_ in elements] == [
        *[("div", -1), ("a", 0)],
        *[("table", 0), ("tbody", 2), ("tr", 3), ("td", 4), ("a", 5)],
    ]


@pytest.mark.parametrize(
    "pieces",
    [
        *zip(
            [
                "<div>",
                "<a ",
                "<!--",
                '<a b="',
                "<script>",
                "<b><p>x",
                "</i>",
                "<table><td>",
            ]
        ),
        ("<b>", "<div>", "</b>"),
        ("<b>", "<span>", "<div>", "</b>"),
        ("<b>", "<i>", "<div>", "</b></i>"),
        ("<script>", "<!--<script></script>"),
        ("<span>", "<div>", "</span>"),
        ("<p><button>", "<div>", "<li>"),
        ("<svg>", "<g>", "<path/>"),
    ],
)
def test_parse_time_scales_linearly_on_pathological_input(pieces):
    def measure_parse_time(repeats):
        html = "".join(fragment * repeats for fragment in pieces)
        start_time = time.process_time()
        parse(html)
        return time.process_time() - start_time

    assert measure_parse_time(40_000) < 20 * measure_parse_time(5_000) + 0.5
