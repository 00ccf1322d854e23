"""Tests for the HTML column expressions. All markup, valid or malformed, is synthetic."""

import time
from functools import partial
from html import unescape
from html.entities import html5

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from courtcast.functions.entities import decode_entities
from courtcast.functions.html import hrefs, inner_html, visible_text
from courtcast.functions.text import to_number
from tests.support import assert_column_cases


def test_inner_html_ends_at_matching_closing_tag(spark):
    cases = {
        "<div id=a>1<DIV>2</div >3</div>4</div>": "1<DIV>2</div >3",
        "<div id='a'><!-- </div> --><i alt='</div>'>x</div>": "<!-- </div> --><i alt='</div>'>x",
        '<p ID="a"><script>"</p>"</script></p>': '<script>"</p>"</script>',
        "<div id=a><divider>x</divider></div>": "<divider>x</divider>",
        "<div id=a>never <div>closed": "never <div>closed",
        "<div id=a></div><div id=a>second</div>": "",
        "<br id=a>text": "",
        "<div id=A>x</div><div id=ab>x</div><div data-id=a>x</div><p title=' id=a '>x": None,
        "<!-- <div id=a>x</div>": None,
        None: None,
    }
    assert_column_cases(spark, lambda html: inner_html(html, "#a"), cases)


def test_descendant_selector_searches_every_matching_ancestor(spark):
    cases = {
        "<p class=b>out</p><div id=a><p class='bb b-'>no</p><p class='x\tb'>in</p></div>": "in",
        "<div id=a>none</div><p class=b>out</p><div id=a><p class=b>second</p></div>": "second",
        "<div id=a class=b>itself</div>": None,
        "🏀<div id=a>🏀<p class=b>open</div> to the end": "open</div> to the end",
    }
    assert_column_cases(spark, lambda html: inner_html(html, "#a .b"), cases)


def test_compound_selector_matches_tag_and_class(spark):
    cases = {"<p class=ad>p</p><DIV class=ad>div</DIV>": "div"}
    assert_column_cases(spark, lambda html: inner_html(html, "div.ad"), cases)


def test_selectors_match_cells_and_headings(spark):
    page = "<td>1</td><h1>2</h1><td id=a>3<td>4</td></td><td>5</td>"
    for selector, expected in {"td": "1", "h1": "2", "#a": "3<td>4</td>"}.items():
        assert_column_cases(
            spark, partial(inner_html, selector=selector), {page: expected}
        )


def test_hrefs_are_extracted_only_from_anchor_elements(spark):
    cases = {
        '<A HREF=/a/b><a href = \'it"s\'><a\nhref=""><a href>': [
            "/a/b",
            'it"s',
            "",
            "",
        ],
        "<a title='a > href=no' href='?a&amp;b&#39;&amp;amp;' href=second>": [
            "?a&b'&amp;"
        ],
        "<a name=x><a data-href=x><abbr href=x><!-- <a href=x> --><script><a href=x></script>": [],
        "<img alt='<a href=x>'>1 < 2 <a href=y>": ["y"],
    }
    assert_column_cases(spark, hrefs, cases)


def test_visible_text_strips_markup_before_decoding_entities(spark):
    cases = {
        "&nbsp;<b>Mu&ntilde;oz</b> <!-- x -->\n": "Muñoz",
        "&lt;b&gt; &#x2B;1 &apos;": "<b> +1 '",
        "a < b & c": "a < b & c",
        "Don&ccaron;i&cacute; &plus;7": "Dončić +7",
        "&#x110000; &amp; &#99999999999999999999;": "\ufffd & \ufffd",
    }
    assert_column_cases(spark, visible_text, cases)


def test_decodes_all_named_and_low_code_point_entities(spark):
    texts = [
        f"a&{name}z"
        for name in [*html5, *(f"#{n}" for n in [*range(300), 0xFEFF, 0xFFFF])]
    ]
    assert_column_cases(
        spark, decode_entities, {text: unescape(text) for text in texts}
    )


def test_query_parameter_is_not_decoded_as_entity(spark):
    assert_column_cases(
        spark, hrefs, {"<a href='?a&copy=1&notes&copy &sol;'>": ["?a&copy=1&notes© /"]}
    )


def test_selector_handles_many_duplicate_ids(spark):
    page = "<div id=a></div>" + "<div id=a><p class=b>in</p></div>" * 50_000
    assert_column_cases(spark, partial(inner_html, selector="#a .b"), {page: "in"})


def test_many_ancestors_without_matching_descendant_finish_within_time_limit(spark):
    ancestors = "<div id=a><i>x</i></div>" * 50_000
    sibling = "<p class=b>out</p>"
    cases = {
        ancestors: None,
        ancestors + sibling: None,
        f"{ancestors}{sibling}<b id=a><p class=b>in": "in",
    }
    start_time = time.monotonic()
    assert_column_cases(spark, partial(inner_html, selector="#a .b"), cases)
    assert time.monotonic() - start_time < 60


ATTRIBUTES = st.sampled_from(
    [
        "",
        "",
        "",
        " id=a",
        ' ID="t"',
        " id='u' id=a",
        " class=b",
        " class='thead b'",
        " colspan=2",
    ]
    + [' title="<td id=a>"', " href='/x?a&amp;b'", " data-id=a hidden"]
)
TEXTS = st.sampled_from(
    ["", "7", " é ", "&amp;", "&nbsp;", "\n", "<br>"]
    + ["<!-- <tr></div> -->", "<script>'</table>'</script>"]
)


def element_strategy(names, content, may_stay_open=False):
    def render(name, attributes, body, is_closed):
        return f"<{name}{attributes}>{body}" + f"</{name}>" * (
            is_closed or not may_stay_open
        )

    return st.builds(render, st.sampled_from(names), ATTRIBUTES, content, st.booleans())


def fragments_strategy(parts):
    return st.lists(parts, max_size=3).map("".join)


def containers(content):
    cells = element_strategy(
        ["td", "TH"], fragments_strategy(content), may_stay_open=True
    )
    rows = element_strategy(["tr", "TR"], fragments_strategy(cells), may_stay_open=True)
    sections = element_strategy(
        ["thead", "tbody", "tfoot"], fragments_strategy(rows), may_stay_open=True
    )
    return element_strategy(
        ["table"], fragments_strategy(rows | sections)
    ) | element_strategy(["div", "A"], fragments_strategy(content))


PAGES = st.lists(
    fragments_strategy(st.recursive(TEXTS, containers, max_leaves=12)),
    min_size=8,
    max_size=12,
)
NESTED_BLOCKS = st.recursive(
    TEXTS,
    lambda content: element_strategy(["div", "DIV", "p"], fragments_strategy(content)),
    max_leaves=15,
)
DETERMINISTIC_SETTINGS = settings(
    max_examples=25,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


CHAR_REFERENCE_PARTS = (
    "& & &# &#x &#X ; ; amp lt not in plus 0 13 128 233 d800 1F3C0 110000 é =".split()
)
CHAR_REFERENCES = st.lists(st.sampled_from(CHAR_REFERENCE_PARTS)).map("".join)


@DETERMINISTIC_SETTINGS
@given(texts=st.lists(CHAR_REFERENCES, min_size=30, max_size=40))
def test_entity_decoding_matches_standard_library(spark, texts):
    assert_column_cases(
        spark, decode_entities, {text: unescape(text) for text in texts}
    )
