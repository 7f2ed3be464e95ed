"""Tests for the HTML parser used by the parse pass. All markup is synthetic, and much is deliberately malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwright.functions.markup import PageBatch
from shelfwright.functions.picks import (
    TEXT,
    UNSTRIPPED_TEXT,
    attribute,
    extract_all,
    exists,
    first,
    first_json_key,
    extract_struct,
)
from tests.support import dom


def read(extractor, *pages):
    batch = PageBatch(
        [page.encode() if isinstance(page, str) else page for page in pages]
    )
    return extractor.read(batch, batch.documents).to_pylist()


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p id=t> Slim <b>Fit</b> Tee </p>", "SlimFitTee"),
        ("<p id=t>&nbsp;a&nbsp;&amp;&#32;b　</p>", "a\xa0& b"),
        ("<p id=t></p>x", ""),
        ("<p id=T>x", None),
        ("<P ID='t'>x", "x"),
        ("<p id=u id=t>x", "x"),
        ("<p id=&#116;>x", "x"),
        ("<p title='a > b' id=t>x", "x"),
        ("<p id=t>a<!-- <b>b</b> -->c<script>'</p>'</script><style>d</style>e", "ace"),
        ("<p id=t>a<script/>b", "ab"),
        ("<p id=t>1 < 2 <3", "1 < 2 <3"),
        ("<div><p id=t>a<b>b</div>c", "ab"),
        ("<p id=t>a</div>b</p>c", "ab"),
        ("<p id=t>a<p>b</p>c", "abc"),
        ('<p id="t"/>a', ""),
        ("<p id=t href=/a/>b", "b"),
        ("<img id=t>a", ""),
        ("<p id=t>a<b class='cut", "a"),
        ("<p id=t>a<!-- cut <b>b", "a"),
        ("<script><p id=t>a", None),
        ("<p id=t>&#" + "9" * 5000 + ";", "�"),
        (b"<p id=t>\xff", "�"),
        (None, None),
    ],
    ids=lambda value: repr(value)[:40],
)
def test_extracts_element_text(page, text):
    assert read(first("#t"), page, "<p id=t>next page") == [text, "next page"]


def test_distinguishes_missing_and_empty_attributes():
    page = "<a><a href><a href=''><a HREF=' /a?b&amp;c '>"
    assert read(extract_all("a", attribute("HREF")), page) == [
        [None, "", "", " /a?b&c "]
    ]


@pytest.mark.parametrize(
    ("value", "key"),
    [
        ('{"z": 1, "a": 2}', "z"),
        ('{"": 1}', ""),
        ("{}", None),
        ('["z"]', None),
        ('{"z": 1', None),
        ('{"z": 1} x', None),
    ],
)
def test_first_json_key(value, key):
    assert read(first("img", first_json_key("sizes")), f"<img sizes='{value}'>") == [
        key
    ]


@pytest.mark.parametrize(
    "selector", ["", "a >", "a,,b", "a[href]", "a + b", ":root", ".a:nth-of-type(2)"]
)
def test_unsupported_selectors_fail_fast(selector):
    with pytest.raises(ValueError, match="unsupported selector"):
        first(selector)


@pytest.mark.parametrize(
    "piece", ["<b>", "<b></i>", "<", "<a b='", "<!--", "<script>", "<b><b></b>"]
)
def test_pathological_html_parses_in_linear_time(piece):
    start_time = time.monotonic()
    assert read(exists("p b > i"), "<p>" + piece * 200_000) == [False]
    assert time.monotonic() - start_time < 10


SELECTORS = {
    "p": lambda e: e.tag == "p",
    "b.x:not(.y), #i": lambda e: (
        e.tag == "b" and "x" in e.classes and "y" not in e.classes
    )
    or e.id == "i",
    ".x p": lambda e: e.tag == "p"
    and e.is_inside(lambda ancestor: "x" in ancestor.classes),
    "div > .x": lambda e: "x" in e.classes and e.parent.tag == "div",
    "div:root > br": lambda e: e.tag == "br"
    and e.parent.tag == "div"
    and e.parent.parent.tag is None,
    "p:nth-of-type(2)": lambda e: e.parent.child_elements("p")[1:2] == [e],
    'b:contains("a b") ~ p': lambda e: e.tag == "p"
    and any(s.tag == "b" and "a b" in s.text(str) for s in e.elder_siblings()),
}
HTML_FRAGMENTS = [
    *"<p> </p> <P> </P> <div> </div> <b> </b> <br> </br> <p/> </i> a b &amp; &nbsp; > é".split(),
    *[
        " ",
        "a b",
        " < ",
        "<b class=x>",
        '<b class="y x">',
        "<div class='x' id=i title='<p>'>",
        '<img class="x"/>',
    ],
    *[
        "<!-- <p> -->",
        "<script>a<b;'</p>'</script>",
        "<STYLE>p>b{}</STYLE>",
        "<!DOCTYPE html>",
        "<p\nid = i>",
    ],
]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_matches_reference_dom_parser(pages):
    extractor = extract_struct(text=TEXT, raw=UNSTRIPPED_TEXT, id=attribute("id"))
    for selector, predicate in SELECTORS.items():
        expected = [
            [
                {"text": e.text(), "raw": e.text(str), "id": e.id}
                for e in dom.parse(page).all(predicate)
            ]
            for page in pages
        ]
        assert read(extract_all(selector, extractor), *pages) == expected, selector


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.text("<>/!-='\" \nab&#;", max_size=30) | st.binary(max_size=10),
        min_size=1,
        max_size=4,
    )
)
def test_batched_pages_parse_independently_without_errors(pages):
    extractor = extract_struct(
        all=UNSTRIPPED_TEXT, links=extract_all("a", attribute("b"))
    )
    assert read(extractor, *pages) == [read(extractor, page)[0] for page in pages]
