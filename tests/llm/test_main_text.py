import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwright.llm.main_text import extract_main_text
from shelfwright.llm.page_tree import Page
from shelfwright.llm.queries import extract_articles
from shelfwright.llm.wrapper import Wrapper
from tests.llm.corpus import generate_text
from tests.support.tables import assert_dataframe_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
MARKUP_PIECES = [
    *"<p> </p> <div> </div> <li> <td> <tr> <a> </a> <nav> <h1> <article> </b> &#".split(),
    "<b class=ad>",
]
MARKUP_PIECES += '<>"=x'
LEGAL_NOTICE = generate_text("legal", 300)


def extract_main_texts(sources):
    pages = [Page(source) for source in sources]
    wrapper = Wrapper(pages)
    return [wrapper.main_text(page) for page in pages]


def make_unlabelled_page(n):
    """Return (HTML, expected text) for a page with no semantic markup and a legal notice longer than its article."""
    headline = generate_text(f"h{n}", 4)
    first = generate_text(f"a{n}", 40)
    second = generate_text(f"b{n}", 30)
    banner = f"<div><h3>{generate_text(f'ad{n}', 6)}</h3></div>" * (n % 2)
    comments = "".join(
        f"<div class=k><p>{generate_text(f'c{n}{i}', 30)}</div>" for i in range(n % 5)
    )
    return (
        f"<div><a href=/>{generate_text(n, 9)}</a></div>{banner}<div><h1>{headline}</h1><div><p>{first}<p>Follow us!<p>{second}"
        f"<div><a href=/next>{generate_text(f'n{n}', 5)}</a></div></div></div>"
        f"<div>{comments}</div><div><h4>Terms</h4>{LEGAL_NOTICE}</div>",
        f"{headline} {first} {second}",
    )


def test_learns_template_from_same_host_pages():
    sources, expected = zip(*map(make_unlabelled_page, range(12)))
    assert extract_main_texts(sources) == list(expected)
    assert LEGAL_NOTICE in extract_main_texts(sources[:1])[0]


@pytest.mark.parametrize(
    "layout",
    [
        "<div><div class=lead>{lead}</div><div class=body>{body}</div><div class=end>{end}</div>{rest}</div>",
        "<div class=lead>{lead}</div><div class=body>{body}</div>{rest}<div class=end>{end}</div>",
        "<div><div class=lead><div>{lead}</div></div><div class=body><div>{body}</div></div>{end}{rest}</div>",
    ],
    ids=["boxed", "bare", "wrapped"],
)
def test_extracts_full_article_split_across_sibling_elements(layout):
    sources, expected = [], []
    for n in range(8):
        parts = {
            "lead": generate_text(f"l{n}", 20),
            "body": generate_text(f"b{n}", 90),
            "end": generate_text(f"e{n}", 10),
        }
        comments = "".join(
            f"<div class=k><p>{generate_text(f'c{n}{i}', 30)}</div>"
            for i in range(n % 4)
        )
        boilerplate = (
            f"<div class=more><a href=/>{generate_text(n, 9)}</a></div><div class=promo>{generate_text(f'ad{n}', 9)}</div>"
            f"<div class=talk>{comments}</div><div class=terms>{LEGAL_NOTICE}</div>"
        )
        sources.append(
            layout.format(
                rest=boilerplate,
                **{name: f"<p>{text}<p>Follow us!" for name, text in parts.items()},
            )
        )
        expected.append(" ".join(parts.values()))
    assert extract_main_texts(sources) == expected


def test_duplicated_article_is_not_treated_as_boilerplate():
    sources, expected = zip(*map(make_unlabelled_page, [0] * 30 + [1, 2, 3, 4]))
    assert extract_main_texts(sources) == list(expected)


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "<p>Slim<b>Fit</b> &amp;\n <i>more</i><br>next<p>&#233;&copy",
            "SlimFit & more next é©",
        ),
        (
            '<title>t</title><script>var a="<p>x</p>"</script><!-- <p>y --><P title="a>b">kept 1 < 2',
            "kept 1 < 2",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Own</h1></header>a<aside>b</aside>c</article>",
            "Own a c",
        ),
        (
            '<article><p>a <span class="ad">buy</span><div id=userComments><article>no</article></div></article>',
            "a",
        ),
        (
            '<form><div class="sidebar-layout"><h1>a</h1><p>b</p><form><label>c</label></form></div></form>',
            "a b",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table></article>",
            "a b c d e",
        ),
        (
            '<nav>a</nav><div class="cookie-notice">b</div><article></article><div>c</div>',
            "",
        ),
        ("<div>" * 3_000 + "<p>deep", "deep"),
        ("<main>" + "<div>wide</div>" * 3_000, " ".join(["wide"] * 3_000)),
        (
            "<div class=c1><p>a</div><div class=c2><p>b c d<ul><li><a>e</a></ul></div><div class=c3>f</div>",
            "b c d",
        ),
        ('<div class="page has-sidebar"><p>a</div>', "a"),
        ("", ""),
    ],
    ids=range(12),
)
def test_extracts_text_from_single_page(source, text):
    assert extract_main_texts([source]) == [text]


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(MARKUP_PIECES)).map("".join)))
def test_arbitrary_markup_does_not_raise(sources):
    assert all(text == " ".join(text.split()) for text in extract_main_texts(sources))


def test_handles_skewed_host_and_edge_cases(spark):
    rows = [
        (n, f"https://Hot.example.com:8{n}/{n}", *make_unlabelled_page(n))
        for n in range(90)
    ]
    long_text = generate_text(0, 100_000)
    rows += [
        (90, None, "<p>a", "a"),
        (91, "nonsense", None, ""),
        (None, "//other", f"<p>{long_text}", long_text),
        rows[0],
    ]
    pages = spark.createDataFrame([row[:3] for row in rows], PAGES_SCHEMA).selectExpr(
        "*", "1 as text", "2 as host", "3 as cohort"
    )
    assert_dataframe_rows(
        extract_main_text(pages, cohort_pages=30),
        [(page_id, url, text) for page_id, url, _, text in rows],
    )


@pytest.mark.parametrize("script_kib", [750, 900])
def test_large_scripts_do_not_affect_extracted_text(spark, script_kib):
    rows = [
        (n, f"https://example.com/{n}", *make_unlabelled_page(n)) for n in range(12)
    ]
    padded_pages = spark.createDataFrame(
        [row[:3] for row in rows], PAGES_SCHEMA
    ).selectExpr(
        "page_id",
        "url",
        f"concat('<script>', repeat('x', {script_kib << 10}), '</script>', html) as html",
    )
    assert_dataframe_rows(
        extract_main_text(padded_pages),
        [(page_id, url, text) for page_id, url, _, text in rows],
    )


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_dataframe_rows(extract_articles(spark, sample_dir), expected)


def test_empty_input(spark):
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).collect() == []
