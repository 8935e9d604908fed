"""Test main text extraction on hand-written synthetic pages, including malformed HTML."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faultline.llm.main_text import extract_main_text, extract_page_text
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, generate_text

FIRST, SECOND, OTHER = (generate_text(seed, 70) for seed in range(3))
NAV_LINKS_HTML = "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(30))

HTML_FRAGMENTS = (
    "< > </ <! -- = \" ' & # p li td div article main svg script a x".split()
)

BOILERPLATE_HTML = f"""
    <header><h1>The site</h1></header><nav><ul>{NAV_LINKS_HTML}</ul></nav><aside><p>{OTHER}</aside>
    <div id="cookieNotice">{OTHER}</div><div class='ad-300'>{OTHER}</div><form><p>{OTHER}</p></form>
    <section class=comments><article><p>{OTHER}</p><p>{OTHER}</p></article></section><footer>{OTHER}</footer>
"""


def test_finds_article_by_ratios_without_semantic_markup():
    page = f"""
        <div class="k"><ul>{NAV_LINKS_HTML}</ul></div>
        <div class="l">
          <div class="m"><h2>Title</h2><p>{FIRST}</p><ul><li>one<li>two</ul><p>Short.</p><p>{SECOND}</p></div>
          <div class="n"><h3>More</h3><p>Buy now!</p><p>Open daily</p></div>
        </div>
        <div class="o">All rights reserved.</div>
    """
    assert extract_page_text(page).split("\n") == [
        "Title",
        FIRST,
        "one",
        "two",
        "Short.",
        SECOND,
    ]


def test_extracts_text_from_table_layout():
    page = f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td><p>{FIRST}<p>{SECOND}</table><center>Visitors 12</center>"
    assert extract_page_text(page) == f"{FIRST}\n{SECOND}"


def test_extracts_short_article_despite_surrounding_and_nested_boilerplate():
    nested_boilerplate = f'<div class="share">{OTHER}</div><p hidden>{OTHER}</p><ul>{NAV_LINKS_HTML}</ul><button>Like</button>'
    article = f'<article><header><h1><a href="/">Hi</a></h1></header>{nested_boilerplate}<div><p>So.</p></div></article>'
    assert (
        extract_page_text(
            f'<div class="has-sidebar">{BOILERPLATE_HTML}{article}{BOILERPLATE_HTML}</div>'
        )
        == "Hi\nSo."
    )
    assert extract_page_text(f"{BOILERPLATE_HTML}<article></article>") == ""


@pytest.mark.parametrize(
    "wrapper",
    [
        '<form id="page">',
        '<div class="content-sidebar-wrap">',
        '<div class="layout sidebar-left">',
    ],
)
@pytest.mark.parametrize(
    "element", ["div", "article", 'article class="post comments-open"']
)
def test_preserves_content_inside_boilerplate_like_wrapper(wrapper, element):
    article = f"<{element}><h1>Title</h1><p>{FIRST} {SECOND}</p><p>{SECOND}</p></{element.split()[0]}>"
    page = f'<a href="#top">Skip to content</a>{wrapper}{article}{BOILERPLATE_HTML}'
    assert extract_page_text(page) == f"Title\n{FIRST} {SECOND}\n{SECOND}"
    assert extract_page_text(f"{wrapper}{BOILERPLATE_HTML}") == ""


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("<p> a \t\r\n b<br>c </p><p></p><hr>d", "a b c\nd"),
        ("<P>un<b>closed<br><p>next", "unclosed\nnext"),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x1F600; &copy; AT&T 1 < 2",
            "<p> &amp; é😀 © AT&T 1 < 2",
        ),
        (
            '<p title="a > b">x<script>var t="</p>";</script><!-- <p>no</p> -->y<style>p{}</style>',
            "xy",
        ),
        ("<p>same</p><p>same</p></div></span><p>cut <a href=", "same\nsame\ncut"),
        (f"<p>&#{'0' * 5_000}65; &#{'9' * 5_000};", "A �"),
    ],
    ids=[
        "white space",
        "unclosed",
        "references",
        "not text",
        "stray and cut",
        "long numbers",
    ],
)
def test_parses_markup_within_article(body, expected):
    assert (
        extract_page_text(f"<!DOCTYPE html><title>Tab</title><article>{body}")
        == expected
    )


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join))
def test_fuzzed_html_never_raises_or_produces_blank_lines(html):
    text = extract_page_text(html)
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert (
        extract_page_text("<div>" * 30_000 + "deep" + "</p>" * 30_000 + "<a " * 30_000)
        == "deep"
    )
    assert extract_page_text(f"<p>{FIRST}" * 5_000) == "\n".join([FIRST] * 5_000)


def test_handles_edge_case_rows(spark):
    schema = "page_id long, html string, text int"
    pages_df = documents(
        spark,
        [(1, None, 0), (2, "", 0), (None, "bare", 0), *[(3, "<p>a<p>b", None)] * 2],
        schema,
    )
    expected = [(1, ""), (2, ""), (None, "bare"), (3, "a\nb"), (3, "a\nb")]
    assert_same_rows(extract_main_text(pages_df).select("page_id", "text"), expected)
    assert extract_main_text(documents(spark, [], schema)).isEmpty()
