"""Tests for main text extraction. All pages, including their adverts and comments, are synthetic."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.corpus import read_table
from shelfcast.llm.dom import Node
from shelfcast.llm.extraction import (
    composite_density,
    extract_main_text,
    extract_page_text,
)
from shelfcast.llm.queries import page_texts
from shelfcast.sources.schemas import create_small_df
from tests.llm.corpora import generate_text
from tests.support import assert_same_rows

PARAGRAPHS = [
    generate_text(1, 70),
    "Short.",
    generate_text(2, 40),
    generate_text(3, 90),
]
TITLE = "<h1>Title</h1>"
BLOCKS = [f"<p>{text}</p>" for text in PARAGRAPHS]
ARTICLE_HTML = TITLE + "".join(BLOCKS)
LINK_LIST_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{word}">{word}</a>' for word in generate_text(4, 12).split()
    )
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><b>reader</b><p>{generate_text(seed, 80)}</p></div>" for seed in range(5, 11)
)
COMMENT_THREAD_HTML = "<h3>Have your say</h3>" + COMMENTS_HTML.replace(
    "<b>reader</b>", '<a href="/reader">reader</a> today'
)
HTML_FRAGMENTS = [
    "<a href=x>",
    *'</a> <p> </p> <div> </div> <li> <td> <article> < > " = x <!--'.split(),
]

LAYOUTS = {
    "elements": f"<header><h1>Site</h1></header><nav>{LINK_LIST_HTML}</nav><main><article>{ARTICLE_HTML}</article></main>"
    f"<aside>{COMMENTS_HTML}</aside><footer>{generate_text(20, 30)}</footer>",
    "classes": f'<div id="cookieNotice">{generate_text(21, 40)}</div>'
    f'<div class="page sidebar-left"><div class="tag-comments">{ARTICLE_HTML}</div>'
    f'<div class="sidebar">{generate_text(22, 60)}</div></div>',
    "long comments": f'<div>{ARTICLE_HTML}</div><section id="comments"><article>{COMMENTS_HTML}</article></section>',
    "unmarked comments": f"<article>{ARTICLE_HTML}</article><div>{COMMENTS_HTML}</div>",
    "signed comments": f"<main><div>{ARTICLE_HTML}</div><div>{COMMENT_THREAD_HTML}</div></main>",
    "title apart": f"<div>{LINK_LIST_HTML}</div><div><div>{TITLE}</div><div>{''.join(BLOCKS)}</div></div>",
    "title among menus": f"<div><div>{LINK_LIST_HTML}</div>{TITLE}<div>{''.join(BLOCKS)}</div><div>{LINK_LIST_HTML}</div></div>",
    "name of the site": f"<div><div><h1>Site</h1></div><nav>{LINK_LIST_HTML}</nav><div>{ARTICLE_HTML.replace('h1', 'h2')}</div></div>",
    "line breaks": f"<div>{LINK_LIST_HTML}</div><div>{TITLE}{'<br>'.join(PARAGRAPHS)}</div><div>{generate_text(23, 12)}</div>",
    "no hints": f'<div>{LINK_LIST_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{LINK_LIST_HTML}</div></div><div>© <a href="/">Site</a></div>',
    "table": f"<table><tr><td>{LINK_LIST_HTML}<td>{ARTICLE_HTML}<td>{LINK_LIST_HTML}<tr><td>All rights reserved</table>",
    "one form": f"<form><div>{LINK_LIST_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "clutter inside": f'<article>{ARTICLE_HTML}<div class="ad">Buy</div><div>{LINK_LIST_HTML}</div><form>Mail<input></form>'
    '<p hidden>no</p><script>a = "</p>"</script><!-- <p>no</p> --></article>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    page = f"<!DOCTYPE html><html><head><title>Tab</title><style>p{{}}</style></head><body>{LAYOUTS[layout]}</body>"
    assert extract_page_text(page) == " ".join(["Title", *PARAGRAPHS])


@pytest.mark.parametrize(
    "dense",
    ["<div><p>{}<p>{}<p>{}</div>", "<table><tr><td>{}<tr><td>{}<tr><td>{}</table>"],
)
def test_keeps_short_siblings_of_dense_block_without_semantic_markup(dense):
    long_paragraphs = [generate_text(seed, 90) for seed in (30, 31, 32)]
    page = f"<div>{LINK_LIST_HTML}</div><div>{TITLE}<p>Lead.</p>{dense.format(*long_paragraphs)}<div><h2>End</h2><p>Bye.</div></div>"
    assert extract_page_text(page) == " ".join(
        ["Title Lead.", *long_paragraphs, "End Bye."]
    )


def test_keeps_entries_with_bylines_inside_article_element():
    assert (
        extract_page_text(
            f"<article>{ARTICLE_HTML}<div>{COMMENT_THREAD_HTML}</div></article>"
        ).count("reader today")
        == 6
    )


def test_concatenates_separate_content_blocks_in_document_order():
    continuation = [generate_text(seed, 60) for seed in (30, 31, 32)]
    continuation_html = "".join(f"<p>{text}" for text in continuation)
    page = f"<div>{LINK_LIST_HTML}</div><div>{ARTICLE_HTML}</div><div>{LINK_LIST_HTML}</div><div>{continuation_html}</div>"
    assert extract_page_text(page) == " ".join(["Title", *PARAGRAPHS, *continuation])


@pytest.mark.parametrize("tag", ["div", "article"])
@pytest.mark.parametrize(("paragraphs", "words"), [(50, 100), (1, 60), (1, 5)])
def test_keeps_short_continuation_of_long_article(tag, paragraphs, words):
    body = [generate_text(seed, 100) for seed in range(200)]
    continuation = [generate_text(300 + seed, words) for seed in range(paragraphs)]
    body_html, continuation_html = (
        "".join(f"<p>{text}</p>" for text in part) for part in (body, continuation)
    )
    page = f"<div>{LINK_LIST_HTML}</div><{tag}>{TITLE}{body_html}</{tag}><div>{LINK_LIST_HTML}</div><div>{continuation_html}</div>"
    assert (
        extract_page_text(page).split()
        == " ".join(["Title", *body, *continuation]).split()
    )


def test_removing_navigation_does_not_raise_density_threshold():
    continuation = generate_text(30, 30)
    page = f"<div>{ARTICLE_HTML}</div><nav>{LINK_LIST_HTML}</nav><div><p>{continuation}</p></div>"
    assert extract_page_text(page) == " ".join(["Title", *PARAGRAPHS, continuation])


def test_treats_plain_text_line_as_footer_only_at_end_of_page():
    line = generate_text(30, 12)
    page = f"<div>{ARTICLE_HTML}</div><div>{LINK_LIST_HTML}</div><div>{line}</div><div>All rights reserved</div>"
    assert extract_page_text(page) == " ".join(["Title", *PARAGRAPHS, line])


@pytest.mark.parametrize(
    "declared",
    ["<article>{}</article>", "<main>{}</main>", '<div role="main">{}</div>'],
)
def test_keeps_text_next_to_teaser_marked_as_main_content(declared):
    continuation = [generate_text(seed, 90) for seed in range(30, 36)]
    page = f"<div>{LINK_LIST_HTML}</div>{declared.format(TITLE + '<p>Lead.</p>')}<div><p>{'<p>'.join(continuation)}</div>"
    assert extract_page_text(page) == " ".join(["Title Lead.", *continuation])


@pytest.mark.parametrize("tag", ["div", "article"])
def test_keeps_continuation_outside_article_element(tag):
    continuation = [generate_text(seed, 60) for seed in (30, 31)]
    page = f"<article>{ARTICLE_HTML}</article><div>{LINK_LIST_HTML}</div><{tag}><p>{'<p>'.join(continuation)}</{tag}>"
    assert extract_page_text(page) == " ".join(["Title", *PARAGRAPHS, *continuation])


def test_labelled_sections_after_article_element_are_not_treated_as_comments():
    steps = [(f"Step {seed}", generate_text(seed, 80)) for seed in range(30, 36)]
    sections = "".join(
        f"<div><b>{label}</b><p>{text}</p></div>" for label, text in steps
    )
    page = f"<article>{ARTICLE_HTML}</article><div>{sections}</div>"
    assert extract_page_text(page) == " ".join(
        ["Title", *PARAGRAPHS, *map(" ".join, steps)]
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a&amp;b &lt;i&gt; &#233;&#xE9; &nosuch;</p>", "a&b <i> éé &nosuch;"),
        ("<P> un<b>bro</B>ken\n\t line<br>next<p>1 < 2", "unbroken line next 1 < 2"),
        (
            '<div title="a > b">x</span></div></div><p>y <a href="/">link</a> z<i',
            "x y link z",
        ),
        ("plain text", "plain text"),
        (f"<nav>{LINK_LIST_HTML}</nav><article></article><footer>Site</footer>", ""),
        pytest.param("<div>" * 20_000 + "deep", "deep", id="deep"),
        pytest.param("&#" + "9" * 5000 + ";", "�", id="overlong reference"),
    ],
)
def test_extracted_text_matches_rendered_text(page, text):
    assert extract_page_text(page) == text


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_whitespace_normalized_text(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_composite_density_matches_formula():
    node = Node("div", None, chars=100, link_chars=20, tags=5, link_tags=2)
    assert composite_density(node, 0.1) == pytest.approx(
        20 * math.log(12.5) / math.log(math.log(25 + 10 + math.e))
    )


def test_handles_null_empty_and_duplicate_pages(spark):
    schema = "page_id long, html string, text int"
    rows = [(None, None, 0), (1, "", 0), *[(2, "<p>a", 0)] * 2]
    assert [
        row.text
        for row in extract_main_text(create_small_df(spark, rows, schema)).collect()
    ] == ["", "", "a", "a"]
    assert extract_main_text(create_small_df(spark, [], schema)).isEmpty()


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_table(spark, sample_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(page_texts(spark, sample_dir), expected)
