"""Tests for HTML main-text extraction. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bankweave.llm.html_text import Page, composite_density, extract_main_text
from bankweave.llm.queries import page_articles, read_corpus_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import generate_text

PARAGRAPHS = [generate_text(n, 35) for n in range(4)]
ARTICLE_TEXT = " ".join(PARAGRAPHS)
NAV_LINKS_HTML = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8))
PAGES_SCHEMA = "page_id long, url string, html string, text string, n_chars string"


def to_html_paragraphs(texts):
    return "".join(f"<p>{text}</p>" for text in texts)


def extract_article_text(page):
    return " ".join(Page(page).article_blocks())


def test_query_extracts_article_from_each_page(spark, corpus_dir):
    expected = []
    for page in read_corpus_table(spark, corpus_dir, "pages").collect():
        article = re.search("(?s)<article>(.*)</article>", page.html)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(page_articles(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "content",
    [
        f"<div><h1>Title</h1>{to_html_paragraphs(PARAGRAPHS)}</div>",
        f"<div><h1>Title</h1><div>{to_html_paragraphs(PARAGRAPHS)}</div><ul>{NAV_LINKS_HTML}</ul></div>",
        f"<div>Title<br>{'<br><br>'.join(PARAGRAPHS)}</div>",
        f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td><h2>Title</h2><p>{'<p>'.join(PARAGRAPHS)}</table>",
        f"<div><h1>Title</h1><section>{to_html_paragraphs(PARAGRAPHS[:3])}</section><section><p>{PARAGRAPHS[3]}</section></div>",
        f"<div><h1>Title</h1>{to_html_paragraphs(PARAGRAPHS[:2])}</div><ul>{NAV_LINKS_HTML}</ul><div>{to_html_paragraphs(PARAGRAPHS[2:])}</div>",
    ],
    ids=[
        "plain",
        "title apart",
        "line breaks",
        "layout table",
        "sections",
        "two parts",
    ],
)
def test_text_density_finds_article_without_semantic_markup(content):
    teasers = "<div><a href='/x'>Another story to read</a> by Ann</div>" * 4
    page = f"<body><div><ul>{NAV_LINKS_HTML}</ul></div><div>Buy now</div>{content}<div>{teasers}</div><div>All rights kept</div>"
    assert extract_article_text(page) == f"Title {ARTICLE_TEXT}"


@pytest.mark.parametrize("tag", ["article", "main"])
def test_teaser_in_semantic_tag_does_not_replace_surrounding_article(tag):
    page = f"<ul>{NAV_LINKS_HTML}</ul><div><h1>Title</h1>{to_html_paragraphs(PARAGRAPHS)}<{tag}>Teaser</{tag}></div>"
    assert extract_article_text(page) == f"Title {ARTICLE_TEXT} Teaser"


@pytest.mark.parametrize("cut", [1, 2, 3])
def test_merges_content_split_across_article_tags(cut):
    parts = "".join(
        f"<article>{to_html_paragraphs(part)}</article>"
        for part in (PARAGRAPHS[:cut], PARAGRAPHS[cut:])
    )
    assert (
        extract_article_text(
            f"<ul>{NAV_LINKS_HTML}</ul><div><h1>Title</h1>{parts}</div><article><ul>{NAV_LINKS_HTML}</ul></article>"
        )
        == f"Title {ARTICLE_TEXT}"
    )


def test_density_threshold_applies_inside_article_tag():
    body_html = f'<div class="lead">{PARAGRAPHS[0]}</div><div>{to_html_paragraphs(PARAGRAPHS[1:])}</div>'
    page = f"<article><header><h1>Title</h1></header>{body_html}<ul>{NAV_LINKS_HTML}</ul></article>"
    assert extract_article_text(page) == f"Title {ARTICLE_TEXT}"


def test_removes_marked_boilerplate_regardless_of_text_length():
    long_html = to_html_paragraphs(PARAGRAPHS)
    page = f"""<title>Site</title><header><h1>Site</h1></header><div id="cookieNotice">{long_html}</div>
        <article><header><h1>Title</h1></header><p>Short <b>and</b> sw<i>ee</i>t.<script>x = "</p>"</script>
        <div class="inline-ad">{long_html}</div><p style="display: none">Unseen<form><p>Sign up</form><footer>Tags</footer>
        <section class="comments"><article>{long_html}</article></section></article><aside>{long_html}</aside><!-- note -->"""
    assert extract_article_text(page) == "Title Short and sweet."


@pytest.mark.parametrize("wrapper", ["<form>", '<div class="with-sidebar">', "<nav>"])
def test_keeps_article_inside_mislabeled_or_unclosed_wrapper(wrapper):
    assert (
        extract_article_text(
            f"{wrapper}<ul>{NAV_LINKS_HTML}</ul><div><h1>Title</h1>{to_html_paragraphs(PARAGRAPHS)}</div>"
        )
        == f"Title {ARTICLE_TEXT}"
    )


def test_decodes_entities_once_and_joins_blocks_with_single_space():
    page = "<article><h1> A&amp;B </h1>loose<p>&lt;b&gt; &amp;lt;\n\t&#233;&#x1F600;</p>end<ul><li>x<li>y</ul></article>"
    assert extract_article_text(page) == "A&B loose <b> &lt; é😀 end x y"


def test_links_and_tags_lower_density():
    assert (
        composite_density(200, 0, 2, 0, 0.1)
        > composite_density(200, 0, 8, 0, 0.1)
        > composite_density(200, 150, 8, 6, 0.1)
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <!-- <![ &# & x <p> </p> <a> <td> <li> <nav> <article> </body> <br/>".split()
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    text = extract_article_text("".join(fragments))
    assert text == " ".join(text.split())


def test_edge_case_rows(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{NAV_LINKS_HTML}</nav><footer>Bye</footer>", ""),
        ("just text", "just text"),
        ("just text", "just text"),
        ("<p>cut off" + "<a " * 50_000, "cut off"),
        ("<p>open" + "<!-- <b>" * 50_000, "open"),
        (f"&#{'9' * 5_000}; &#{'0' * 5_000}65;", "\ufffd A"),
        ("<div>" * 20_000 + "deep", "deep"),
        (to_html_paragraphs(PARAGRAPHS * 2_000), " ".join([ARTICLE_TEXT] * 2_000)),
    ]
    pages_df = spark.createDataFrame(
        [(None, None, page, "own", "own") for page, _ in cases], PAGES_SCHEMA
    )
    assert_same_rows(
        extract_main_text(pages_df),
        [(None, None, text, len(text)) for _, text in cases],
    )


def test_empty_input(spark):
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).collect() == []
