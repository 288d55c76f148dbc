"""Tests for article text extraction across page layouts. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.llm.main_text import extract_main_text, extract_article_text
from ledgerflow.llm.queries import read_table
from tests.llm.corpora import (
    has_conflicting_columns_intact,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows


def make_line(seed, word_count):
    return " ".join(generate_text(seed, word_count).split())


def render_paragraphs(lines):
    return "".join(f"<p>{text}</p>\n" for text in lines)


def render_links(count):
    return (
        "<ul>"
        + "".join(
            f"<li><a href='/{n}'>{make_line(n, 3)}</a></li>" for n in range(count)
        )
        + "</ul>"
    )


TITLE = "A title"
BODY = [
    make_line("first", 70),
    "Short.",
    make_line("second", 45),
    make_line("third", 90),
]
ARTICLE_HTML = f"<h1>{TITLE}</h1>{render_paragraphs(BODY)}"
COMMENTS_HTML = "".join(
    f"<div><a href='/u'>reader {n}</a><p>{make_line(-n, 150)}</p></div>"
    for n in range(9)
)
PLAIN_COMMENTS_HTML = render_paragraphs(make_line(-n, 200) for n in range(6))
TEASERS_HTML = "".join(
    f"<article><h1><a href='/{n}'>Next</a></h1><p>{make_line(-n, 40)}</p></article>"
    for n in range(12)
)
NOTICE_HTML = f"<p>{make_line('notice', 30)}</p>"
CARD_HTML = "<article><h1>Card</h1><p>Few words.</p></article>"
HTML_FRAGMENTS = "< > </ <! <![ <? &# &#99999999999; <p> </p> <a> <div <div> <td> <h1> <nav> <section> x ' = --".split()
HTML_FRAGMENTS += "<article> </article> </div> <h2> comments <ul> <li> <br> <b> <header> <main>".split()

PAGES = {
    "semantic": f"<header><h1>Site</h1>{render_links(5)}</header><main><article><header><h1>{TITLE}</h1></header>"
    f"{render_paragraphs(BODY)}<footer>{NOTICE_HTML}</footer></article><aside>{NOTICE_HTML * 20}</aside></main>",
    "classes": f"<div class='page has-sidebar'><div id='cookieBar'>{NOTICE_HTML}</div><div class='post'>{ARTICLE_HTML}"
    f"<div class='ad-slot'>{NOTICE_HTML}</div></div><div id='comments'>{COMMENTS_HTML}</div></div>",
    "no hints": f"<div>{render_links(12)}</div><div>{NOTICE_HTML}</div><div><div>{ARTICLE_HTML}<div><h3>More</h3>{render_links(4)}</div></div>"
    f"<div>{render_links(9)}<p>About us</p></div></div><div>Imprint <a href='/'>Home</a></div>",
    "comments without hints": f"<div>{render_links(6)}</div><div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML}</div>",
    "table": f"<table><tr><td>{render_links(10)}<td>{ARTICLE_HTML}<tr><td colspan=2>Imprint</table>",
    "split": f"<div>{render_links(8)}</div><div><h1>{TITLE}</h1><div class='part1'>{render_paragraphs(BODY[:2])}</div>"
    f"<div class='x'>{render_links(3)}</div><div class='part2'>{render_paragraphs(BODY[2:])}</div></div>",
    "title and lead apart": f"<div>{render_links(8)}</div><div><div class='top'><h1>{TITLE}</h1></div><p>{BODY[0]}</p>"
    f"<div class='text'>{render_paragraphs(BODY[1:])}</div></div><p>Imprint</p>",
    "sections": f"<div>{render_links(8)}</div><div><h1>{TITLE}</h1><section>{render_paragraphs(BODY[:1])}</section>"
    f"<section>{render_paragraphs(BODY[1:2])}</section><section>{render_paragraphs(BODY[2:])}</section></div><div>{NOTICE_HTML}</div>",
    "divisions as paragraphs": f"<div>{render_links(8)}</div><div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div>Imprint</div>",
    "form around all": f"<form><nav>{render_links(5)}</nav><div>{ARTICLE_HTML}<form>Your name <input></form></div></form>",
    "unclosed": f"<div>{render_links(7)}</div><div><h1>{TITLE}</h1><p><b>{'<br><p>'.join(BODY)}</i></div><div>Imprint",
    "title in a named header": f"<div class='site-header'>{render_links(5)}</div><div><div class='entry-header'>"
    f"<h1>{TITLE}</h1></div><div class='entry-content'>{render_paragraphs(BODY)}</div></div>",
    "title in a bare header": f"<header><h1>Site</h1></header><div><header><h1>{TITLE}</h1></header>{render_paragraphs(BODY)}",
    "lesser title apart": f"<div><h3>Menu</h3>{render_links(5)}<h2>{TITLE}</h2><div>{render_paragraphs(BODY)}</div></div>",
    "lesser title, comments": f"<div>{render_links(5)}</div><div>{ARTICLE_HTML.replace('h1>', 'h2>')}</div><div>{COMMENTS_HTML}</div>",
    "site title": f"<div><h1>Site</h1><p>Motto</p></div><div>{render_links(5)}</div><div>{ARTICLE_HTML.replace('h1>', 'h2>')}</div>",
    "wrapper named like frame": f"<div class='sidebar-right'><article class='comments-open'>{ARTICLE_HTML}</article>"
    f"<div class='sidebar'>{NOTICE_HTML}</div></div><div id='comments'>{COMMENTS_HTML}</div>",
    "main by its role": f"<form><div role='main'>{ARTICLE_HTML}</div></form><div id='comments'>{COMMENTS_HTML}</div>",
    "long terms beside it": f"<div>{render_links(6)}</div><article>{ARTICLE_HTML}</article><div>{PLAIN_COMMENTS_HTML}</div><div>{TEASERS_HTML}</div>",
    "card before it": f"<div>{render_links(6)}</div>{CARD_HTML}<div>{ARTICLE_HTML}</div>",
    "card in a box after it": f"<div>{ARTICLE_HTML}</div><div>{CARD_HTML}{render_links(6)}</div>",
    "card, title apart": f"{CARD_HTML}<div><h1>{TITLE}</h1><div class='text'>{render_paragraphs(BODY)}</div></div>",
    "comments under a heading": f"<div>{render_links(6)}</div><div>{ARTICLE_HTML}</div><div><h3>6 Responses</h3>{PLAIN_COMMENTS_HTML}</div>",
    "comments in the article": f"<div>{render_links(5)}</div><article>{ARTICLE_HTML}<h3>Your views</h3>{COMMENTS_HTML}</article>",
    "comments between prompts": f"<div>{ARTICLE_HTML}</div><div><p>9 replies</p>{COMMENTS_HTML}<p>Log in to reply</p></div>",
    "comments amid the article": f"<div><h1>{TITLE}</h1>{render_paragraphs(BODY[:2])}<div>{COMMENTS_HTML}</div>"
    f"{render_paragraphs(BODY[2:])}</div>",
    "line breaks as paragraphs": f"<div>{render_links(5)}</div><div><h1>{TITLE}</h1>{'<br> <br>'.join(BODY)}</div>",
    "unseen": f"<title>T</title><article>{ARTICLE_HTML}<script>let a = '</p>';</script><style>p {{}}</style><!-- <p>c -->"
    "<p hidden>h</p><p style='display: none'>n</p><noscript>enable</noscript><button>Share</button></article>",
}


@pytest.mark.parametrize("build", PAGES)
def test_extracts_only_article_text(build):
    assert extract_article_text(f"<!DOCTYPE html><html><body>{PAGES[build]}").split(
        "\n"
    ) == [TITLE, *BODY]


@pytest.mark.parametrize(
    ("part", "lines"),
    [
        (
            "<ul><li><b>A</b><p>one</p><li><b>B</b><p>two</p></ul><p>End</p>",
            ["A", "one", "B", "two", "End"],
        ),
        (
            f"<div>{'<section><a name=s></a><h3>Part</h3><p>one</p></section>' * 2}</div>",
            ["Part", "one"] * 2,
        ),
        ("<h2 id='related-work'>Related work</h2><p>one</p>", ["Related work", "one"]),
        (
            "<h2>Comments</h2><p><code>x <span class='comment'>// why</span></code></p>",
            ["Comments", "x // why"],
        ),
        ("<p>one<br>line<br>only</p>", ["one line only"]),
    ],
)
def test_keeps_article_content_that_resembles_boilerplate(part, lines):
    assert extract_article_text(f"<article>{ARTICLE_HTML}{part}</article>").split(
        "\n"
    ) == [TITLE, *BODY, *lines]


def test_extracts_short_article_between_longer_notices():
    page = f"<div>{render_links(4)}</div><div>{NOTICE_HTML}</div><div><h1>Title</h1><p>Few words.</p></div><div>{NOTICE_HTML}</div>"
    assert extract_article_text(page) == "Title\nFew words."


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        (
            f"<div>{render_paragraphs(BODY)}</div>{CARD_HTML}",
            [*BODY, "Card", "Few words."],
        ),
        (
            f"<div>{CARD_HTML}</div><div>{ARTICLE_HTML.replace('h1>', 'h2>')}</div>",
            ["Card", "Few words.", TITLE, *BODY],
        ),
        (
            f"<article><h1>Card</h1><p>{BODY[3]}</p></article><div>{ARTICLE_HTML}</div>",
            ["Card", BODY[3], TITLE, *BODY],
        ),
    ],
    ids=["untitled story", "lesser title", "long card"],
)
def test_keeps_both_candidates_once_when_article_is_ambiguous(page, lines):
    assert extract_article_text(page).split("\n") == lines


def test_keeps_all_article_blocks_in_order():
    page = f"""<nav>{render_links(3)}</nav><article>lead<h2>Caf&eacute; &amp;amp; &#x1F600;</h2><p>a\n\t <b>b</b>old
        <a href='/'>link</a> and&nbsp;more</p><ul><li>one<li>two</ul><blockquote><p>{BODY[0]}</p></blockquote>end"""
    expected = [
        "lead",
        "Café &amp; \U0001f600",
        "a bold link and more",
        "one",
        "two",
        BODY[0],
        "end",
    ]
    assert extract_article_text(page).split("\n") == expected


@pytest.mark.parametrize(
    "page",
    [
        "",
        "<html>",
        f"<nav>{NOTICE_HTML}</nav>",
        f"<div>{render_links(9)}</div>",
        "<script>a<b",
    ],
)
def test_page_without_article_returns_empty_text(page):
    assert extract_article_text(page) == ""


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_article_text("<div><span>" * 3000 + "deep") == "deep"
    assert (
        extract_article_text("<p>flat</p><h2>" + "<span>" * 3000 + "deep")
        == "flat\ndeep"
    )
    assert extract_article_text("<article>" + "<p><b>word" * 20_000) == "\n".join(
        ["word"] * 20_000
    )


@pytest.mark.parametrize("scrap", ["<a ", "<!--", "<a b='", '<a b="', "<script>"])
def test_parses_unterminated_markup_in_one_pass(scrap):
    assert extract_article_text("<p>before" + scrap * 100_000) == "before"


def test_parses_malformed_markup_like_a_browser():
    page = f"<title>T<body><P title='a>b'>1 < 2 <!-->&#{'0' * 5000}65; &#{'9' * 5000};<SCRIPT>'<p>'</Script >!"
    assert extract_article_text(page) == "1 < 2 A \ufffd!"


@settings(max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_only_trimmed_non_empty_lines(fragments):
    assert all(
        text and text == text.strip()
        for text in extract_article_text("".join(fragments)).splitlines()
    )


def test_extracts_text_for_every_row(frame):
    pages_df = frame(
        [(1, None), (None, "<p>é"), (2, "bare"), (2, "bare")],
        "page_id long, html string",
    )
    extracted = extract_main_text(
        with_conflicting_columns(pages_df).selectExpr("*", "0 AS text")
    ).collect()
    expected = [(1, "", 0), (None, "é", 1), (2, "bare", 4), (2, "bare", 4)]
    assert_rows([(row.page_id, row.text, row.n_chars) for row in extracted], expected)
    assert (
        has_conflicting_columns_intact(extracted)
        and extract_main_text(pages_df.limit(0)).isEmpty()
    )


def test_sample_page_text_matches_article_element(spark, large_bank):
    for row in extract_main_text(read_table(spark, large_bank, "pages")).collect():
        blocks = re.split(
            "<(?:h1|p)>", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        assert row.text == "\n".join(filter(None, lines))
