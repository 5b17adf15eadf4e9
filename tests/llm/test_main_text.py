"""Test main-text extraction on synthetic HTML pages."""

import pytest

from starmart.llm.main_text import extract_main_text, main_text
from tests.llm.support import with_clashing_columns
from tests.support import collect_multiset, create_dataframe

FIRST_PARAGRAPH = (
    "The first paragraph runs on for a while, with a comma here, and another one there."
)
SECOND_PARAGRAPH = "The second one, which is no shorter, says a little more about the same made-up thing."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
ARTICLE = f"Title\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}\nEnd."
BOILERPLATE = "Chatter, chatter, and more chatter, which goes on, and on, for longer than it should."
MENU = (
    "<ul>"
    + "<li><a href='/x'>A section of the site, with a long name</a></li>" * 9
    + "</ul>"
)
SCHEMA = "page_id long, url string, html string"

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header>
        <h1>Title</h1></header>{BODY}<footer>{BOILERPLATE}</footer></article><section id="comments">
        {f"<article><p>{BOILERPLATE}</p></article>" * 9}</section></main><aside>{BOILERPLATE}</aside>""",
    "class names": f"""<div class="cookieNotice">{BOILERPLATE}</div><div class="post-content">
        <h1>Title</h1><div class="ad-slot">{BOILERPLATE}</div>{BODY}<form>{BOILERPLATE}</form></div>
        <div class="sidebar-content">{f"<p>{BOILERPLATE}</p>" * 9}</div>""",
    "no hints": f"""<div>{MENU}</div><div>{BOILERPLATE}</div><div><h1>Title</h1>{BODY}{MENU}</div>
        <div><div><p>{BOILERPLATE}</p></div><div><p>{BOILERPLATE}</p></div></div>""",
    "comments beside the body": f"""<div><h1>Title</h1><div>{BODY}</div>
        <div>{f"<div><p>{BOILERPLATE}</p></div>" * 2}</div></div>""",
    "comments under a title": f"""<article><h1>Title</h1>{BODY}<div><h3>9 comments</h3>
        {f"<p>{BOILERPLATE}</p>" * 9}</div></article>""",
    "two headlines": f"""<body><div><h1>Site</h1></div><div><p>{BOILERPLATE}</p></div>
        <div><h1>Title</h1>{BODY}</div><div>{BOILERPLATE}</div>""",
    "table": f"<table><tr><td>{MENU}<td><h1>Title</h1>{BODY}<tr><td>Small print</table>",
    "sections": f"""<article><h1>Title</h1><section><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></section>
        <ul><li>End.</ul></article><div>{BOILERPLATE}</div>""",
    "line breaks": f"<div>{MENU}</div><div><h1>Title</h1>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<br/>End.</div>",
    "misnamed wrappers": f"""<body class="nav-open"><form><div class="has-sidebar">{MENU}
        <div id="story"><h1>Title</h1>{BODY}</div></div></form>""",
    "comments after a heading": f"""<div><h1>Title</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>End.</p>
        <h2>Comments</h2><h3>Ann</h3><p>{BOILERPLATE}</p><h3>Bo</h3><p>{BOILERPLATE}</p></div>""",
    "comments in German": f"<div><h1>Title</h1>{BODY}<div><h3>3 Kommentare</h3><p>{BOILERPLATE}",
    "comments as nested articles": f"""<article><h1>Title</h1>{BODY}
        <section>{f"<article><p>{BOILERPLATE}</p></article>" * 9}</section></article>""",
    "comments as item properties": f"<div><h1>Title</h1>{BODY}<div itemprop=comment>{BOILERPLATE}",
    "a long unmarked thread": f"""<div><div><h1>Title</h1>{BODY}</div>
        <div>{f"<div><b>Ann</b><p>{BOILERPLATE * 3}</p></div>" * 12}</div></div>""",
    "inline adverts": f"""<article><h1>Title</h1><ins class=adsbygoogle>{BOILERPLATE}</ins>
        <span class=advert><span>Buy</span> now</span>{BODY}</article>""",
    "a named header": f"""<div><div class=entry-header><h1>Title</h1></div>
        <div class=entry-content>{BODY}</div></div>""",
    "a lesser heading": f"<div><h2>Title</h2><div>{BODY}</div>{MENU}</div>",
    "topic and state classes": f"""<div class="post category-social tag-search comments-open">
        <h2>Title</h2>{BODY}</div>""",
    "unclosed tags": f"<ARTICLE><h1>Title<p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}</i></div><p>End.",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_the_article(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


def test_includes_content_siblings_of_the_top_scoring_container():
    page = f"""<div>{MENU}<h1>Title</h1><div class="part">{f"<p>{FIRST_PARAGRAPH}</p>" * 6}</div>
        <div>Buy now</div><div class="part"><p>{SECOND_PARAGRAPH}</p></div><p>End.</p>{MENU * 3}</div>"""
    assert main_text(page).split("\n") == [
        "Title",
        *[FIRST_PARAGRAPH] * 6,
        SECOND_PARAGRAPH,
        "End.",
    ]


def test_includes_headings_and_lists_between_article_sections():
    page = f"""<div><h1>Title</h1><div>{f"<p>{FIRST_PARAGRAPH}</p>" * 6}</div><h2>More</h2>{MENU}
        <ul><li>One<li>Two</ul><blockquote>Said</blockquote><div>{f"<p>{SECOND_PARAGRAPH}</p>" * 3}</div>"""
    middle_lines = ["More", "One", "Two", "Said"]
    assert main_text(page).split("\n") == [
        "Title",
        *[FIRST_PARAGRAPH] * 6,
        *middle_lines,
        *[SECOND_PARAGRAPH] * 3,
    ]


def test_extracts_comment_thread_when_it_is_the_only_content():
    page = f"<div>{f'<div><b>Ann</b><p>{FIRST_PARAGRAPH}</p></div>' * 3}</div>"
    assert main_text(page).split("\n") == ["Ann", FIRST_PARAGRAPH] * 3


def test_prefers_short_article_over_long_boilerplate():
    page = f"<div>{BOILERPLATE * 2}</div><article><h1>Hi</h1><p>Yes.</p></article><div>{BOILERPLATE}</div>"
    assert main_text(page) == "Hi\nYes."


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a &amp;lt;\n\t<i>b</i>c&nbsp;&#233;&#x1F600; 1 < 2",
            "a &lt; bc é😀 1 < 2",
        ),
        (
            "<title>t</title><script>s='</p>'</script><style>p{}</style><p>a<!-- <p>b -->c",
            "ac",
        ),
        ("<p title='1 > 0'>a <span hidden>b</span><button>c</button>d</p>", "a d"),
        ("<p>a<svg/>b</p><div style='display: none'><p>c</p></div>", "ab"),
        ("<p>Read <a href=x>all of this</a>.</p>", "Read all of this."),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd", id="long references"
        ),
        ("plain text", "plain text"),
        (
            f"<nav>{MENU}</nav><div class='ad'>{BOILERPLATE}</div><footer>{BOILERPLATE}</footer>",
            "",
        ),
        ("<p>cut short <a href='", "cut short"),
    ],
)
def test_markup_is_removed_and_text_is_normalised(html, text):
    assert main_text(html) == text


def test_pathological_markup_parses_in_linear_time():
    assert main_text("<div>" * 30_000 + "deep") == "deep"
    assert main_text("<div><h1>a</h1>" * 10_000).count("a") > 9_990
    assert main_text("<p>a" + "</i></div>" * 30_000 + "<a b='" * 30_000) == "a"


def test_handles_edge_case_rows(spark):
    long_html = "<article>" + f"<p>{FIRST_PARAGRAPH}</p>" * 20_000
    tied_score_html = f"<div class='a'><p>{FIRST_PARAGRAPH}</p></div><div><div class='b'><p>{FIRST_PARAGRAPH[::-1]}</p></div></div>"
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", long_html),
        (3, "u", tied_score_html),
        (3, "u", tied_score_html),
    ]
    expected_texts = [
        "",
        "",
        "\n".join([FIRST_PARAGRAPH] * 20_000),
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
    ]
    result_df = extract_main_text(
        with_clashing_columns(create_dataframe(spark, rows, SCHEMA), "text")
    )
    assert collect_multiset(result_df) == collect_multiset(
        [(*row[:2], text) for row, text in zip(rows, expected_texts)]
    )
    assert extract_main_text(create_dataframe(spark, [], SCHEMA)).count() == 0
