"""Tests for main text extraction on HTML pages with known article content."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketlens.llm import queries
from marketlens.llm.html_text import (
    composite_density,
    decoded,
    extract_main_text,
    html_to_main_text,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpora import prose, read_parquet_rows, table, with_conflicting_columns

TITLE, *PARAGRAPHS = "A title", prose(1, 60), "Short.", prose(2, 90), prose(3, 50)
ARTICLE = "\n\n".join([TITLE, *PARAGRAPHS])
HTML_FRAGMENTS = {
    "h1": f"<h1>{TITLE}</h1>",
    "p": [f"<p>{text}</p>" for text in PARAGRAPHS],
    "all": "".join(f"<p>{text}</p>" for text in PARAGRAPHS),
    "divs": "".join(f"<div>{text}</div>" for text in PARAGRAPHS),
    "links": "<ul>"
    + "".join(f"<li><a href='/{i}'>{prose(i, 3)}</a>" for i in range(8))
    + "</ul>",
    "note": prose(4, 12),
    "talk": "".join(
        f"<div><a href='/u'>user</a> <span>today</span><p>{prose(i, 14)}</p></div>"
        for i in range(3)
    ),
    "rant": f"<p>{prose(6, 400)}</p>",
    "essay": f"<p>{prose(5, 900)}</p>",
}
LAYOUTS = {
    "semantic": "<header><h1>Site</h1>{note}</header><nav>{links}</nav><main><article><header>{h1}</header>{all}"
    "<footer>{note}</footer></article><aside>{essay}</aside></main><form>{note}<button>Go</button></form>",
    "named": "<div id=header>{note}</div><div class='post has-sidebar'>{h1}{p[0]}<div class=adSlot>{note}</div>{p[1]}"
    "{p[2]}{p[3]}</div><div class=comment-list>{essay}{essay}</div><div class=cookie_notice>{note}</div>",
    "nameless": "<div>{links}</div><div>{note}</div><div>{h1}{all}</div><div>{talk}</div><div>{note}{links}</div>",
    "nameless and nested": "<div><div>{links}</div><div><div>{h1}<div>{all}</div></div><div>{links}</div></div></div>",
    "divs for paragraphs": "<div>{links}</div><div>{h1}{divs}</div><div>{note}</div>",
    "sections": "{links}<div>{h1}<section>{p[0]}</section><section>{p[1]}</section><section>{p[2]}{p[3]}</section>",
    "two columns": "{links}<div><div>{h1}{p[0]}{p[1]}</div>{links}<div>{p[2]}{p[3]}</div></div><div>{note}</div>",
    "table": "<table><tr><td>{links}<td>{h1}{all}<td>{links}<tr><td>{note}</table>",
    "menu inside": "{links}<div>{h1}{p[0]}{p[1]}{links}{p[2]}{p[3]}</div>",
    "marked but outweighed": "<div>{note}</div><article>{h1}{all}</article><div>{essay}{essay}</div>",
    "nameless with a long comment": "{links}<div>{h1}{all}</div><div>{talk}<div><b>user</b>{rant}</div></div>",
    "captioned comments": "{links}<div>{h1}{all}</div><div><h3>3 Comments</h3>{essay}{essay}{essay}{rant}</div>",
    "captions inside": "<article>{h1}{p[0]}<div><small>- Advertisement -</small><p>{note}</div>{p[1]}{p[2]}{p[3]}"
    "<section>\n<h2><b>Comments</b> (1)</h2>{rant}</section><div itemprop=comment>{rant}</div></article>",
    "title before the article": "{links}{h1}<article>{all}</article><div><p>{note}</p></div>",
    "one form": "<form><div>{links}</div><div>{h1}{all}</div></form>",
    "bare": "{h1}{all}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    head = "<html><head><title>Site</title><style>p{}</style><script>if (a<b) x='<p>no</p>'</script></head><body>"
    assert html_to_main_text(head + LAYOUTS[layout].format(**HTML_FRAGMENTS)) == ARTICLE


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a \n\t b&amp;c&#x41;&eacute; <b>bo</b>ld<br>d<p><p>&lt;p&gt; AT&T",
            "a b&cAé bold d\n\n<p> AT&T",
        ),
        ("<div>before<p>in</p>after<!-- no --></div>", "before\n\nin\n\nafter"),
        ("<p><b>open<p>next</i></div> more", "open\n\nnext more"),
        (
            "<p>a<span hidden>no</span><svg><text>no</text></svg>b<p style='display: none'>no<p>c",
            "ab\n\nc",
        ),
        ("<p>a<![odd[ x ]]>b&#" + "9" * 5000 + ";<a href='cut", "ab\ufffd"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<nav>only</nav>", ""),
        ("x", "x"),
    ],
    ids=[
        "blocks",
        "loose text",
        "unclosed",
        "hidden",
        "malformed",
        "deep",
        "furniture",
        "no markup",
    ],
)
def test_handles_markup_edge_cases(page, text):
    assert html_to_main_text(page) == text


@pytest.mark.parametrize(
    "page",
    [
        "<div><h1>Comments</h1><p>b<p>c</div>",
        "<div><p>a<h2>Comments</h2><p>c</div>",
        "<div>a<h2>Comments</h2>c</div>",
        "<div><p>a</p>Advertisement<p>c</div>",
        f"<div><p>Advertisement<p>{prose(1)}</div>",
        "<div><h2>Comments on style</h2><p>b<p>c</div>",
    ],
)
def test_keeps_article_text_containing_boilerplate_keywords(page):
    assert html_to_main_text(page).split() == re.sub("<.*?>", " ", page).split()


@pytest.mark.parametrize(
    ("head", "text", "charset"),
    [
        ("<meta charset=koi8-r>", "Привет", "koi8-r"),
        (
            "<META http-equiv=Content-Type content='text/html; charset=Shift_JIS'>",
            "日本語",
            "shift_jis",
        ),
        ('<meta charset="ISO-8859-1">', "“café”", "cp1252"),
        ("<meta charset=latin1>", "café", "utf-8"),
        ("", "café", "utf-16"),
    ],
)
def test_decodes_bytes_with_detected_charset(head, text, charset):
    assert html_to_main_text(decoded(f"{head}<p>{text}".encode(charset))) == text


@pytest.mark.parametrize(
    "label", ["utf-8", "utf-16", "unheard-of", "hex", "idna", "unicode_escape"]
)
def test_unusable_charset_falls_back_to_utf8_with_replacement(label):
    assert (
        html_to_main_text(
            decoded(f"<meta charset={label}><p>é\\ud800".encode() + b"\xff")
        )
        == "é\\ud800\ufffd"
    )


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&;# a!-[?",
                "<p>",
                "</p>",
                "<a href>",
                "<li>",
                "<div>",
                "</div>",
                "<script>",
            ]
        )
    )
)
def test_arbitrary_markup_does_not_raise(parts):
    text = html_to_main_text("".join(parts))
    assert text == text.strip()


def test_links_lower_composite_density():
    no_links, some_links, all_links = (
        composite_density(400, 4, link_chars, 3 * bool(link_chars), 0.1)
        for link_chars in (0, 100, 400)
    )
    assert no_links > 3 * some_links and some_links > 3 * all_links


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 200_000)
    rows = [(1, None), (2, ""), (None, "<p>a"), (None, "<p>a"), (3, f"<p>{long_text}")]
    pages = with_conflicting_columns(
        table(spark, rows, "page_id long, html string")
    ).withColumnRenamed("tie", "text")
    expected = [(1, ""), (2, ""), (None, "a"), (None, "a"), (3, long_text)]
    assert_rows_equal(extract_main_text(pages).select("page_id", "text"), expected)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_main_texts_query_returns_article_text(spark, medium_shop):
    expected = []
    for page_id, url, page in read_parquet_rows(
        medium_shop, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.main_texts(spark, medium_shop), expected)
