"""Test main-text extraction on synthetic HTML pages and the sample data."""

import html
import re

import pyarrow.parquet as pq
import pytest

from gridheat.llm.main_text import extract_main_text
from gridheat.llm.queries import page_texts
from gridheat.sources.tables import create_local_df

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower road was closed. Nobody was hurt, officials said."
SECOND_PARAGRAPH = "Work on the new dyke, planned for years, will now begin in spring. It should take two summers, at most."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>'
    for name in ("Home", "World news", "Sport", "Contact us")
)
COMMENT = "<p>I lived there for years, and I can tell you, it was always like this. Nothing ever changes, sadly.</p>"

PAGES = {
    "semantic": (
        f"<head><title>T</title><style>p{{}}</style></head><header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav>"
        f"<main><article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}</p><div class='ad-slot'>Buy now, pay later.</div>"
        f"<script>var t = '<p>x</p>';</script><p>{SECOND_PARAGRAPH}</p><form>Sign up, it is free.</form></article>"
        f"<section id='comments'>{f'<article>{COMMENT}</article>' * 20}</section></main>"
        "<aside><p>About us, in brief.</p></aside><footer>&copy; 2020</footer>",
        ARTICLE,
    ),
    "named divs": (
        f"<body class='sidebar-left'><div id='header'>Site</div><div class='cookieNotice'>{COMMENT}</div>"
        f"<div class='page has-sidebar'><div class='post'><h1>Flood</h1><div class='entry'>{BODY}</div></div>"
        f"<div class='comment-list'>{COMMENT * 5}</div></div>",
        ARTICLE,
    ),
    "no hints": (
        f"<div class='a'><ul>{LINKS}</ul></div><div class='b'>We use cookies.</div>"
        f"<div class='c'><h2>Flood</h2>{BODY}</div><div class='d'><div>Nice!</div><div>First, again.</div></div>"
        "<div class='e'>Printed 2020</div>",
        ARTICLE,
    ),
    "table layout": (
        f"<table><tr><td><ul>{LINKS}</ul><td class='x'><h1>Flood</h1>{BODY}<tr><td>Imprint</table>",
        ARTICLE,
    ),
    "unmarked comments and a short lead": (
        f"<div class='a'><h3>Latest</h3></div><div class='b'><h1>Flood</h1><div class='c'>In short.</div>"
        f"<div class='d'>{BODY}</div></div><div class='e'>{f'<div>{COMMENT}</div>' * 4}</div>",
        f"Flood\nIn short.\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
    ),
    "a short article beside longer text": (
        f"<div class='a'>{COMMENT}</div><article><h1>Flood</h1><p>Road closed.</p></article>",
        "Flood\nRoad closed.",
    ),
    "page inside a form": (
        f"<form><div><h1>Flood</h1>{BODY}</div><button>Send</button></form>",
        ARTICLE,
    ),
    "lists, code and links": (
        f"<div><p>{FIRST_PARAGRAPH}<ul><li>one<li>two</ul><div><pre>a  =\n 1</pre></div>"
        f"<p><a href='x'>Source</a><p>{SECOND_PARAGRAPH}</div>",
        f"{FIRST_PARAGRAPH}\none\ntwo\na = 1\nSource\n{SECOND_PARAGRAPH}",
    ),
    "inline markup": (
        "<p> Fi<b>sh</b> &amp;\n\tchips&#33; &lt;p&gt; caf&eacute;<br>now<!-- no --><span hidden>no</span> </p>",
        "Fish & chips! <p> café now",
    ),
    "unclosed tags": (
        "</div><article><p><b>One.<br><p>Two.</i></article><![odd[x]]><footer>No",
        "One.\nTwo.",
    ),
    "cut off in a tag": ("<p>1 < 2, or so." + " <a href" * 50_000, "1 < 2, or so."),
    "cut off in a comment": ("<p>Text." + "<!-- <b>no</b>" * 50_000, "Text."),
    "impossible character": (f"<p>a&#{'9' * 5000};b&#xD800;", "a\ufffdb\ufffd"),
    "paths that tie": (
        f"<div class='a'>{FIRST_PARAGRAPH}</div><div class='b'>{FIRST_PARAGRAPH}</div>",
        f"{FIRST_PARAGRAPH}\n{FIRST_PARAGRAPH}",
    ),
    "bare text": ("just words", "just words"),
    "no article": (f"<nav><ul>{LINKS}</ul></nav><footer>Imprint.</footer>", ""),
    "null": (None, ""),
    "empty": ("", ""),
    "very long": (
        f"<article>{BODY * 10_000}</article>",
        "\n".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 10_000),
    ),
    "very deep": ("<div>" * 20_000 + FIRST_PARAGRAPH, FIRST_PARAGRAPH),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(name, page, "other") for name, (page, _) in PAGES.items()] * 2
    return extract_main_text(
        create_local_df(spark, rows, "name string, html string, text string")
    ).collect()


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_from_each_duplicate_page(extracted, name):
    assert [row.text for row in extracted if row.name == name] == [PAGES[name][1]] * 2


def test_extracts_article_blocks_from_sample_pages(spark, sample_dir):
    expected = {}
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert {
        row[0]: row[1:] for row in page_texts(spark, sample_dir).collect()
    } == expected


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_local_df(spark, [], "html string")).collect() == []
