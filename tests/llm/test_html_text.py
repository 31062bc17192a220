"""Main-text extraction from invented pages."""

import time

import pytest

from cuadra.llm.html_text import extract_pages, main_text

LONG = "An invented sentence that is long enough to count as the text of an article, again and again. " * 3
TEXT = LONG.strip()

PAGES = {
    "article": (
        f"<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><ul><li><a href=/a>Menu</a></li></ul></nav>"
        f"<div class='ad'>Buy {LONG}</div><article><h1>Title &amp; more</h1><p><b>{LONG}<br><p>So.</p><p>{LONG}</p><p>End.</p></article>"
        f"<footer>&copy; us</footer></body></html>",
        f"Title & more\n{TEXT}\nSo.\n{TEXT}\nEnd.",
    ),
    "no article tag": (
        f"<body><div id=side-menu><a>x</a><a>y</a></div><div class=post><h2>Head</h2><div>{LONG}</div>\n <div>a\n  b&nbsp;c</div></div>"
        f"<section class='comments'><p>{LONG}</p></section><form><label>Mail</label></form></body>",
        f"Head\n{TEXT}\na b c",
    ),
    "cookie notice": (f"<div class='cookie-notice'><p>{LONG}</p></div><main><p>{LONG}</p><p>é</p></main><aside>{LONG}</aside>", f"{TEXT}\né"),
    "unmarked menu": (f"<div><a>One</a> <a>Two</a></div><div><div><p>{LONG}</p></div><p>b</p></div>", f"{TEXT}\nb"),
    "layout named after a sidebar": (
        f"<div class='layout with-sidebar'><h1>T</h1><article><p>{LONG}</p><p>b</p></article><div class=sidebar>{LONG}</div></div>",
        f"{TEXT}\nb",
    ),
    "article named after comments": (
        f"<article class='post comments-open'><p>{LONG}</p><p>b</p><section id=comments><article class=comment>Nice.</article></section></article>",
        f"{TEXT}\nb",
    ),
    "text named after a sidebar": (f"<div id=sidebar-left-page><p>{LONG}</p><p>{LONG}</p></div><div class=ad>{LONG}</div>", f"{TEXT}\n{TEXT}"),
    "comments longer than the text": (f"<div><p>{LONG}</p><p>b</p></div><div class=comments>{f'<p>{LONG}</p>' * 5}</div>", f"{TEXT}\nb"),
    "comments as articles": (
        f"<main><article><p>{LONG}</p></article><div id=comments><article class=comment><p>Nice.</p></article></div></main>",
        TEXT,
    ),
    "advert longer than the article": (f"<div class=ad>{LONG}</div><article><p>So.</p></article>", "So."),
    "open head": (f"<html><head><title>T</title><meta name=a><body><p>{LONG}</p><p>b</p></body></html>", f"{TEXT}\nb"),
    "open head without a body tag": (f"<head><title>T</title><h1>H</h1><p>{LONG}</p>", f"H\n{TEXT}"),
    "open head before text": (f"<head><title>T</title>{LONG}<p>b", f"{TEXT}\nb"),
    "open advert": (f"<body><div class=ad>Buy {LONG}<article><p>{LONG}</p><p>b</p></article></body>", f"{TEXT}\nb"),
    "open advert in a block": (f"<div><div class=ad>Buy {LONG}<article><p>{LONG}</p><p>b</p></article></div>", f"{TEXT}\nb"),
    "open menu": (f"<nav><ul><li><a>x</a></ul><main><p>{LONG}</p></main><footer>f</footer>", TEXT),
    "closed part with an article": (f"<article><p>{LONG}</p></article><aside><article><p>{LONG}</p></article></aside>", TEXT),
    "linked tags above the text": (
        f"<body><p>Intro</p><div><h1>Head</h1><ul><li><a>one</a><li><a>two</a></ul><div><p>{LONG}</p><p>b</p></div></div></body>",
        f"Intro\nHead\n{TEXT}\nb",
    ),
    "heading beside linked tags": (
        f"<div><h1><a>Head</a></h1><ul><li><a>one</a><li><a>two</a></ul></div><div><p>{LONG}</p></div><div><b>More</b><p><a>three</a><p><a>four</a></div>",
        f"Head\n{TEXT}",
    ),
    "plain text": ("just text", "just text"),
    "broken": (f"<p>{LONG}<p>tail &lt;b&gt; &am <", f"{TEXT}\ntail <b> &am <"),
    "nothing": ("<nav>Menu</nav><!-- x -->", ""),
    "empty": ("", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, text = PAGES[name]
    assert main_text(html) == text


def test_pages_table(spark):
    rows = [(1, "u", None, "x"), (1, "u", "<p>a</p>", "x"), (2, None, "<p>é" + "b" * 100_000, "x")]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert [(r.page_id, r.n_chars) for r in found] == [(1, 0), (1, 1), (2, 100_001)]
    assert extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_deep_nesting_is_read_in_linear_time():
    started = time.monotonic()
    # Invented pages that never close an element. Parts marked as comments stay
    # while they hold more than half of the text, so the inner half goes.
    for part, kept in (("<div>x ", 40_000), ("<a>x ", 40_000), ("<div class='comments'>x ", 20_000)):
        assert main_text("<article>" + part * 40_000).count("x") == kept
    assert time.monotonic() - started < 60
