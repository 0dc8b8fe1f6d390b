"""Pages made up for the test, with the article text they should give."""

import pytest
from pyspark.sql import functions as F

from smogline.llm.common import text_session
from smogline.llm.html_text import extracted, main_text

LONG = "A sentence of the article that is long enough to be told from a menu, and then some more words. " * 3
PLAIN = " ".join(LONG.split())
SHORT = "The bridge is open again. Trains run from Monday."

PAGES = {
    "furniture": (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=/a>Home</a></li></ul></nav>"
        f"<div class='cookie-notice'>We use cookies</div><article><h1>Head &amp; line</h1><p>{LONG}</p><p>Second&nbsp;part, <b>bo</b>ld.</p>"
        "<script>var a = '<p>no</p>';</script><form><p>Your name</p></form></article>"
        f"<section id=comments><p>{LONG}</p></section><aside><p>Other</p></aside><footer>&copy; 2020</footer></body></html>",
        f"Head & line {PLAIN} Second part, bold.",
    ),
    "no article element": (
        f"<div id=wrap><div class=menu><a href=1>one</a> <a href=2>two</a></div><div><p>{LONG}<p>{LONG}</div>"
        "<div><a href=3>three</a><a href=4>four</a><a href=5>five</a></div></div>",
        f"{PLAIN} {PLAIN}",
    ),
    "unclosed tags": (f"<body><article><h1>Title</h1><p><b>{LONG}<br><p>{LONG}<ul><li>one<li>two</ul></article><footer>x", f"Title {PLAIN} {PLAIN} one two"),
    "unclosed comment": (f"<p>{LONG}</p><!-- never ends <p>x</p>", PLAIN),
    "no markup": ("just  text\n&lt;here&gt; &#233;", "just text <here> é"),
    "layout named like furniture": (
        f"<div class='site has-sidebar'><div id=header-fixed><a href=/>Home</a></div><div class='content with-menu'><p>{LONG}</p><p>{LONG}</p></div>"
        "<div class=sidebar><p>Other things to read.</p></div><div class=comments><p>Nice.</p></div></div>",
        f"{PLAIN} {PLAIN}",
    ),
    "form around the page": (
        f"<body><form id=page><nav><a href=/>Home</a></nav><div><p>{LONG}</p><p>{LONG}</p></div><div class=search>Find</div></form></body>",
        f"{PLAIN} {PLAIN}",
    ),
    "text in several widgets": (f"<div><div class='text widget'><p>{LONG}</p></div><div class='text widget'><p>{LONG}</p></div></div>", f"{PLAIN} {PLAIN}"),
    "comments longer than the article": (f"<article><p>{LONG}</p></article><div class=comments>{f'<div class=comment><p>{LONG}</p></div>' * 9}</div>", PLAIN),
    "short article, many remarks": (
        f"<body><div id=post><p>{SHORT}</p></div><div id=comments>{('<div><p>' + SHORT + ' I agree.</p></div>') * 6}</div></body>", SHORT),
    "short article, many marked remarks": (
        f"<article><h1>News</h1><p>{SHORT}</p></article><section class=comments>{('<article class=comment><p>' + LONG + '</p></article>') * 6}</section>", f"News {SHORT}"),
    "wrapper named after comments": (f"<div class='page comments-open'><h1>News</h1><p>{LONG}</p><p class=notice>{LONG}</p></div><p>All rights reserved by the publisher of this page.</p>", f"News {PLAIN}"),
    "furniture without end tags": (f"<head><title>T</title><body><div><p class=ad>Buy<p>{LONG}</p></div><div><ul><li class=share>Share<li>one</ul><p>{LONG}</p></div>", f"{PLAIN} one {PLAIN}"),
    "nothing": ("<html><body></body></html>", ""),
    "only a menu": ("<nav>menu</nav>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_page(name):
    page, want = PAGES[name]
    assert main_text(page) == want


def test_deep_and_long_pages():
    assert main_text("<div>" * 20_000 + LONG + "</div>" * 20_000) == PLAIN
    assert len(main_text(f"<article>{'<p>' + LONG + '</p>'}</article>" * 3000)) > 2900 * len(PLAIN)


def test_column(spark):
    text_session(spark)
    rows = [(1, None), (2, ""), (2, "<p>twice</p>"), (2, "<p>twice</p>")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    assert sorted(r[0] for r in pages.select(extracted(F.col("html"))).collect()) == ["", "", "twice", "twice"]
