"""Article text of hand-marked pages. All pages are made up for the tests."""

import time

import pytest

from partnerpay.llm.html_article import article_column, article_text

LONG = "The harbour opened early, the boats came in, and the market filled with people who had waited since dawn, cold but cheerful. "
PAGES = {
    "no article element": (f"<body><div id=top><a href=/>Home</a> <a href=/a>About</a></div><div><div class=text><p>{LONG * 3}</p><p>{LONG}</p></div><div class=copyright>Copyright 2024 Harbour News. All rights reserved.</div>"
                           "<div>Posted by Ann</div><div>© 2024 Harbour News.</div></div></body>", [LONG * 3, LONG]),
    "short last section": (f"<div><section><p>{LONG * 4}</p></section><section><p>So it ended.</p></section><h2>Sources</h2></div>", [LONG * 4, "So it ended.", "Sources"]),
    "named paragraph": (f"<article><p>{LONG}</p><p class=related>A related case, in 1911, ended well.</p><p class=advert>Buy boats now!</p><footer>Share</footer></article>", [LONG, "A related case, in 1911, ended well."]),
    "references": ("<article><p>Fish &amp; chips,&#x20;\n 5 &lt; 6 &eacute;</p><ul><li>one<li>two</ul></article>", ["Fish & chips, 5 < 6 é", "one", "two"]),
    "unclosed": (f"<main><p>{LONG}<p><b>{LONG}<div>End.</div></i></main>", [LONG, LONG, "End."]),
    "none": ("<nav><a href=/>Home</a></nav><script>var p = '<p>text</p>'</script>", []),
}


@pytest.mark.parametrize("name", PAGES)
def test_hand_marked_pages(name):
    html, lines = PAGES[name]
    assert article_text(html) == "\n".join(line.strip() for line in lines)


@pytest.mark.parametrize("page", ["<b>" * 100_000, "</p>" * 100_000, "<p>x" * 100_000, "<b><p>" * 50_000, "<div>" * 100_000 + "</b>" * 1000, "<ul><li><b>" * 30_000 + "<p>" * 30_000])
def test_badly_closed_pages_take_time_by_their_length(page):
    began = time.process_time()
    article_text(f"{page}Some text, at last.")
    assert time.process_time() - began < 5


def test_null_and_empty_pages(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "<p>Hi."), (3, "<p>Hi.")], "page_id int, html string")
    assert [tuple(r) for r in rows.select("page_id", article_column(rows["html"])).orderBy("page_id").collect()] == [(1, ""), (2, ""), (3, "Hi."), (3, "Hi.")]
    assert rows.limit(0).select(article_column(rows["html"])).collect() == []
