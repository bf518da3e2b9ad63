"""Main text extraction on small pages (all pages are made up for the tests)."""

from __future__ import annotations

import pytest

from campaignlens.llm.html import main_text, main_text_of

AROUND = ('<!DOCTYPE html><html><head><title>t</title><style>p{}</style><script>var t="</p>";</script></head><body>'
          '<nav><ul><li><a href="/a">a</a></li></ul></nav><!-- ad --><div class="ad">Buy, buy, buy.</div>%s'
          '<aside>More</aside><div id="comments"><article><p>First, a comment, long and long.</p></article></div>'
          '<footer>&copy; me</footer></body></html>')


@pytest.mark.parametrize("body, text", [
    ("<article><h1>Head</h1><p><b>Bold start.<br><p>Next &amp; last,\n  two.</p></article>",
     "Head\nBold start.\nNext & last, two."),
    ("<article><h1>A</h1><section><p>One.</p></section><section><p>Two, three, four.</p></section></article>",
     "A\nOne.\nTwo, three, four."),
    ("<div class='content'><h2>Title</h2><p>Some text, with commas, and more.</p><p>Short.</p></div>",
     "Title\nSome text, with commas, and more.\nShort."),
    ("<article><p>x<form><input>no</form><p>1 < 2 &lt;b&gt; y</article>", "x\n1 < 2 <b> y"),
    ("<main><table><tr><td>a<td>b<tr><td>c</table></main>", "a\nb\nc"),
    ("<article><p>With <a href='x>y'>a link</a>, in text.</p></article>", "With a link, in text."),
    ("<div class='content has-sidebar'><article><p>One, two.</p></article></div>", "One, two."),
    ("<div id='page' class='header-fixed'><div><p>Some text, with commas, and more.</p></div></div>",
     "Some text, with commas, and more."),
    ("<form action='/'><div class='post'><p>In a form, as a whole.</p><form><p>no</form></div></form>",
     "In a form, as a whole."),
    ("<div><div><div><p>First part, with text.</p></div></div><div><div><p>Second part, with more.</p></div></div>"
     "<div class='site-footer'><p>Imprint</p></div></div>", "First part, with text.\nSecond part, with more."),
    ("<div class='widget'><article><p>One, two.</p></article></div>", "One, two."),
    ("<div id='page' class='header'><div class='social'><main><p>One, two.</p></main></div></div>", "One, two."),
    ("<div class='widget'><p>Some text, with commas, and more of it than anything else here.</p></div>",
     "Some text, with commas, and more of it than anything else here."),
    ("<article><p>One.</p><div class='notice'><p>A notice, longer than all of the text in the article.</p></div></article>",
     "One."),
    ("<div class='menu'><article><p>One, two.</p></article></div><p>Other text.</p>", "Other text."),
    ("", ""),
])
def test_article_only(body, text):
    assert main_text(AROUND % body) == text


def test_cut_off_pages():
    page = AROUND % "<article><h1>Head</h1><p>Text that stops &am"
    at = page.index("&am") + 3
    assert main_text(page[:at]) == "Head\nText that stops &am"
    assert main_text(page[:at - 3] + "</ar") == "Head\nText that stops"
    for n in range(0, len(page), 7):
        assert "Buy" not in main_text(page[:n])


def test_column_function(spark):
    rows = [(1, None), (2, ""), (3, "just text"), (4, "<p>" + "long, text " * 300_000), (5, "<" * 50_000),
            (6, '<a b="' * 3_000), (7, "<div>" * 3_000 + "deep")]
    df = spark.createDataFrame(rows, "page_id long, html string")
    got = {r[0]: r[1] for r in df.select("page_id", main_text_of("html")).collect()}
    assert (got[1], got[2], got[3], got[7]) == ("", "", "just text", "deep")
    assert len(got[4]) == 11 * 300_000 - 1
