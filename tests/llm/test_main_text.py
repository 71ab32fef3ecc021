"""Main texts of small pages, of pages that only their host can tell apart, and of whole tables of pages."""

import os
import re
from html import unescape

import pytest

from webtrace.llm import main_text

SCHEMA = "page_id long, url string, html string, text string, host string, containers string"


def texts(spark, rows):
    df = spark.createDataFrame([(i, url, html, None, "x", None) for i, url, html in rows], SCHEMA)
    return sorted((tuple(r) for r in main_text.main_text(df).collect()), key=repr)


@pytest.mark.parametrize("html, text", [
    ("<p>One  two<br>three<p>four &amp; <b>f</b>ive&nbsp;six", "One two three\nfour & five six"),
    ("<html><head><title>T</title><body><nav>menu</nav><article><header><h1>Title</h1></header><p>Text<footer>by me</footer></article>"
     "<footer>end</footer>", "Title\nText"),
    ("<head><style>p{}</style><script>var a='</p>';</script><div class='page has-sidebar'><h1>A</h1><p>b</p></div>"
     "<div id='sidebar'>no</div><div class=userComments><p>first!</p></div>", "A\nb"),
    ("<body><form action=/><div>All in one form<input value=x></div></form></body>", "All in one form"),
    ("<ul><li class=ad>buy<li>one<li>two <ul><li>three</ul></ul>", "one\ntwo\nthree"),
    ("<table><tr><td>a<td>b<tr><td>c</table>", "a\nb\nc"),
    ("<!-- <p>no</p> --><p title=\"a > b\">yes</p><!-- open <p>no", "yes"),
    ("<p title=it's>1 < 2 and 3 > 2</p></div></p>", "1 < 2 and 3 > 2"),
    ("<div hidden>no</div><p>caf&#233; &lt;b&gt;</p><p style='display:none'>no</p>", "café <b>"),
    ("<p>cut <a href=\"x", "cut"), ("<nav>only</nav>", ""), ("", ""), ("<", "<"), (" \n ", ""), ("a\0b", "ab"),
])
def test_pages(html, text):
    assert main_text.extract(html, ()) == text


def test_hosts_tell_articles_from_long_teasers(spark):
    """One page has more text beside its short article than in it; the other pages of the host show which is which."""
    def page(article, beside):
        return f"<body><div class='post p-{len(article)}'><p>{article}</p></div><div class=more><p>{beside}</p></div></body>"
    rows = [(i, f"http://A.example/{i}", page("long story " * 30, "more")) for i in range(8)]
    rows += [(9, "https://a.example?x", page("short", "many other stories " * 40)), (10, "http://b.example", page("short", "long " * 99)),
             (11, None, page("short", "long " * 99)), (12, "http://a.example", None), (None, "http://a.example", "<p>bare"),
             (13, "http://a.example", "")]
    found = {r[0]: r[2] for r in texts(spark, rows)}
    assert found[9] == "short" and found[0] == ("long story " * 30).strip()
    assert found[10] == found[11] == ("long " * 99).strip()
    assert (found[12], found[13], found[None]) == ("", "", "bare")


def test_hard_pages():
    deep = "<div>" * 20_000 + "<p>deep" + "</div>" * 30_000
    assert main_text.extract(deep, ("html/div",)) == "deep"
    assert main_text.extract("<p " + "a='1' " * 100_000 + ">x" + "<b" * 100_000, ()) == "x"
    assert len(main_text.extract("<p>word " * 100_000, ())) == 499_999


def test_articles_of_stored_pages(spark, sf001):
    """Pages whose article is marked as such: its text, worked out by plain replacements."""
    def plain(html):
        article = re.search("<article>(.*)</article>", html, re.S)[1]
        blocks = re.split("</?(?:p|h1)>", article)
        return "\n".join(filter(None, (" ".join(unescape(re.sub("<br>", " ", re.sub("</?b>", "", b))).split()) for b in blocks)))
    pages = spark.read.parquet(os.path.join(sf001, "pages.parquet"))
    expected = sorted((r.page_id, r.url, plain(r.html)) for r in pages.collect())
    assert sorted(map(tuple, main_text.main_text(pages).collect())) == expected


def test_no_pages(spark):
    assert texts(spark, []) == []
