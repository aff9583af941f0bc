import time

import pytest

from tarmac.llm.html_blocks import text_blocks
from tarmac.llm.html_extraction import extract_main_text

# Made-up pages.
FURNITURE = '<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News &amp; more</a></li></ul></nav>'


def page(article: str, after: str = "<footer>&copy; example.org</footer>") -> str:
    return f"<!DOCTYPE html><html><head><title>T</title><script>var a='</p>';</script></head><body>{FURNITURE}{article}{after}</body></html>"


def test_blocks_of_broken_markup():
    html = "a &lt;b&gt; <b>c</b>d<!-- x --><p>one<br>two<p>three <i>fo\nur</i><script>no</script><style>p{}</style><div>5 < 6"
    assert [b.text for b in text_blocks(html)] == ["a <b> cd", "one two", "three fo ur", "5 < 6"]
    assert text_blocks("") == []
    assert [b.text for b in text_blocks("<p title='>'>x</p></div></p>y")] == ["x", "y"]
    assert text_blocks('<div class="Ad Big"><p>x')[0].path == (("div", ".ad", ".big"), ("p",))


def test_article_without_its_surroundings(spark):
    words = "several plain words of an ordinary paragraph that goes on for a while"
    pages = [
        (0, "u0", page(f"<article><h1>Head</h1><p>{words}<p>Second &eacute; part.</article>")),
        (1, "u1", page(f'<div class="ad">Buy now</div><article><h1>Head</h1><p>{words}</p></article>',
                       '<aside>Also read this</aside><section class="comments"><p>Nice text, thanks!</p></section><footer>x</footer>')),
        (2, "u2", None), (3, None, ""), (4, "u4", page("")),
        (5, "u5", page("<article>" + f"<p>{words}</p>" * 800 + "</article>")),
    ]
    got = {r["page_id"]: r for r in extract_main_text(
        spark.createDataFrame(pages, "page_id bigint, url string, html string").selectExpr("*", "1 AS text")).collect()}
    assert got[0]["text"] == f"Head {words} Second é part."
    assert got[1]["text"] == f"Head {words}"
    assert [got[k]["text"] for k in (2, 3, 4)] == ["", "", ""]
    assert got[5]["text"] == " ".join([words] * 800)
    assert all(r["n_chars"] == len(r["text"]) for r in got.values())


def test_no_pages(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_scripts_do_not_hide_what_follows():
    page = """<p>a</p><script>x = "<a '"; if (b<c) y = '>'</script><p>b</p><!-- <p> --><p title="x>c</p><p id="y">d"""
    assert [b.text for b in text_blocks(page)] == ["a", "b", "c", "d"]


@pytest.mark.parametrize("broken", ["<a ' x", "word <c ", "<div>x", "<script>", '<a ">" b', "<p>a</div>", "<", "<!--", "<ul><li>", "</p"])
def test_broken_pages_take_time_in_proportion(broken):
    # Made-up pages of a megabyte, each of one kind of broken markup.
    for end in ("", ">"):
        start = time.process_time()
        text_blocks(broken * (1_000_000 // len(broken)) + end)
        assert time.process_time() - start < 8
