"""Main text of made-up pages: what goes, what stays, and what only the site's tree can tell."""

import re
import time

import pytest

from strandworks.llm.html_blocks import read_page
from strandworks.llm.site_style import main_text


def text_of(page):
    return read_page(page).text()


def test_blocks():
    page = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body class="has-sidebar">
    <header>Site name</header><nav><ul><li><a href="/x">Menu</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy</div>
    <article><header><h1>Ti&shy;tle &amp;&lt;b&gt; A&amp</h1></header><p><b>One<br>two  <p>Th<i>re</i>e &copy; 1 < 2</p><p>&nbsp; </p>
    <div class="cookie-notice">We use</div><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>tail<section id="comments"><p>First!</p></section>
    <span class="share-button">Share</span> end</article><aside>Side</aside><form><input>Send</form><footer>&copy;</footer>"""
    assert text_of(page) == "Ti\xadtle &<b> A&\nOne two\nThree © 1 < 2\na\nb\nc d\ne\ntail\nend"
    assert [text_of(x) for x in (None, "", "plain &lt; text", "<p>cut <a href='x", "<div>a</div>b<script>x")] == ["", "", "plain < text", "cut <a href='x", "a\nb"]


def test_names_count_as_a_whole():
    for names in ('class="content no-sidebar"', 'class="post has-comments"', 'style="overflow:hidden"', 'aria-hidden="false"', 'data-id="menu"'):
        assert text_of(f"<div {names}><p>Text</p></div><p>A longer text beside it</p>") == "Text\nA longer text beside it", names
    for names in ("hidden", 'hidden=""', 'class="x sidebar"', "id=Cookie_Notice", 'role="navigation"'):
        assert text_of(f"<div {names}><p>Text</p></div><p>A longer text beside it</p>") == "A longer text beside it", names


def test_names_do_not_remove_most_of_a_page():
    page = "<div class='widget'><h1>Title</h1><p>The text of the page</p><div class='share'>Share</div></div><div class='ad'>Buy</div><p>End</p>"
    assert text_of(page) == "Title\nThe text of the page\nEnd"


def test_text_beside_an_article_stays():
    assert text_of('<div id="content"><p>The text</p></div><article class="card">Teaser</article>') == "The text\nTeaser"


ARTICLE = "<h1>Title</h1><p>The text of the article</p><p>More text</p>"


@pytest.mark.parametrize("page", [
    f"<form><nav><a>Menu</a></nav>{ARTICLE}</form>", f"<nav><ul><li>Menu</li><li>Home</li></ul>{ARTICLE}",
    f"<nav><ul><li>Menu</ul><article>{ARTICLE}</article><nav>End</nav>",
    *(f"<div {names}>Home</div>{ARTICLE}" for names in ('class="mainnav"', 'id="sidebar-left"', 'id="header"', 'class="cookie-notice-wrapper"'))])
def test_ordinary_markup_keeps_the_article(page):
    assert text_of(page) == "Title\nThe text of the article\nMore text"


def test_sentences_stay_whole():
    assert text_of('Use <a class="related">this link</a> please') == "Use this link please"
    assert text_of("Press <button>OK</button> now") == "Press OK now"
    assert text_of('<p>Text</p><p><button>Share</button></p><div class="a"">Hello') == "Text\nHello"


@pytest.mark.parametrize("part", ['<a "', "<a x='", "<!", "<title></title", "<div>", "</x>", "<li>x<ul>", "<nav>"])
def test_time_grows_with_the_length(part):
    def seconds(times):
        start = time.process_time()
        read_page(part * times)
        return time.process_time() - start

    assert seconds(64_000) < 40 * max(seconds(8_000), 0.005)


def test_the_tree_cuts_menus_without_a_name(spark):
    """Five menus take turns on a site, so that none is on every page; the article names itself."""
    rows = [(i, "http://site.example/", f"<div><p>Menu {i % 5}</p></div><article><h2>Steps</h2><p>Text {i}</p></article>") for i in range(60)]
    got = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(r.text.endswith(f"Text {r.page_id}") and "Menu" not in r.text and r.dropped_blocks > 0 for r in got)


def test_site_tree(spark):
    page = lambda i: (f"<html><body><div class='x1'>About this site</div><div class='box'><p>words {i} {i * 7}</p>" + "<p>more</p>" * (i % 3)
                      + f"<p>{i * i} end</p></div><div><b>Contact us</b></div></body></html>")
    rows = [(i, f"https://Site.example/{i}", page(i)) for i in range(40)] + [(100 + i, "http://copies.example/", page(1)) for i in range(30)]
    rows += [(200, None, page(1)), (201, "http://one.example", page(2)), (202, "https://site.example/z", None), (203, "https://site.example/y", "")]
    got = {r.page_id: r for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(got) == len(rows)
    plain = lambda i: re.sub("\n+", "\n", re.sub("<[^>]+>", "\n", page(i))).strip()
    for i in range(40):
        assert got[i].text == plain(i).removeprefix("About this site\n").removesuffix("\nContact us"), got[i]
    assert all(got[i].text == plain(1) for i in (100, 129, 200)) and got[201].text == plain(2)
    assert [got[i].text for i in (202, 203)] == ["", ""] and got[0].n_chars == len(got[0].text)
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
