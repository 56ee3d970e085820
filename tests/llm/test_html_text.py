"""Main text of pages made up for the test."""

import pytest

from canopy.llm import html_text
from rows import documents

PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h1>Site name</h1></header><div class="cookie-notice">We use cookies on this site</div><nav><ul><li><a href="/">Home</a></ul></nav>
<article><h1>Title &amp; more</h1><p>One   two<br>three&nbsp;four <a href="x>y">link</a> <b>bold<p>Short.<div class="ad">Buy this now</div>
<form>Name <input name=a><button>Send</button></form><p>1 < 2 &eacute;<!-- <p>no</p> --></p></article>
<section id="comments"><p>I like this article very much, thanks for all the work that went into it</p></section>
<aside><p>More from us</p></aside><footer>&copy; Site</footer></body></html>"""


def test_page_parts():
    tree = html_text.grow(html_text.LABELLED_BLOCKS)
    assert html_text.main_text(PAGE, tree) == "Title & more\n\nOne two three four link bold\n\nShort.\n\n1 < 2 é"
    long = "This paragraph has a good number of words and no link at all in it. " * 2
    assert html_text.main_text(f"<div><a href=a>Home</a></div><div><a href=b>News</a></div><p>{long}</p><p>{long}", tree) == f"{long.strip()}\n\n{long.strip()}"


def test_tree_learns_its_table():
    tree = html_text.grow(html_text.LABELLED_BLOCKS)
    right = [tree.classify(tuple(row[:-1])) == bool(row[-1]) for row in html_text.LABELLED_BLOCKS]
    assert sum(right) >= 0.95 * len(right)


def test_odd_pages(spark):
    pages = [None, "", "<", "<p", "<!--", "<article><p>kept", "<article>" + "<div>" * 500 + "deep", "<a <b> 'x", PAGE]
    found = html_text.extract(documents(spark, pages, n_chars="clash", url="u").withColumnRenamed("text", "html")).orderBy("doc_id").collect()
    assert [r.text for r in found[:2]] == ["", ""] and found[5].text == "kept" and found[6].text == "deep"
    assert all(r.n_chars == len(r.text) and r.url == "u" for r in found)


LONG = "A paragraph of the main text with a good number of words and no link in it at all, as most have."
MENU = "<ul><li><a href=a>Home</a></li><li><a href=b>News of today</a></li><li><a href=c>Contact</a></li></ul>"
TEXT = f"<h1>The heading</h1><p>{LONG}</p><p><a href=d>A short link</a></p><p>{LONG}</p><p>Short end.</p>"
WANTED = ["The heading", LONG, "A short link", LONG, "Short end."]


@pytest.mark.parametrize("page", [
    f'<div class="content no-sidebar">{MENU}<article>{TEXT}</article></div>',
    f'<article class="post has-comments">{TEXT}</article><div class="comments"><article>{LONG}</article></div>',
    f'<main class="page-with-menu">{TEXT}<div class="cookie-notice">{LONG}</div></main>',
    f'<form action="/page"><nav>{MENU}</nav><article>{TEXT}<form><p>Your name</p></form></article></form>',
    f'<form id="page"><nav>{MENU}</nav><div>{TEXT}</div><footer>{LONG}</footer></form>',
    f'<div class="widget"><article>{TEXT}</article></div>',
    f'<div class="sidebar"><article>{LONG}</article></div><article>{TEXT}</article>',
    f'<aside><article>{LONG}</article></aside><div role="main">{TEXT}</div>',
    f'<article>{TEXT.replace("<p>", "<section id=related-work><p>", 1)}</article>',
    f"<div>{MENU}</div><div>{TEXT}</div>",
    f"{MENU}{TEXT}{MENU}",
    f'{TEXT}<div class="site-footer">{LONG}</div><section id="comments"><article>{LONG}</article></section>',
    f"<header><p>Site</p></header>{TEXT}<div hidden>{LONG}</div>",
])
def test_page_layouts(page):
    tree = html_text.grow(html_text.LABELLED_BLOCKS)
    assert html_text.main_text(page, tree).split("\n\n") == WANTED


def test_neighbours_decide_without_an_article():
    """The same short words are text beside paragraphs and a label within a list of links."""
    tree = html_text.grow(html_text.LABELLED_BLOCKS)
    assert "Places" in html_text.main_text(f"<p>{LONG}</p><p>Places</p><p>{LONG}</p>", tree)
    assert "Places" not in html_text.main_text(f"<p>{LONG}</p>{MENU}<p>Places</p>{MENU}", tree)


def test_articles_keep_every_short_block():
    tree = html_text.grow(html_text.LABELLED_BLOCKS)
    blocks = ["<a href=a>One</a>", "Two words", "<a href=b>Three words here</a>", "<a href=c>Four</a>", "Five", "Six"]
    page = "".join(f"<p>{b}</p>" for b in blocks)
    assert html_text.main_text(f"<article>{page}</article>", tree).split("\n\n") == ["One", "Two words", "Three words here", "Four", "Five", "Six"]
