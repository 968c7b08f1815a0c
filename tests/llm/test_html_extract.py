import time
import tracemalloc

import pytest

from evchunk.llm.html_extract import PageBlocks, best_container, main_text, with_main_text

# Made-up pages of one host.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><article>";</script></head>
<body class="has-sidebar"><header>Site</header><nav><ul><li><a href="/">Home</a></ul></nav>
<div class="cookie-notice">We use cookies and tell you at length about every one of them.</div>
<div class="post-%d content"><h1>Title &amp; more</h1><p>First  paragraph<br>goes on &eacute;&#233; with <b>bold</b> text, and on.
<p>Second one, <a href="x">linked</a>, long enough to count as text.<div class="ad">Buy</div><ul><li>one<li>two</ul></div>
<div id="comments"><p>A reader says something very long here, which is no part of the article, however long it gets to be.</p></div>
<aside>Side</aside><form>Search<input></form><footer>&copy; Site"""
TEXT = "Title & more\nFirst paragraph goes on éé with bold text, and on.\nSecond one, linked, long enough to count as text.\none\ntwo"


def test_article_text_only():
    page = PageBlocks(PAGE % 1)
    assert main_text(page, best_container(page)) == TEXT


def own_text(body):
    page = PageBlocks(f"<html><body>{body}")
    return main_text(page, best_container(page))


# Made-up running text.
LONG = "A sentence that is long enough to be the running text of an article."
SIDE = "A few words on the side."


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="content-sidebar-wrap"><main><article><p>{LONG}</article></main><div class="sidebar"><p>{SIDE}</div></div>',
        f'<div class="layout-sidebar-right"><div class="text"><p>{LONG}</div><div class="sidebar">{SIDE}</div></div>',
        f'<article class="category-social tag-privacy"><p>{LONG}<div class="share">{SIDE}</div></article>',
        f'<article><div class="text-widget"><p>{LONG}</div></article><div class="notice">{SIDE * 9}</div>',
        f'<p>{SIDE}<div class="comments-open"><article><p>{LONG}</article><div class="comments"><article>{LONG * 9}</article></div></div>',
        f'<main><article><p>{LONG}</article><div class="related"><article>{SIDE}</article></div></main>',
    ],
)
def test_names_of_layout_and_topic_keep_the_article(page):
    assert own_text(page) == LONG


def test_names_shared_by_all_parts_keep_them():
    parts = "".join(f'<div class="text-widget"><p>{i} {LONG}</div>' for i in range(4))
    assert own_text(f"<article>{parts}</article>") == "\n".join(f"{i} {LONG}" for i in range(4))


@pytest.mark.parametrize("times", [1, 3, 40])
def test_all_parts_of_an_article_without_article_element(times):
    text = " ".join([LONG] * times)
    menu = '<div class="links"><a href="/">Home</a></div>'
    story = f'<div class="story"><h2>Title</h2><p>Introduction.</p><div class="lead">{LONG}</div><div class="text">{text}</div></div>'
    assert own_text(menu + story) == f"Title\nIntroduction.\n{LONG}\n{text}"
    parts = f'<div class="story"><div class="lead">{text}</div><div class="text">{text} {text}</div></div>'
    assert own_text(menu + parts) == f"{text}\n{text} {text}"


def test_hosts_share_a_path_and_odd_pages_work(spark):
    rows = [(i, "http://a.example/x", PAGE % i, "k") for i in range(5)]
    # On this page the comments outweigh the article; the host's other pages tell where the article is.
    small = '<html><body class="has-sidebar"><div class="post-9 content"><p>Short.</p></div><div class="talk"><p>Long long long long long talk.</p></div>'
    rows += [(5, "http://a.example/y", small, "k"), (6, None, None, None), (7, "nothing", "", "k"), (8, "http://b.example", "plain < text &am", "k")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    out = with_main_text(pages)
    assert out.columns == ["page_id", "url", "host", "text"]
    assert {r["page_id"]: r["text"] for r in out.collect()} == {
        **{i: TEXT for i in range(5)}, 5: "Short.", 6: "", 7: "", 8: "plain < text &am",
    }
    assert with_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("tag", ["noscript", "button", "object", "template", "select", "iframe"])
def test_open_paragraph_ends_with_the_element_around_it(tag):
    assert own_text(f"<{tag}><p>Enable</{tag}><article><p>{LONG}</article>") == LONG


def test_page_without_body_tag():
    page = PageBlocks(f"<title>T</title><p>{LONG}<p>{LONG}")
    assert main_text(page, best_container(page)) == f"{LONG}\n{LONG}"


def test_deeply_nested_page_takes_little_memory_and_time():
    depth = 20_000
    html = "".join(f"<div>{LONG}" for _ in range(depth))
    tracemalloc.start()
    started = time.process_time()
    page = PageBlocks(html)
    text = main_text(page, best_container(page))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert text.count(LONG) >= 0.95 * depth
    assert peak < 100e6 and time.process_time() - started < 10


def test_two_parts_of_an_article_without_article_element():
    assert own_text(f'<div><h1>T</h1><div class="lead"><p>{LONG}</div><div class="text"><p>{LONG * 9}</div></div>') == f"T\n{LONG}\n{LONG * 9}"
