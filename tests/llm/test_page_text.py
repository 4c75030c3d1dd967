"""Main text of pages written for the test."""

import time

import pytest

from postwatch.llm.page_text import extract_pages, main_text

LONG = "A sentence of the article that is long enough to look like running prose."
MORE = "Another one, which says about as much as the first and is nearly as long."
PAGES = {
    f"<nav><a>Home</a><a>News</a></nav><article><h1>T&eacute;</h1><p>{LONG}<p>End.</article><footer>&copy; x</footer>": f"Té\n{LONG}\nEnd.",
    f"<header><h1>Site</h1></header><div class='text'><p>{LONG}</p>\n<p>{MORE}</p></div><div id=sidebar><p>{MORE}</p></div>": f"{LONG}\n{MORE}",
    f"<article><header><h1>Title</h1></header><p>{LONG}</p><section class='comments'><p>{MORE}</p></section><p>Last</article>": f"Title\n{LONG}\nLast",
    f"<main><p>{LONG}</p><form><p>{MORE}</p></form><div class='cookie-notice'>{MORE}</div><script>'</p>'</script></main>": LONG,
    "<p>a<br>b <i>c</i>d  \n e</p>": "a b cd e",
    "plain &amp; simple": "plain & simple",
    "<nav>menu</nav>": "",
    "": "",
}


@pytest.mark.parametrize("html", PAGES)
def test_main_text(html):
    assert main_text(html) == PAGES[html]


BODY = "".join(f"<p>{LONG} {i}</p>" for i in range(8))
TEXT = "\n".join(f"{LONG} {i}" for i in range(8))
MENU = "<nav><a>Home</a></nav>"
REPLIES = "".join(f"<div class='comment'><p>{MORE}</p></div>" for _ in range(30))


@pytest.mark.parametrize("page", [
    "<article class='post category-social'>{}</article>",
    "<div class='content with-sidebar'>{}<div class='sidebar'><p>" + MORE + "</p></div></div>",
    "<article class='post no-comments'><header><h1>Title</h1></header>{}</article><div class='about'><p>" + MORE + "</p></div>",
    "<form>" + MENU + "<div class='content'>{}</div><div class='related'><p>" + MORE + "</p></div></form>",
    "<form id='page-with-menu'><article class='post no-comments'>{}</article></form>",
])
def test_a_name_or_form_around_the_article_does_not_hide_it(page):
    title = "Title\n" if "Title" in page else ""
    assert main_text(f"<body>{MENU}{page.format(BODY)}<footer>{MORE}</footer></body>") == title + TEXT


@pytest.mark.parametrize("page", [
    "<article>{}<section id='comments'>" + REPLIES + "</section></article>",
    "<div><div>{}</div><div id='comments'>" + REPLIES + "</div></div>",
    "<div class='cookie-notice'>" + BODY * 3 + "</div><div>{}</div>",
])
def test_long_comments_and_notices_stay_out(page):
    assert main_text(f"<body>{MENU}{page.format(BODY)}</body>") == TEXT


def test_an_advert_longer_than_the_article_stays_out():
    for tag in ("article", "div"):
        assert main_text(f"<body>{MENU}<div class='ad'>{LONG}</div><{tag}><h1>Title</h1><p><b>Short.</b></{tag}></body>") == "Title\nShort."


def test_nothing_around_most_of_the_content_is_lost():
    many = "".join(f"<p>{LONG} {i}</p>" for i in range(20))
    text = "\n".join(f"{LONG} {i}" for i in range(20))
    for lead in ("lead", MORE):
        assert main_text(f"<div><h1>Title</h1><div><p>{lead}</p></div><div>{many}</div></div>") == f"Title\n{lead}\n{text}"
    assert main_text(f"<div><div>{many}</div><div><p>{MORE}</p></div></div>") == f"{text}\n{MORE}"
    parts = f"<body>{MENU}<div><article>{many}</article><article>{BODY}</article></div></body>"
    assert main_text(parts) == f"{text}\n{TEXT}"


@pytest.mark.parametrize("tag", ["section id='related-work'", "section id='menu'", "div class='side-effects'"])
def test_a_section_of_the_article_stays_whatever_its_name(tag):
    page = f"<article><h1>Title</h1>{BODY}<{tag}><h2>More</h2>{BODY}</{tag.split()[0]}><div class='ad'><p>{MORE}</p></div></article>"
    assert main_text(f"<body>{MENU}{page}</body>") == f"Title\n{TEXT}\nMore\n{TEXT}"
    links = f"<{tag}>" + "<ul>" + "<li><a href='/'>x</a></li>" * 9 + f"</ul></{tag.split()[0]}>"
    assert main_text(f"<article>{BODY}{links}</article>") == TEXT


def test_a_title_right_before_the_article_stays():
    assert main_text(f"<body>{MENU}<h1>Title</h1><article>{BODY}</article></body>") == f"Title\n{TEXT}"
    assert main_text(f"<body><h1>Site</h1><article><h1>Title</h1>{BODY}</article></body>") == f"Title\n{TEXT}"


def test_a_menu_without_an_end_does_not_hide_the_page():
    assert main_text(f"<body><nav><a>Home</a><article><h1>Title</h1>{BODY}</article></body>") == f"Title\n{TEXT}"
    assert main_text(f"<body><article>{BODY}</article><footer>{LONG}</body>") == TEXT


def test_very_many_open_tags_take_seconds():
    began = time.process_time()
    assert main_text("<div>" * 100_000 + BODY) == TEXT
    assert main_text("".join(f"<div>{k}" for k in range(50_000))).count("\n") == 49_999
    assert main_text("<p>x</b></i></section>" * 50_000).count("x") == 50_000
    assert time.process_time() - began < 30


def test_no_block_of_a_long_article_is_lost():
    blocks = [f"{LONG} {i}" if i % 3 else str(i) for i in range(5000)]
    assert main_text("<article>" + "".join(f"<p>{b}</p>" for b in blocks) + "</article>") == "\n".join(blocks)


def test_all_rows_are_returned(spark):
    rows = [(1, "u", "<p>x", 3), (1, "u", "<p>x", 3), (2, None, None, 3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")
    assert sorted(map(tuple, extract_pages(pages).collect()), key=str) == [(1, "u", "x", 1), (1, "u", "x", 1), (2, None, "", 0)]
    assert extract_pages(pages.limit(0)).collect() == []
