"""Main text of small made-up pages."""

import time

from tillwise.llm.main_text import extract_main_text, page_blocks

ARTICLE = ("<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t='</p>';</script></head><body>"
           "<nav><ul><li><a href='/a'>Home</a></li></ul></nav><!-- x --><div class='ad'>Buy <b>now</b></div>"
           "<article><h1>A &amp; B</h1><p><b>Bold  start.<br><p>Second\n par&eacute;.</p>loose"
           "<div class='comments'><p>Nice!</p></div></article><footer>&copy; site</footer></body></html>")


def _texts(spark, rows):
    pages = spark.createDataFrame([(i, u, h, "x") for i, u, h in rows], "page_id long, url string, html string, text string")
    got = extract_main_text(pages).collect()
    assert all(r.n_chars == len(r.text) for r in got)
    return {r.page_id: r.text for r in got}


def test_article_without_decoration_and_odd_pages(spark):
    got = _texts(spark, [(1, "http://a.b/c", ARTICLE), (2, None, None), (3, "x", ""), (4, "http://a.b", "plain <text"),
                         (5, "http://q.r/", "<p>" * 3000 + "deep"), (6, "http://a.b/c", ARTICLE)])
    assert got[1] == got[6] == "A & B\nBold start.\nSecond paré.\nloose"
    assert got[2] == got[3] == "" and got[4].startswith("plain") and got[5] == "deep"


def test_branches_that_repeat_across_a_site_go(spark):
    page = "<body><div class=top>Welcome to us</div><div class=story><p>Story number {0} of many.</p></div><div>Call 123</div></body>"
    got = _texts(spark, [(i, f"https://site.org/{i}", page.format(i)) for i in range(12)]
                 + [(99, "https://other.org/", page.format(99))])
    assert all(got[i] == f"Story number {i} of many." for i in range(12))
    assert got[99] == "Welcome to us\nStory number 99 of many.\nCall 123"


def test_branches_that_repeat_go_from_articles_too(spark):
    page = ("<body><article><h1>Title {0}</h1><p>Story number {0}.</p><div class=tip><p>Call us now</p><p>or write</p></div>"
            "<p>The end of {0}.</p></article><footer>{1}</footer></body>")
    got = _texts(spark, [(i, f"https://site.org/{i}", page.format(i, i)) for i in range(12)]
                 + [(100 + i, f"https://copies.org/{i}", page.format(7, i)) for i in range(12)])
    assert all(got[i] == f"Title {i}\nStory number {i}.\nThe end of {i}." for i in range(12))
    assert all(got[100 + i] == "Title 7\nStory number 7.\nCall us now\nor write\nThe end of 7." for i in range(12))


def test_class_words_never_hide_the_main_text():
    page = ("<html class='no-cookies'><body class='has-sidebar'><div class='sidebar-wrap'><p>Before</p>{}</div>"
            "<div class='sidebar'>Links</div></body></html>")
    article = "<article class='post category-social'><p>Story</p><div class='share'>Tell</div></article>"
    comments = "<div id='comments'><p>Two replies</p><article class='comment'>Nice</article><article>Good</article></div>"
    for html in (page.format(article + comments), page.format(f"<main class='banner'>{article}{comments}</main>")):
        roles = {text: role for _, role, text in page_blocks(html)}
        assert roles == {"Before": "", "Story": "main", "Tell": "aside", "Two replies": "aside", "Nice": "aside", "Good": "aside",
                         "Links": "aside"}
    assert [b[1:] for b in page_blocks("<body class='has-sidebar'><p>Text</p></body>")] == [("", "Text")]


def test_headings_that_every_page_has_stay(spark):
    page = ("<article><h1>Dish {0}</h1><h2>Ingredients</h2><ul><li>{0} eggs</li></ul><h2>Method</h2><p>Stir {0} times.</p>"
            "<div class=tip><h2>Hungry?</h2><p>See our shop</p></div></article>")
    got = _texts(spark, [(i, f"https://cook.org/{i}", page.format(i)) for i in range(12)])
    assert all(got[i] == f"Dish {i}\nIngredients\n{i} eggs\nMethod\nStir {i} times." for i in range(12))


def test_a_form_around_the_page_hides_no_article():
    html = "<form><p>Search</p><article><p>Story</p><form><label>Your mail</label></form><p>End</p></article></form>"
    assert [text for _, role, text in page_blocks(html) if role == "main"] == ["Story", "End"]


def test_a_deeply_nested_page_takes_linear_time():
    n = 90_000
    start = time.process_time()
    blocks = page_blocks("<div>x" * n + "</i>" * n + "</div>" * n)
    assert len(blocks) == n and time.process_time() - start < 20


def test_empty_table(spark):
    assert _texts(spark, []) == {}
