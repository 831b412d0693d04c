"""Main text of pages made up for the tests, and minimum cuts against all labellings."""

import itertools
import random
import time

from wxspark.llm import queries
from wxspark.llm.main_text import content_cost, extract_main_text, main_text, minimum_cut, read_blocks

LONG = "This paragraph is long enough to look like the text of an article, with commas, and some more words."

PAGE = f"""<!DOCTYPE html><html><head><title>Title</title><style>p {{ }}</style><script>if (a < b) document.write("<p>no</p>")</script></head>
<body class="with-sidebar"><header><a href="/">Site name</a></header><nav><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></nav>
<div class="cookie-notice">We use cookies to make this site better for you, accept them all or choose some.</div>
<article><header><h1>A &amp; B</h1></header><p>{LONG}<p>Short&nbsp;one.<div class="ad">Buy this now, it is cheap and good and sold only here today.</div>
<ul><li>first <b>bo</b>ld</li><li>second</li></ul><!-- hidden <p>x</p> --><p>Last<br>line.</p></article>
<aside><p>{LONG}</p></aside><form><p>Your name <input name=x></p></form>
<section id="comments"><p>Reader: {LONG}</p></section><footer>&copy; 2020 Site name, all rights reserved</footer></body></html>"""


def test_article_without_what_surrounds_it():
    assert main_text(PAGE) == f"A & B {LONG} Short one. first bold second Last line."


def test_page_without_article_element():
    page = f"<body><div id=menu><a href=x>Home</a> <a href=y>News</a></div><div><p>{LONG}</p><p>{LONG}</p></div><div class=footer>Contact us</div>"
    assert main_text(page) == f"{LONG} {LONG}"


def test_names_of_subjects_and_words_in_attributes():
    wordpress = f'<body><div class="post-12 post type-post hentry category-news tag-politics"><p>{LONG}</p><p>Short.</p></div><div class="tag-links">Politics</div>'
    assert main_text(wordpress) == f"{LONG} Short."
    assert main_text(f'<article data-title="The hidden city" title=\'display: none\'><p>{LONG}</p></article>') == LONG
    assert main_text(f'<article><p hidden>{LONG}</p><p style="display:none">x</p><p aria-hidden=true>y</p><p>Seen.</p></article>') == "Seen."


def test_neighbours_correct_the_classifier():
    blocks = read_blocks(f"<body><div>{LONG}</div><div>Yes.</div><div>{LONG}</div>")
    assert [content_cost(*x) > 0 for x in blocks] == [True, False, True]
    assert main_text(f"<body><div>{LONG}</div><div>Yes.</div><div>{LONG}</div>") == f"{LONG} Yes. {LONG}"


def test_a_page_of_very_many_blocks():
    started = time.monotonic()
    section = f'<div class="menu"><a href=x>Home</a></div><div class="text">{LONG}</div><div class="text">Yes.</div><div class="ad">Buy.</div>'
    assert main_text(f"<body>{section * 10_000}").count("commas") == 10_000
    assert time.monotonic() - started < 30


def test_broken_and_empty_pages():
    assert main_text(None) == main_text("") == main_text("<html></html>") == main_text("<nav>x</nav>") == ""
    assert main_text(f"<article><p>{LONG} 1 < 2 <b>open") == f"{LONG} 1 < 2 open"
    assert main_text(f"<article><p>{LONG}<script>never closed") == LONG
    assert main_text("<p>" + "<div>" * 3000 + "x").strip() in ("", "x")


def test_minimum_cut_is_the_cheapest_labelling():
    pick = random.Random(5)
    for _ in range(200):
        n = pick.randint(1, 7)
        costs = [pick.uniform(-3, 3) for _ in range(n)]
        edges = {(a, b): pick.uniform(0, 2) for a, b in itertools.combinations(range(n), 2) if pick.random() < 0.5}

        def total(labels):
            cut = sum(c for (a, b), c in edges.items() if labels[a] != labels[b])
            return cut + sum(abs(c) for c, x in zip(costs, labels) if (c > 0) != x)

        best = min(map(total, itertools.product([False, True], repeat=n)))
        assert abs(total(minimum_cut(costs, edges)) - best) < 1e-6


def test_whole_table(spark, sf0001, odd):
    for base in (sf0001, odd):
        pages = spark.read.parquet(f"{base}/pages.parquet")
        got = queries.extract_main_text(spark, base).collect()
        assert len(got) == pages.count()
        assert all(r.text is not None and r.n_chars == len(r.text) for r in got)


def test_rows_and_clashing_columns(spark):
    pages = spark.createDataFrame([(1, PAGE, 5), (1, PAGE, 5), (2, None, None)], "page_id int, html string, text int")
    got = extract_main_text(pages).collect()
    assert sorted(len(r.text) > 50 for r in got) == [False, True, True]
    assert extract_main_text(pages.limit(0)).count() == 0
