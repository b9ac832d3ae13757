"""Main text of pages made up for the test."""

import random

import pytest

from edgeforge.llm.main_text import best_run, extract_main_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header class="top">Site name and a long slogan that says many words about it</header>
<nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="cookie-notice">We use cookies for many good reasons indeed.</div>
<article><h1>T&eacute;st &amp; title</h1><p>First  <b>bold</b><a href='x>y'>link</a>\n text.<p>One.</p>
<div class="ad">Buy this thing now</div><ul><li>Item</li></ul>{extra}<p>End</p></article>
<aside>Related</aside><section id="comments"><p>{comment}</p></section><footer>&copy; Site</footer></body></html>"""


def test_articles_come_out_whole_and_alone(spark):
    long = " ".join(f"w{i}" for i in range(40_000))
    rows = [(1, PAGE.format(extra="", comment="Nice!"), "a"), (2, PAGE.format(extra=f"<p>{long}</p>", comment=long), None),
            (3, None, None), (4, "", None), (5, "plain &lt; text", None), (6, "<p>a<br>b</p><!-- <p>no</p> --><p>c", None), (7, "<nav>x</nav>", None)]
    pages = spark.createDataFrame(rows * 2, "page_id long, html string, text string")
    out = extract_main_text(pages)
    assert out.columns == ["page_id", "text"]
    got = {r.page_id: r.text for r in out.collect()}
    start = "Tést & title\n\nFirst boldlink text.\n\nOne.\n\nItem\n\n"
    assert got == {1: start + "End", 2: f"{start}{long}\n\nEnd", 3: "", 4: "", 5: "plain < text", 6: "a b\n\nc", 7: ""}
    assert out.count() == 14
    assert extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("wrapper", ['div class="site has-sidebar"', 'div class="no-sidebar"', 'div class="with-nav"',
                                     'div class="sidebar-layout"', 'div id="social"', "form"])
@pytest.mark.parametrize("element", ["article", "main"])
def test_wrappers_of_the_article_stay(wrapper, element):
    page = (f"<body><{wrapper}><nav>Menu of the site</nav><{element}><p>The whole story of the day.</p></{element}>"
            f"<section class='comments'><article>Nice!</article></section></{wrapper.split()[0]}></body>")
    weights = dict.fromkeys(["body", "/body", "div", "/div", "form", "/form"], 1.0)
    assert main_text(page, weights) == "The whole story of the day."


def test_layout_names_do_not_remove_text_without_an_article_element():
    assert main_text('<div class="no-sidebar"><p>All of it.</p></div><div class="sidebar">Links</div>', {}) == "All of it."


def test_the_article_stays_whole():
    # Names that only contain a word such as "share", short blocks at both ends, and tags that cost a lot.
    page = ("<nav>Menu</nav><article><div><h1>Shares</h1></div><h2 id='related-work'>Related work</h2><div class='share-price'>The price rose.</div>"
            "<div class='ad'>Buy now</div><div class='comment-list'>Nice!</div><div><p>End.</p></div></article>")
    assert main_text(page, {"div": 9.0, "/div": 9.0}) == "Shares\n\nRelated work\n\nThe price rose.\n\nEnd."


@pytest.mark.parametrize("wrapper", ["form", "div id='search-engines-explained'", "div class='share-price'"])
def test_text_without_an_article_element_stays(wrapper):
    page = f"<nav>Menu of the site</nav><{wrapper}><p>All about one thing.</p><p>And more.</p></{wrapper.split()[0]}><div class='site-footer'>Imprint</div>"
    assert main_text(page, {}) == "All about one thing.\n\nAnd more."


def test_best_run_like_all_runs():
    rng = random.Random(2)
    weights = {"p": 0.5, "div": 3.0, "/div": 2.0}
    for _ in range(300):
        parts = [("text", "w " * rng.randint(0, 5) + "w") if rng.random() < 0.5 else ("tag", rng.choice(list(weights))) for _ in range(rng.randint(0, 12))]
        value = lambda start, end: sum(v.count(" ") + 1 if kind == "text" else -weights[v] for kind, v in parts[start:end])
        assert value(*best_run(parts, weights)) == max(value(i, j) for i in range(len(parts) + 1) for j in range(i, len(parts) + 1))
