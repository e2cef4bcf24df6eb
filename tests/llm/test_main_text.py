import pytest

from shelfwise.llm import main_text

SCHEMA = "page_id long, url string, html string, text string, n_chars string"
ARTICLE = ["A day at the sea", "We went by train & walked to the shore.", "The water was cold, but nobody minded it much.", "Home late."]

# Pages made up for the test; all hold the same article.
MARKED = """<!doctype html><html><head><title>Sea</title><style>p > a {}</style></head><body class="has-sidebar">
<header><h2>The site with a very long and winding name</h2></header><nav><ul><li><a href=/>Home</a></ul></nav>
<div class=notice>We keep cookies, as every other page that you read today does as well.</div>
<article><header><h1>A day at the sea</h1><p>by Somebody</p></header>
<p>We went by <b>train</b> &amp; walked\n to&nbsp;the shore.<p title="a > b">The water was cold,<br>but nobody minded it much.
<div class="ad-box">Buy <div>our</div> towels now</div><form><input name=q> Subscribe <button>Go</button></form>
<script>document.write("<p>not text</p>")</script><!-- <p>nor this</p> --><p>Home late.</p>
<section id="comments"><article><p>What a lovely report of a day, I wish that I had been there too!</p></article></section>
</article><aside><p>More reports of days at the sea, in the hills and on the lakes of the north</p></aside><footer>(c) Somebody</footer>"""
PLAIN = """<html><body><form id="page-form"><table><tr><td><a href=1>News</a></td><td><a href=2>Sport</a></td><td><a href=3>Weather today</a></td></tr></table>
</form><div class="post-content"><h1>A day at the sea</h1><p>We went by train &amp; walked to the shore.</p><p>The water was cold, but nobody minded it much.</p>
<div class="share">Tell your friends about it</div><p>Home late.</p></div><ul><li><a href=4>Terms of use</a></li><li><a href=5>About this site</a></li></ul></body></html>"""


@pytest.fixture(scope="module")
def weights(spark):
    pages = spark.createDataFrame([(i, None, MARKED, None, None) for i in range(5)], SCHEMA)
    return main_text.learn_weights(pages)


def test_only_the_article_is_left(weights):
    assert main_text.main_text(MARKED, weights).split("\n") == ARTICLE


def test_pages_without_marks_use_what_marked_pages_teach(weights):
    assert main_text.main_text(PLAIN, weights).split("\n") == ARTICLE


def test_best_run_equals_trying_all_runs():
    import itertools
    import random

    draw = random.Random(4)
    for _ in range(300):
        scores = [draw.choice([-3.0, -1.0, 0.5, 2.0]) for _ in range(draw.randint(0, 9))]
        low, high = main_text.best_run(scores)
        tried = [sum(scores[a:b]) for a, b in itertools.combinations(range(len(scores) + 1), 2)]
        assert sum(scores[low:high]) == max([0.0, *tried])


def test_odd_pages(spark):
    # long, broken and empty pages, made up for the test
    pages = {1: None, 2: "", 3: "no markup &lt;here&gt;", 4: "<p>", 5: "<script>never closed <p>text</p>", 6: "<!-- never closed <p>text</p>",
             7: "<p title='>never closed <p>text</p>", 8: "<article></article>", 9: "<p>" + "word " * 200_000 + "</p>", 10: "<b>" * 50_000 + "deep", 11: "a < b"}
    rows = [(i, None, page, "x", None) for i, page in pages.items()] + [(3, None, pages[3], "x", None)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows) and found[0].asDict().keys() == {"page_id", "url", "text", "n_chars"}
    texts = {row.page_id: row.text for row in found}
    assert all(row.n_chars == len(row.text) for row in found)
    assert [texts[i] for i in (1, 2, 4, 5, 6, 8)] == [""] * 6
    assert texts[3] == "no markup <here>" and texts[7] == "never closed\ntext" and texts[11] == "a < b"
    assert len(texts[9]) == 999_999 and texts[10] == "deep"
    assert main_text.extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0
