"""Main text of pages made up for the test."""

import random

from tilefactor.llm.html_text import extract_text, page_lines, shared_lines

NOTICE = "We use small files to remember you"


def texts(spark, rows):
    frame = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    return {r.page_id: r.text for r in extract_text(frame).collect()}


def test_markup_tells_articles_from_the_rest():
    html = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="header-fixed">
      <nav><ul><li><a href=/a>Menu</a></nav><div class="ad">Buy <b>now</b></div><script>var x = "</p>";</script>
      <article><header><h1>A &amp; B</h1></header><p>One<br>two <b>th</b>ree&nbsp; four <!-- no --><form><input>name</form>
      <p>5 &lt; 6 &copy <div class='comments'><p>first!</p></div></article><footer>&copy; me</footer>"""
    article, loose = page_lines(html)
    assert " ".join(article) == "A & B One two three four 5 < 6 ©"
    assert loose == []


def test_names_that_only_resemble_asides_keep_their_text():
    html = """<article><div class="article-header"><h1>Title</h1></div><p class="ad-free">Kept</p><p class=header>lead</p>
      <section id="social-history">whole</section><div class="ad-slot top">buy</div><ul id='user-comments'><li>first!</ul>
      <article class="comment">second!</article><span class="share">tell</span> end</article><div class="page-header">site</div>"""
    article, loose = page_lines(html)
    assert " ".join(article) == "Title Kept lead whole end"
    assert loose == []


def test_pages_without_articles_lose_what_the_nearest_page_shares(spark):
    page = lambda k: f"<div>{NOTICE}</div><p>Text of page {k} that no other page has at all</p><p>again {k}</p><div>Imprint</div>"
    rows = [(k, f"http://a.com/x/{k}", page(k)) for k in range(4)] + [(9, "http://b.com/", page(9)), (10, "http://a.com/x/0", page(0))]
    found = texts(spark, rows)
    assert found[2] == "Text of page 2 that no other page has at all again 2"
    assert found[9].startswith(NOTICE)
    assert found[0] == found[10]


def test_pages_with_articles_are_compared_too(spark):
    page = lambda k: (f"<div>{NOTICE}</div><h1>Headline {k}</h1><article><p>Shared by both</p><p>Text of page {k} that no other page"
                      f" has, longer than all that the two share</p></article><div>Imprint</div>")
    found = texts(spark, [(k, f"http://a.com/x/{k}", page(k)) for k in range(3)] + [(9, "http://b.com/", page(9))])
    text = "Shared by both Text of page {} that no other page has, longer than all that the two share"
    assert [found[k] for k in range(3)] == [f"Headline {k} {text.format(k)}" for k in range(3)]
    assert found[9] == text.format(9)


def test_odd_rows(spark):
    rows = [(1, None, None), (2, "no address", ""), (3, "http://a.com", "plain text"), (3, "http://a.com", "plain text"),
            (None, "http://a.com/b", "<article>" + "<p>word</p>" * 30_000), (4, "http://a.com/c", "<nav>never closed <p>x"), (5, None, "<a <b")]
    found = texts(spark, rows)
    assert (found[1], found[2], found[3], found[4]) == ("", "", "plain text", "")
    assert found[None] == " ".join(["word"] * 30_000)
    assert texts(spark, []) == {}


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(2)
    for _ in range(200):
        a, b = (rng.sample("abcdefghij", rng.randint(0, 10)) for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found = [a[k] for k in sorted(shared_lines(a, b))]
        rest = iter(b)
        assert len(found) == best[-1][-1] and all(x in rest for x in found)
    assert shared_lines(["x"] * 5 + ["y"], ["x"] * 3) == {0, 1, 2}
