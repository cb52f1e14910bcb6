"""Main text of pages, with and without a marked article."""

from __future__ import annotations

import random

import pytest

from regflow.llm import page_text
from regflow.llm.page_text import extract_main_text, page_lines, shared_lines, wanted_kind

PAGES = "page_id long, url string, html string, text string"


def texts(spark, rows):
    table = spark.createDataFrame([(*r, "x") for r in rows], PAGES)
    return {r["page_id"]: r["text"] for r in extract_main_text(table).collect()}


def test_marked_article(spark):
    html = (
        "<html><head><title>t</title></head><body><nav><p>menu</p></nav><div class='ad'>buy</div><article><h1>A &amp; B</h1>"
        "<p><b>one\n  two</b>three<br>four<p>five<div class='comments'>nice!</div><form>mail</form></article><footer>end</footer>"
    )
    assert texts(spark, [(1, "http://h/a/1", html), (2, "http://h/a/2", html)]) == dict.fromkeys((1, 2), "A & B\n\none twothree four\n\nfive")


def main_text(html):
    lines = page_text.page_lines(html)
    wanted = page_text.wanted_kind(lines)
    return [text for text, kind in lines if kind == wanted]


def test_labels_of_enclosing_elements_spare_the_article():
    article = "<article><p>the text</p><section id='related-work'><p>earlier studies</p></section><div class='related-posts'>more</div></article>"
    for label in ("class='has-sidebar'", "id='no-comments'", "class='page sidebar'", "role='banner'"):
        assert main_text(f"<div {label}>{article}</div><p>imprint</p>") == ["the text", "earlier studies"]
    assert main_text("<div class='has-sidebar'><p>the text</p><div class='cookie-banner'>accept</div></div>") == ["the text"]
    assert main_text(f"{article}<div class='comments'><article><p>a comment, made up</p></article></div>") == ["the text", "earlier studies"]
    assert main_text("<p>a text without an article</p><div class='related'><article>teaser</article></div>") == ["a text without an article"]
    assert main_text(f"<nav>{article}</nav><p>text</p>") == ["text"]


def test_shared_lines_go_where_no_article_is_marked(spark):
    page = "<body><p>Welcome to our site</p><p>{}</p><p>All rights reserved</p></body>"
    own = ["first text, long enough to outweigh the template by far", "second text, also long enough to outweigh the template by far"]
    rows = [(i, f"http://h/x/{i}", page.format(t)) for i, t in enumerate(own)] + [(7, "http://other/x/1", page.format("alone"))]
    found = texts(spark, rows)
    assert [found[0], found[1]] == own
    assert found[7] == "Welcome to our site\n\nalone\n\nAll rights reserved"


def test_heavy_templates_go_and_copies_keep_their_text(spark):
    page = "<p>Welcome to our site, where you find everything about gardens</p>{}<p>All rights reserved by the owners</p>"
    short = [(i, f"http://h/x/{i}", page.format(f"<p>{t}</p>")) for i, t in enumerate(["roses", "tulips", "ferns", "moss"])]
    stored_again = [(i + 10, url + "?again", html) for i, url, html in short for _ in range(2)]
    assert texts(spark, short[:2]) == {0: "roses", 1: "tulips"}
    assert texts(spark, short + stored_again) == {i + n: t for i, t in enumerate(["roses", "tulips", "ferns", "moss"]) for n in (0, 10)}
    changed = [(20 + i, f"http://h/x/2/{i}", page.format(f"<p>a long text about the care of old trees</p><p>read {i} times</p>")) for i in range(2)]
    found = texts(spark, short + changed)
    assert [found[20], found[21]] == [f"a long text about the care of old trees\n\nread {i} times" for i in range(2)]


def test_neighbours_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(page_text, "BLOCK_PAGES", 5)
    rows = [(i, f"http://h/{i:03}", f"<p>the template of this site</p><p>text {i}</p>") for i in range(23)]
    rows += [(i + 100, "http://h/007", f"<p>the template of this site</p><p>another text</p><p>seen {i}</p>") for i in range(2)]
    found = texts(spark, rows)
    assert found == {i: f"text {i}" for i in range(23)} | {i + 100: f"another text\n\nseen {i}" for i in range(2)}


def test_every_version_of_a_page_loses_the_template(spark, monkeypatch):
    page = "<p>Welcome to our site, where you find everything about gardens</p><p>{}</p><p>All rights reserved</p>"
    own = {i: f"text {i} about the care of trees" for i in range(60)}
    urls = {i: "http://h/b/5" if i < 40 else f"http://h/{'ac'[i % 2]}/{i}" for i in own}
    rows = [(i, urls[i], page.format(text)) for i, text in own.items()]
    assert texts(spark, rows) == own
    monkeypatch.setattr(page_text, "BLOCK_PAGES", 7)
    assert texts(spark, rows) == own


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "", ""), (3, "http://h/", "just text"), (None, "http://h/", "<p>x</p>"), (3, "http://h/", "just text")]
    assert texts(spark, rows) == {1: "", 2: "", 3: "just text", None: "x"}
    assert texts(spark, []) == {}


def test_longest_common_subsequence():
    draw = random.Random(5)
    for _ in range(50):
        a, b = ([draw.choice("abcd") for _ in range(draw.randint(0, 12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        shared = shared_lines(a, b)
        rest = iter(b)
        assert len(shared) == best[-1][-1] and all(a[i] in rest for i in sorted(shared))


def main_text(html):
    lines = page_lines(html)
    wanted = wanted_kind(lines)
    return [text for text, kind in lines if kind == wanted]


# Made-up pages.
@pytest.mark.parametrize("label", [
    'class="user-comments"', 'class="comment-thread"', 'class="newsletter-signup"', 'class="social-media"', 'class="alert"',
    'id="disqus_thread"', 'class="story alert-box"',
])
def test_labelled_blocks_inside_an_article_go(label):
    assert main_text(f"<article><p>Story</p><div {label}><p>Not the story</p></div></article>") == ["Story"]


def test_comments_marked_as_articles_never_replace_the_story():
    comments = "<article><p>I read this twice and liked it a lot.</p></article>" * 3
    assert main_text(f'<div><p>Short story.</p></div><div class="comments">{comments}</div>') == ["Short story."]
    assert main_text('<div class="has-sidebar" id="no-comments"><article><p>Story</p></article></div>') == ["Story"]
