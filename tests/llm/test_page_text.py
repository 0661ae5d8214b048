"""Main text of web pages: held-out accuracy, and pages written by hand for the test."""

import random
import time

import pytest

from spokes.llm.page_samples import labelled_page
from spokes.llm.page_text import extract_text, leaf_blocks, main_text, marked_blocks, trained_field

NEWS = """<!doctype html><html><head><title>Bridge opens</title><script>if (a < b) { x("</p>") }</script></head><body>
<div id="cookiebar" class="cookie-bar"><p>We use cookies to improve this site. Read more in our policy.</p><button>Accept</button></div>
<header class="page-header"><a href="/">The Daily</a><p>News from the valley since 1901.</p></header>
<nav aria-label="Main"><a href="/n">News</a> <a href="/s">Sport</a></nav>
<main><article><h1>New bridge opens &amp; traffic eases</h1>
<p>The new bridge over the
   river opened on&nbsp;Monday.<p>Yes.</p><p>Some 5&thinsp;000 people <a href="/b">came to see it</a>.</p>
<div class="ad-slot sponsored"><p>Buy a boat today. Only this week.</p></div>
<h2>What comes next</h2><ul><li>New lights<li>A cycle lane</ul></article></main>
<aside class="right-sidebar"><h3>Most read</h3><p>Ten walks for a rainy day.</p></aside>
<section id="comments"><h2>2 comments</h2><div class="comment"><p>What a lovely bridge, I went there with my family.</p></div></section>
<footer><p>Copyright The Daily. All rights reserved.</p></footer></body></html>"""
NEWS_TEXT = [
    "New bridge opens & traffic eases", "The new bridge over the river opened on Monday.", "Yes.", "Some 5 000 people came to see it.",
    "What comes next", "New lights", "A cycle lane",
]
BLOG = """<body><div id="header"><h1>My blog</h1></div><div class="menu"><ul><li><a href=/>Home</a></li><li><a href=/a>About</a></li></ul></div>
<div class="post-content"><h2>On bread</h2><p>Bread needs time.<br>And salt.</p><blockquote>Knead it well.</blockquote>
<form class="newsletter-form"><p>Get new posts by mail every week.</p><input name="mail"></form><p>Bake it hot.</p></div>
<div class="comments-area"><h3>Comments</h3><p>I tried this and it was very good, thank you for the recipe.</p></div>
<div class="site-footer">Powered by nothing."""
BLOG_TEXT = ["On bread", "Bread needs time. And salt.", "Knead it well.", "Bake it hot."]


def test_held_out_pages():
    pick, field = random.Random(2_000), trained_field()
    right = blocks = 0
    for _ in range(400):
        found, labels = marked_blocks(labelled_page(pick))
        right += sum(a == b for a, b in zip(field.article_blocks(found), labels, strict=True)) if found else 0
        blocks += len(found)
    assert right / blocks > 0.99


@pytest.mark.parametrize("page, text", [(NEWS, NEWS_TEXT), (BLOG, BLOG_TEXT)])
def test_pages_written_by_hand(page, text):
    assert main_text(page, trained_field()).split("\n\n") == text


def test_broken_markup_stays_fast():
    start = time.time()
    for page in ("<a href=\"" * 3_000, "<div>" * 3_000 + "deep", "<p x='>" * 3_000, "< " * 30_000, "<" * 30_000, "word " * 400_000):
        list(leaf_blocks(page))
    assert time.time() - start < 20


def test_rows(spark):
    rows = [(1, "u", NEWS, "x"), (1, "u", NEWS, "x"), (None, None, None, None), (2, "v", "", "x"), (3, "w", "<article><p>Just this &am</article>", "x")]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    text = "\n\n".join(NEWS_TEXT)
    assert [tuple(r) for r in got] == [(1, "u", text, len(text))] * 2 + [(None, None, "", 0), (2, "v", "", 0), (3, "w", "Just this &am", 13)]
