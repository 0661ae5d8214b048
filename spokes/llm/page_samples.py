"""Labelled web pages to learn from: articles in many kinds of markup, among everything that surrounds them.

A page is put together from the snippets below, with invented words.  Each block of its article
begins with ``KEPT``; the label goes by that mark.
"""

from __future__ import annotations

import random
import re

KEPT = "\x02"

#: What stands around an article.  ``W`` becomes a few words, ``S`` sentences, ``L`` a link.
MENUS = [
    "<nav><ul><li>L</li><li>L</li><li>L</li><li>L</li></ul></nav>",
    '<nav class="navbar main-nav">L L L L L</nav>',
    '<div class="menu"><ul><li>L<li>L<li>L</ul></div>',
    '<div id="navigation">L | L | L | L</div>',
    '<ul class="breadcrumb breadcrumbs"><li>L</li><li>L</li><li>W</li></ul>',
    '<div role="navigation"><p>L</p><p>L</p></div>',
    '<div class="pagination pager">L L W L</div>',
    '<table class="topnav"><tr><td>L</td><td>L</td><td>L</td></tr></table>',
]
HEADERS = [
    '<header><h1>W</h1><p>S</p></header>',
    '<header class="site-header"><div class="logo">L</div><p class="tagline">W</p></header>',
    '<div id="header" class="masthead banner"><h2>L</h2><p>W</p></div>',
    '<div id="header"><h1>W</h1></div>',
    '<div class="header branding"><h1>L</h1><p>S</p></div>',
    '<div role="banner"><p>W</p>L</div>',
    '<div class="topbar"><p>W</p><p>L</p></div>',
]
FOOTERS = [
    "<footer>&copy; W &middot; S</footer>",
    "<footer><p>S</p><ul><li>L</li><li>L</li></ul><p>&copy; 2020 W. All rights reserved.</p></footer>",
    '<div id="footer" class="site-footer"><p>&copy; W</p><p>S</p>L L</div>',
    '<div class="copyright legal"><p>S</p></div>',
    '<div role="contentinfo"><p>W</p><p>S</p></div>',
]
SIDEBARS = [
    "<aside><h3>W</h3><p>S</p><ul><li>L</li><li>L</li></ul></aside>",
    '<div class="sidebar widget"><h4>W</h4><p>S</p><p>L</p></div>',
    '<div id="right-column" role="complementary"><h3>W</h3><ul><li>L</li><li>L</li></ul><p>S</p></div>',
    '<div class="related recommended"><h3>W</h3><ul><li>L</li><li>L</li><li>L</li></ul></div>',
    '<section class="popular trending more-stories"><h2>W</h2><p>L</p><p>S</p></section>',
    '<div class="author-box about-author bio"><h4>W</h4><p>S</p></div>',
    '<div class="tags categories">L L L</div>',
]
NOTICES = [
    '<div class="cookie-notice consent gdpr"><p>S</p><button>W</button></div>',
    '<div id="cookies" class="banner"><p>S</p>L</div>',
    '<div class="alert notice warning"><p>S</p></div>',
    '<dialog class="modal popup overlay"><h2>W</h2><p>S</p></dialog>',
    '<noscript><p>S</p></noscript>',
    '<div class="paywall subscribe"><p>S</p>L</div>',
    '<div role="alert"><p>S</p></div>',
]
ADVERTS = [
    '<div class="ad">S</div>',
    '<div class="ads advert"><p>S</p></div>',
    '<div class="advertisement sponsored"><h3>W</h3><p>S</p>L</div>',
    '<div id="promo" class="promotion banner-ad"><p>S</p></div>',
    '<div class="adsbox sponsor"><a href="/x">S</a></div>',
]
FORMS = [
    "<form><p>W</p><label>W</label><input><button>W</button></form>",
    '<form class="search"><input><button>W</button></form>',
    '<form class="newsletter signup"><h3>W</h3><p>S</p><select><option>W<option>W</select><textarea>W</textarea></form>',
    '<div class="newsletter subscribe"><h3>W</h3><p>S</p></div>',
    '<div class="share social sharing"><ul><li>L</li><li>L</li></ul></div>',
    '<div class="login register"><p>S</p>L</div>',
]
COMMENTS = [
    '<section id="comments"><h2>W</h2><article class="comment"><h4>W</h4><p>S</p><p>S</p></article><div class="comment"><p>S</p></div></section>',
    '<div class="comments discussion"><h3>W</h3><ol><li><p>W</p><p>S</p></li><li><p>W</p><p>S</p></li></ol></div>',
    '<ul class="comment-list replies"><li class="reply"><b>W</b><p>S</p><p>S</p></li></ul>',
    '<div id="disqus" class="comment-thread"><div class="comment-body"><p>S</p></div><div class="comment-body"><p>S</p></div></div>',
]
#: Frames of an article; ``A`` becomes its blocks.
ARTICLES = [
    "<article>A</article>",
    '<article class="post"><div class="entry-content">A</div></article>',
    "<main>A</main>",
    "<main><article>A</article></main>",
    '<div class="article-body story">A</div>',
    '<div id="content">A</div>',
    '<div id="main" class="content main-content"><div class="text">A</div></div>',
    '<div class="container"><div class="row"><section class="article">A</section></div></div>',
    '<div role="main">A</div>',
    '<div itemprop="articleBody" class="post-content">A</div>',
    "<div>A</div>",
    "<table><tr><td>A</td></tr></table>",
]
#: Blocks of an article; ``K`` marks and fills one.
PARAGRAPHS = ["<p>K</p>"] * 12 + [
    "<p>K", "<p><b>K<br>", "<h2>K</h2>", "<h3>K</h3>", "<ul><li>K</li><li>K</li><li>K</li></ul>", "<ol><li>K<li>K</ol>",
    "<blockquote><p>K</p></blockquote>", "<pre>K</pre>", "<figure><img src=x><figcaption>K</figcaption></figure>", "<div>K</div>",
    "<table><tr><th>K</th><td>K</td></tr></table>", "<p>K <a href='/y'>W</a> W.</p>", "<p>K<a href='/y'>S</a></p>", "<dl><dt>K<dd>K</dl>",
]


def labelled_page(pick: random.Random) -> str:
    """One page, the same for the same state of ``pick``."""

    def words(low: int, high: int) -> str:
        return " ".join("".join(pick.choices("aeinorstlu", k=pick.randint(1, 9))) for _ in range(pick.randint(low, high)))

    def sentences(most: int) -> str:
        return " ".join(words(1, 14).capitalize() + pick.choice("...?!") for _ in range(pick.randint(1, most)))

    def fill(snippet: str) -> str:
        made = {
            "W": lambda: words(1, 3), "S": lambda: sentences(4), "L": lambda: f'<a href="/{words(1, 1)}">{words(1, 3)}</a>',
            "K": lambda: KEPT + pick.choice([lambda: words(1, 6), lambda: sentences(1), lambda: sentences(3), lambda: sentences(9)])(),
        }
        return re.sub(r"\b[WSLK]\b", lambda m: made[m[0]](), snippet)

    def some(kinds: list[list[str]], chance: float) -> str:
        return "".join(fill(pick.choice(kind)) for kind in pick.sample(kinds, len(kinds)) if pick.random() < chance)

    inner = [fill("<h1>K</h1>")] if pick.random() < 0.8 else []
    for _ in range(pick.choice([0, 1, 2, 4, 9])):
        inner.append(fill(pick.choice(PARAGRAPHS)))
        if pick.random() < 0.2:
            inner.append(some([ADVERTS, FORMS, SIDEBARS, NOTICES, MENUS], 0.3))
    before = some([MENUS, HEADERS, NOTICES, ADVERTS, FORMS, SIDEBARS], 0.45)
    after = some([SIDEBARS, ADVERTS, FORMS, COMMENTS, MENUS], 0.4) + some([FOOTERS, NOTICES], 0.7)
    title = fill("<title>S</title>")
    article = pick.choice(ARTICLES).replace("A", "".join(inner))
    if pick.random() < 0.15:
        return article + after  # a fragment of a page
    return f"<!DOCTYPE html><html><head>{title}<style>p {{}}</style></head><body>{before}{article}{after}</body></html>"
