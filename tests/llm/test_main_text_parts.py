"""What belongs to an article and what stands in it; the pages are made up for the tests."""

import random
import time

import pytest

from marketlake.llm.main_text import _source_side, main_text

LONG = "The river rose for three days before the town began to move its grain to the mill on the hill. "
PAGE = "<html><body><nav><a href=/>Home</a></nav><article><h1>Floods</h1><p>{0}</p>{1}<p>{0}</p></article><footer>Imprint</footer></body></html>"


@pytest.mark.parametrize("part, text", [
    (f'<section id="social-effects"><h2>Social effects</h2><p>{LONG}</p></section>', ["Social effects", LONG.strip()]),
    ('<h2 id="related-work">Related work</h2>', ["Related work"]),
    ('<h2 id="search">Search</h2>', ["Search"]),
    ('<blockquote class="social-quote">We all helped.</blockquote>', ["We all helped."]),
    ("<p>So <math><mi>E</mi><mo>=</mo><mi>m</mi><annotation>E=m</annotation></math> holds.</p>", ["So E=m holds."]),
    (f'<div id="comments"><p>{LONG}</p></div>', []),
    (f'<section class="comment-list"><p>{LONG}</p></section>', []),
    (f'<div id="disqus_thread"><p>{LONG}</p></div>', []),
    ('<div class="ad">Buy two mills, get one free.</div>', []),
    ('<p class="ad">Buy two mills, get one free.</p>', []),
    ('<div class="share-buttons"><a href=x>Tell a friend</a></div>', []),
    ('<nav id="contents"><a href=#a>Part one</a></nav>', []),
])
def test_parts_of_an_article(part, text):
    assert main_text(PAGE.format(LONG, part)).split("\n") == ["Floods", LONG.strip(), *text, LONG.strip()]


def cost(side, towards, against, ties):
    return sum(a if keep else t for keep, t, a in zip(side, towards, against)) + sum(c for a, b, c in ties if side[a] != side[b])


def test_the_cut_is_the_cheapest():
    rng = random.Random(7)
    for _ in range(60):
        n = rng.randrange(1, 9)
        towards, against = ([float(rng.randrange(9)) for _ in range(n)] for _ in range(2))
        ties = [(k - 1, k, 0.5) for k in range(1, n)] + [(rng.randrange(n), rng.randrange(n), 1.0) for _ in range(n)]
        ties = [t for t in ties if t[0] != t[1]]
        best = min(cost([bool(bits >> k & 1) for k in range(n)], towards, against, ties) for bits in range(1 << n))
        assert cost(_source_side(towards, against, ties), towards, against, ties) == best


def test_a_long_page_is_quick():
    parts = "".join(f"<h2>Part {k}</h2><p>{LONG}</p><div class=ad>Buy now {k}</div>" for k in range(4000))
    start = time.perf_counter()
    assert main_text(PAGE.format(LONG, parts)).count("Part ") == 4000
    assert time.perf_counter() - start < 10
