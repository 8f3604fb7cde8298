"""Main text of made-up pages, and the decoding against trying all sets of elements."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from parcelpulse.llm.html_extraction import extract_main_text, fit_extractor, kept_elements

from .rows import sentence

ARTICLES = ["<article>{}</article>", '<div class="post-content">{}</div>', "<main><div>{}</div></main>"]
AROUND = ['<nav><ul><li><a href="/">{}</a><li><a href="/x">{}</a></ul></nav>', '<div class="sidebar"><p>{} {}</p></div>', "<footer>&copy; {} {}</footer>",
          '<form action="/s"><label>{}</label><button>{}</button></form>', '<section id="comments"><h3>{}</h3><p>{}</p></section>', '<div class="ad">{} {}</div>']


def page(rng: random.Random) -> tuple[str, str]:
    """An invented page and its main text."""
    blocks = [sentence(rng, rng.randint(1, 60)) + "." for _ in range(rng.randint(1, 8))]
    around = [rng.choice(AROUND).format(sentence(rng, 4), sentence(rng, rng.randint(2, 30))) for _ in range(4)]
    inside = "".join(f"<p>{b.replace(' ', rng.choice([' ', '<br>', ' &#32;<b>']))}" + rng.choice(["</p>", ""]) for b in blocks[1:])
    body = f"<h1>{blocks[0]}</h1>{inside}" + (around[3] if rng.random() < 0.4 else "")
    return (f"<!DOCTYPE html><html><head><title>{blocks[0]}</title><style>p{{}}</style></head><body>{around[0]}{around[1]}<script>var a='<p>no</p>'</script>"
            f"{rng.choice(ARTICLES).format(body)}{around[2]}", "\n".join(blocks))


@pytest.fixture(scope="module")
def scorer(spark):
    rng = random.Random(1)
    return fit_extractor(spark.createDataFrame([page(rng) for _ in range(400)] + [(None, "x")], "html string, text string"))


def test_finds_the_main_text_of_new_pages(spark, scorer):
    rng = random.Random(2)
    pages = [page(rng) for _ in range(200)]
    rows = [(k, html, "old") for k, (html, _) in enumerate(pages)]
    found = {r.id: r.text for r in extract_main_text(spark.createDataFrame(rows, "id long, html string, text string"), scorer).collect()}
    assert sum(found[k] == text for k, (_, text) in enumerate(pages)) >= 195


def test_odd_pages(spark, scorer):
    rows = [(1, None), (2, ""), (3, "<nav><a href='/'>Home</a></nav>"), (4, "<!-- <p>open"), (5, "<article><p>A &amp; B &lt;c&gt;\n\t é.</p></article>"), (5, "</div></p>")]
    found = [r.text for r in extract_main_text(spark.createDataFrame(rows, "id long, html string"), scorer).collect()]
    assert found[:4] == ["", "", "", ""] and found[4] == "A & B <c> é."
    assert extract_main_text(spark.createDataFrame([], "id long, html string"), scorer).collect() == []


def test_decoding_finds_the_best_allowed_set():
    rng = np.random.default_rng(3)
    for _ in range(50):
        parents = [-1, *(int(rng.integers(0, k)) for k in range(1, 9))]
        scores = rng.normal(size=9)
        allowed = [s for s in product([0, 1], repeat=9) if s[0] and all(not s[k] or s[parents[k]] for k in range(1, 9))]
        assert tuple(kept_elements(parents, scores).astype(int)) == max(allowed, key=lambda s: float(np.dot(s, scores)))
