"""Main text of made-up pages, with and without marked content."""

from __future__ import annotations

import random
import time

import pytest

from moodtick.llm.html_extraction import Weights, extract_main_text, learn_weights, main_text, train_extractor


def page(rng, marked=True):
    words = lambda n: " ".join(f"w{rng.randrange(99)}" for _ in range(n))
    blocks = [words(rng.randrange(1, 60)) for _ in range(rng.randrange(1, 9))]
    body = "".join(f"<p>{b}</p>" for b in blocks)
    name = "article" if marked else "div"
    source = (f"<html><head><title>{words(5)}</title><style>p{{}}</style></head><body><nav><ul><li><a href='x'>"
              f"{words(2)}</a></li></ul></nav><div class=\"ad\">{words(25)}</div><{name}>{body}</{name}>"
              f"<footer>&copy; {words(12)}</footer></body></html>")
    return source, "\n\n".join(blocks)


def test_learned_weights_find_held_out_articles():
    rng = random.Random(1)
    weights = learn_weights([page(rng)[0] for _ in range(80)])
    held_out = [page(rng) for _ in range(100)]
    assert sum(main_text(source, weights) == text for source, text in held_out) >= 99


def test_blocks_references_and_asides():
    source = ("<article><h1>A &amp; B</h1><p>one\n <b>tw</b>o<br>three &lt;x&gt;<script>var t='</p>';</script>"
              "<form><p>name</p></form><div class='comments'><div>me too</div></div><p>four<!-- no --> five six</article>")
    assert main_text(source, Weights()) == "A & B\n\none two three <x>\n\nfour five six"


def test_names_of_states_and_left_out_end_tags():
    source = ("<article><h1>A fine title</h1><div class='post comments-open'><p>one two<p class='notice'>skip this"
              "<p>three four<ul><li class=ad>buy<li>five</ul><p>six</div></article>")
    assert main_text(source, Weights()) == "A fine title\n\none two\n\nthree four\n\nfive\n\nsix"


@pytest.mark.parametrize("piece", ["<a ", "<a href='", "<svg ", "</ ", "<!-- ", "< ", '"<b '])
def test_tags_that_never_close_take_one_pass(piece):
    began = time.monotonic()
    assert main_text("<p>some words</p>" + piece * 300_000, Weights()).startswith("some words")
    assert time.monotonic() - began < 5


def test_odd_pages(frame):
    rng = random.Random(2)
    rows = [(0, None), (1, ""), (2, "<p>"), (3, "a < b"), (4, "<script>never closed"), (5, page(rng)[0])]
    pages = frame(rows, "page_id long, html string")
    weights = train_extractor(pages)
    found = {r[0]: r[1] for r in pages.select("page_id", extract_main_text(pages.html, weights)).collect()}
    assert [found[i] for i in range(5)] == ["", "", "", "a < b", ""] and found[5]
    assert train_extractor(pages.limit(0)) == Weights()
