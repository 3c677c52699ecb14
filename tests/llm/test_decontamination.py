"""Benchmark passages planted in made-up documents, against every window compared."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from moodtick.llm import decontamination


def grams(words, width):
    return Counter(tuple(words[i:i + width]) for i in range(len(words) - width + 1))


def brute_force(text, items):
    words, held = (text or "").lower().split(), {}
    for item, passage in items:
        wanted = (passage or "").lower().split()
        size, width = min(len(words), len(wanted)), min(5, len(wanted))
        for i in range(len(words) - size + 1 if size >= max(width, 1) else 0):
            a, b = grams(words[i:i + size], width), grams(wanted, width)
            similarity = (a & b).total() / (a | b).total()
            if similarity >= 0.8 and similarity > held.get(item, (0,))[0]:
                held[item] = (similarity, i, size)
    return {item: (round(s, 9), i, n) for item, (s, i, n) in held.items()}


def test_matches_every_window(frame, monkeypatch):
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(300)}"
    items = [(i, " ".join(word() for _ in range(rng.choice([12, 40, 60])))) for i in range(30)]
    items += [(90, None), (91, ""), (92, "w1 w2"), (93, "w1 " * 20)]
    texts = [None, "", "w1 w2", "W1 " * 25, items[0][1].upper()]
    for _ in range(60):
        words, passage = [word() for _ in range(rng.randrange(80))], rng.choice(items[:30])[1].split()
        if rng.random() < 0.5:
            passage[rng.randrange(len(passage))] = "edited"
        at = rng.randrange(len(words) + 1)
        texts.append(" ".join(words[:at] + passage + words[at:]))
    docs = frame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = frame(items, "item_id long, text string")
    for size in (decontamination.PART_BYTES, 2000):
        monkeypatch.setattr(decontamination, "PART_BYTES", size)
        found = docs.select("doc_id", decontamination.benchmark_matches(docs.text, benchmark).alias("m")).collect()
        for row in found:
            held = {m.item_id: (round(m.similarity, 9), m.first_word, m.n_words) for m in row.m}
            assert held == brute_force(texts[row.doc_id], items)
    assert docs.limit(0).select(decontamination.benchmark_matches(docs.text, benchmark)).collect() == []


def test_text_shorter_than_the_item(frame):
    words = [f"w{i}" for i in range(30)]
    texts = [" ".join(words[:n]) for n in (29, 25, 24, 4)] + [" ".join(words[1:])]
    docs = frame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = frame([(7, " ".join(words))], "item_id long, text string")
    found = docs.select("doc_id", F.inline(decontamination.benchmark_matches(docs.text, benchmark))).collect()
    assert {tuple(r) for r in found} == {(0, 7, 25 / 26, 0, 29), (1, 7, 21 / 26, 0, 25), (4, 7, 25 / 26, 0, 29)}


def test_items_of_few_words(frame):
    texts = ["say Open Sesame now, open sesame now", "open sesame", "sesame open", None, "now"]
    docs = frame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = frame([(3, "open sesame NOW"), (2, "now"), (1, "open sesame"), (4, " "), (5, "open sesame")],
                      "item_id long, text string")
    found = docs.select("doc_id", F.inline(decontamination.benchmark_matches(docs.text, benchmark))).collect()
    assert [tuple(r) for r in sorted(found)] == [
        (0, 1, 1.0, 1, 2), (0, 2, 1.0, 6, 1), (0, 3, 1.0, 4, 3), (0, 5, 1.0, 1, 2),
        (1, 1, 1.0, 0, 2), (1, 5, 1.0, 0, 2), (4, 2, 1.0, 0, 1)]


def test_index_gives_all_fingerprints_within_the_radius():
    rng = np.random.default_rng(1)
    items = [(i, rng.integers(1 << 63, size=20, dtype=np.uint64)) for i in range(40)]
    index = decontamination.FingerprintIndex(items)
    prints = index.prints[rng.integers(40, size=200)] ^ np.packbits(rng.random((200, 64)) < 0.3, axis=1)
    apart = np.bitwise_count(prints[:, None] ^ index.prints).sum(axis=2)
    assert set(zip(*map(list, index.near(prints)))) == set(zip(*map(list, np.nonzero(apart <= decontamination.RADIUS))))
