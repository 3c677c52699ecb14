"""Frequent phrases and collocations against plain counting of every word run."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from moodtick.llm import phrase_mining
from moodtick.llm.phrase_mining import collocations, frequent_phrases


def plain_counts(rows, longest):
    counts = defaultdict(Counter)
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            for size in range(1, longest + 1):
                for at in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[at:at + size])] += 1
    return counts


def plain_collocations(rows, least, longest, top):
    found = set()
    for lang, f in plain_counts(rows, longest).items():
        total = sum(n for phrase, n in f.items() if len(phrase) == 1)
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        best = []
        for p, a in frequent.items():
            around = [n for q, n in frequent.items() if len(q) > len(p)
                      and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if any(100 * n >= 80 * a for n in around):
                continue
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                 for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(best)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, l, r, total, -score))
    return found


def made_up_rows(seed, count=300):
    rng = random.Random(seed)
    parts = ["Rate cut", "rate", "cut", "the", "the the", "ÄRGER", "x", "as soon as", "as possible", ". ", ",", "\n",
             "\t", "\r", " ", "  ", "a-b", "soon"]
    rows = [(" ".join(rng.choices(parts, k=rng.randrange(12))), rng.choice(["en", "en", "de", None]))
            for _ in range(count)]
    return rows + [(None, "en"), ("", None), ("!?", "fr")] + rows[:20] + [("the " * 400, "en")]


@pytest.mark.parametrize("shard_bytes", [1, 700, 8 << 20])
def test_collocations_equal_plain_counting(frame, monkeypatch, shard_bytes):
    monkeypatch.setattr(phrase_mining, "SHARD_BYTES", shard_bytes)
    rows = made_up_rows(shard_bytes, 60 if shard_bytes == 1 else 300)
    docs = frame([(text, lang, 7, "made up") for text, lang in rows],
                 "text string, lang string, n int, word string")
    found = {tuple(r) for r in collocations(docs, least=5, top=25).collect()}
    assert found == plain_collocations(rows, 5, 4, 25)
    assert found


def test_phrase_counts(frame):
    rows = made_up_rows(3)
    words, phrases, totals = frequent_phrases(frame(rows, "text string, lang string"), least=4)
    spelled = {r.id: (r.lang, bytes(r.word).decode()) for r in words.collect()}
    found = {(spelled[r.ids[0]][0], tuple(spelled[i][1] for i in r.ids)): r.n for r in phrases.collect()}
    plain = plain_counts(rows, 4)
    assert found == {(lang, p): n for lang, f in plain.items() for p, n in f.items() if n >= 4}
    assert {r.lang: r.n for r in totals.collect()} == {
        lang: sum(n for p, n in f.items() if len(p) == 1) for lang, f in plain.items() if f}


def test_no_rows_and_no_frequent_words(frame):
    assert collocations(frame([], "text string, lang string")).count() == 0
    assert collocations(frame([("a b c", "en"), (None, None)], "text string, lang string")).count() == 0
