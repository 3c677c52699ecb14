"""Repeated byte strings against a brute-force count of every window."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from moodtick.llm.suffix_dedup import remove_repeated_bytes
from moodtick.session import freeze


def brute_force(texts, window, keep_first):
    raw = [(t or "").encode() for t in texts]
    seen = defaultdict(list)
    for i, text in enumerate(raw):
        for at in range(len(text) - window + 1):
            seen[text[at:at + window]].append((i, at))
    gone = [set() for _ in raw]
    for places in seen.values():
        for i, at in places[1:] if keep_first else places * (len(places) > 1):
            gone[i].update(range(at, at + window))
    return [(bytes(b for at, b in enumerate(text) if at not in cut), len(text), len(cut),
             sum(at - 1 not in cut for at in cut)) for text, cut in zip(raw, gone)]


def run(frame, texts, window, keep_first):
    rows = [(i, t, "made up") for i, t in enumerate(texts)]
    found = remove_repeated_bytes(frame(rows, "doc_id long, text string, chunk string"),
                                  window=window, keep_first=keep_first)
    return [(bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found.orderBy("doc_id").collect()]


def odd_texts():
    rng = random.Random(7)
    letters = lambda n: "".join(rng.choice("abc é") for _ in range(n))
    passage = letters(900)
    texts = [None, "", "a", " " * 700, passage, passage, f"{passage}x{passage}", "ab" * 300]
    for _ in range(50):
        start, own = rng.randrange(800), letters(rng.randrange(200))
        at = rng.randrange(len(own) + 1)
        texts.append(own[:at] + passage[start:start + rng.randrange(500)] + own[at:])
    return texts


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("window", [8, 60, 400])
def test_matches_brute_force(frame, window, keep_first):
    texts = odd_texts()
    assert run(frame, texts, window, keep_first) == brute_force(texts, window, keep_first)


def test_several_chunks(frame, monkeypatch):
    monkeypatch.setattr("moodtick.llm.chunks.CHUNK_BYTES", 3000)
    texts = odd_texts()
    for keep_first in (False, True):
        assert run(frame, texts, 60, keep_first) == brute_force(texts, 60, keep_first)


def test_windows_of_whole_copies_are_not_compared_one_by_one(frame, monkeypatch):
    rows = {}

    def count(table, name):
        found = freeze(table, name)
        rows[name] = found.count()
        return found

    monkeypatch.setattr("moodtick.llm.suffix_dedup.freeze", count)
    rng = random.Random(5)
    texts = ["".join(rng.choice("abcdefgh ") for _ in range(3000)) for _ in range(20)] * 2
    assert all(removed == 3000 for _, _, removed, _ in run(frame, texts, 400, False))
    assert rows["shared-windows"] < 0.02 * 20 * 2600


def test_empty_table(frame):
    assert run(frame, [], 400, True) == []
