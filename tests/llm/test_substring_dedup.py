"""Repeated passages against a brute-force count of every window."""

from __future__ import annotations

import random
from collections import Counter

from moodtick.llm.substring_dedup import remove_repeated_passages


def brute_force(texts, window):
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    results = []
    for words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i:i + window])] > 1:
                gone.update(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        results.append((kept, len(words), len(gone)))
    return results


def run(frame, texts, window):
    rows = [(i, t, "made up") for i, t in enumerate(texts)]
    found = remove_repeated_passages(frame(rows, "doc_id long, text string, chunk string"), window=window)
    return [tuple(r)[1:] for r in found.orderBy("doc_id").collect()]


def test_matches_brute_force_on_shifted_copies(frame):
    rng = random.Random(4)
    word = lambda: rng.choice("aa bé c dd e e f g h".split(" "))
    passage = [word() for _ in range(60)]
    texts = [None, "", "  \n ", "a", " ".join(passage), " ".join(passage[:9])]
    for _ in range(60):
        own = [word() for _ in range(rng.randrange(40))]
        start, length = rng.randrange(40), rng.randrange(25)
        at = rng.randrange(len(own) + 1)
        own[at:at] = passage[start:start + length]
        texts.append(rng.choice([" ", "\n", "\t \r"]).join(own))
    for window in (2, 7, 10):
        assert run(frame, texts, window) == brute_force(texts, window)


def test_copies_and_repeats_within_one_text(frame):
    line = " ".join(f"w{i}" for i in range(12))
    texts = [line, line, f"{line} x {line}", " ".join(["same"] * 400), "alone " * 3]
    assert run(frame, texts, 10) == brute_force(texts, 10)


def test_empty_table(frame):
    assert run(frame, [], 35) == []
