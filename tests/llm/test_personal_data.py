"""Personal data in made-up texts, against the plain patterns."""

from __future__ import annotations

import random
import re

import numpy as np

from moodtick.llm.personal_data import (
    find_personal_data, fixed_spans, labeler_reliability, luhn, mask_personal_data, train_span_model)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, text):
    digits = re.sub(r"[^0-9]", "", text)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in text.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def plain(text):
    return [(kind, *m.span()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text)
            if passes(kind, m[0])]


def test_fixed_spans_equal_the_plain_patterns():
    rng = random.Random(6)
    pieces = ["a", "b.c", "@", ".", "-", "_", "+", "1", "25", "256", "0", " ", "(", ")", "é", "٣", "\n", "x@y.z",
              "10.0.0.255", "4111111111111111", "4111 1111-1111 1111", "+1 (017) 555-7713", "1.2.3.4.5", "%"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(14)))
        assert fixed_spans(text) == plain(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000 + "@", "1" * 300_000, "@" * 300_000, "a@" * 100_000, "+1" + " " * 300_000):
        assert [s for s in fixed_spans(text) if s[0] != "card"] == []


def test_reliability_separates_two_groups():
    rng = np.random.default_rng(1)
    real = rng.random(4000) < 0.3
    votes = np.stack([np.where(rng.random(4000) < p, real, ~real) for p in (0.9, 0.8, 0.95)], axis=1).astype(int)
    votes[rng.random(votes.shape) < 0.2] = 2
    assert ((labeler_reliability(votes, np.ones(4000)) > 0.5) == real).mean() > 0.93


def test_model_adds_keys_and_keeps_the_rest(frame):
    rng = random.Random(7)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    texts = [None, "", "no numbers", "item 4 of 12, version 4.0", "mail ann.lee@example.com now"]
    texts += [f'say token = "{key()}" and go' for _ in range(40)] + [f"order {10 ** 12 + i} shipped" for i in range(40)]
    docs = frame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, start string")
    model = train_span_model(docs)
    rows = docs.select("doc_id", find_personal_data(docs.text, model), mask_personal_data(docs.text, model)).collect()
    found = {r[0]: r[1:] for r in rows}
    assert [found[i] for i in range(4)] == [([], t) for t in texts[:4]]
    assert found[4][1] == "mail [EMAIL] now" and [tuple(s) for s in found[4][0]] == [("email", 5, 24, True)]
    assert all(found[i][1] == 'say token = "[SECRET]" and go' for i in range(5, 45))
    assert all(found[i][1] == texts[i] for i in range(45, 85))
    assert train_span_model(docs.limit(0)).accepted.sum() == 0
