"""A plain-Python statement of the lexicon scoring rules, used as a brute-force
check of the Spark expression."""

from __future__ import annotations

import re

TOKEN = re.compile(r"[a-z]+(?:'[a-z]+)?")


def score(text, polar, boost, negators):
    if not text:
        return 0.0
    toks = TOKEN.findall(text.lower())
    hits = []
    for i, tok in enumerate(toks):
        if tok not in polar:
            continue
        value = polar[tok]
        prev = toks[i - 1] if i >= 1 else None
        factor = boost.get(prev) if prev is not None else None
        if factor is not None:
            value = max(-1.0, min(1.0, value * factor))
            neg_tok = toks[i - 2] if i >= 2 else None
        else:
            neg_tok = prev
        if neg_tok is not None and (neg_tok in negators or neg_tok.endswith("n't")):
            value = value * -0.5
        hits.append(value)
    if not hits:
        return 0.0
    total = 0.0
    for h in hits:
        total += h
    return total / len(hits)


def label(value):
    if value > 0.05:
        return "positive"
    if value < -0.05:
        return "negative"
    return "neutral"
