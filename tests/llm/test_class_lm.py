"""Class language model: exact word scores, a proper distribution, and better held-out scores."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodtick.llm import class_lm
from moodtick.llm.class_lm import ALL_CLASSES, exchange_clusters, exchange_gains, score_documents


def made_up_text(rng):
    """Words of two kinds in strict turn, from one of two vocabularies."""
    side = rng.choice("ab")
    return " ".join(f"{side}{'xy'[i % 2]}{min(rng.randrange(30), rng.randrange(30))}" for i in range(rng.randrange(60)))


def test_scores(frame):
    rng = random.Random(9)
    texts = [None, "", "Never-seen WORDS", "AX1 ax1"] + [made_up_text(rng) for _ in range(400)]
    rows = frame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, train int")
    found = {r.doc_id: r for r in score_documents(rows, F.col("doc_id") % 5 != 1).collect()}
    split = [(t or "").lower().split() + [None] for t in texts]
    counts = Counter(w for i, words in enumerate(split) if i % 5 != 1 for w in words)
    total, kinds = counts.total(), len(counts)
    assert len(found) == len(texts)
    for i, words in enumerate(split):
        assert (found[i].n_tokens, found[i].n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert found[i].train_tokens == total
        expected = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words)
        assert found[i].base_score == pytest.approx(expected)
    held_out = [r for i, r in found.items() if i % 5 == 1]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) + 0.3 * sum(r.n_tokens for r in held_out)


def test_every_word_has_a_probability_below_one(frame):
    rng = random.Random(3)
    train = [made_up_text(rng) for _ in range(50)]
    words = sorted({w for t in train for w in t.split()}) + ["unknown-word"]
    texts = train + [f"ax1 {w} {v}" for w in words for v in ("ay0", "by0")] + ["ax1"]
    rows = frame(list(enumerate(texts)), "doc_id long, text string")
    scores = [r.score for r in score_documents(rows, F.col("doc_id") < 50).where("doc_id >= 50").orderBy("doc_id").collect()]
    assert all(score < 0 for score in scores)


def likelihood(pairs, own):
    f = lambda x: float((x * np.log(np.maximum(x, 1e-12))).sum())
    member = np.eye(max(own) + 1)[own]
    table = member.T @ pairs @ member
    return f(table) - f(table.sum(axis=0)) - f(table.sum(axis=1))


def test_no_single_move_improves_the_clusters():
    rng = np.random.default_rng(2)
    pairs = rng.integers(9, size=(14, 14)) * (rng.random((14, 14)) < 0.4).astype(float)
    own = [*exchange_clusters(pairs, 3), 3, 4]
    best = likelihood(pairs, own)
    assert best > likelihood(pairs, [*(np.arange(12) % 3), 3, 4])
    for word in range(12):
        for other in range(3):
            assert likelihood(pairs, [*own[:word], other, *own[word + 1:]]) <= best + 1e-6


@pytest.mark.parametrize("block", [3, 1 << 16])
def test_gain_of_a_move_is_the_change_in_likelihood(monkeypatch, block):
    monkeypatch.setattr(class_lm, "GAIN_ROWS", block)
    rng = np.random.default_rng(4)
    own = np.arange(70) % ALL_CLASSES
    pairs = rng.integers(5, size=(70, 70)).astype(float)
    # Words 0 and 1 move among the first classes; their neighbours are in others.
    pairs[:2, own < 10] = 0
    pairs[:, :2] = pairs[:2].T
    table = np.eye(ALL_CLASSES)[own].T @ pairs @ np.eye(ALL_CLASSES)[own]
    word, side, times = [], [], []
    for w in (0, 1):
        for shift, counts in ((0, pairs[:, w]), (ALL_CLASSES, pairs[w])):
            for label in np.unique(own[counts > 0]):
                word, side, times = word + [w], side + [label + shift], times + [int(counts[own == label].sum())]
    gains = exchange_gains(np.array(word), np.array(side), np.array(times), own[:2], table)
    for w in (0, 1):
        for new in range(10):
            moved = own.copy()
            moved[w] = new
            assert gains[w, new] - gains[w, own[w]] == pytest.approx(likelihood(pairs, moved) - likelihood(pairs, own))


def test_gains_of_like_neighbours_are_worked_out_once(monkeypatch):
    cells, log = [], class_lm._f
    monkeypatch.setattr(class_lm, "_f", lambda counts: cells.append(np.size(counts)) or log(counts))
    words, sides = 2000, 60
    side = np.tile(np.arange(sides), words)
    exchange_gains(np.repeat(np.arange(words), sides), side, 1 + side % 3, np.arange(words) % class_lm.CLASSES,
                   np.full((ALL_CLASSES, ALL_CLASSES), 1e4))
    assert sum(cells) < words * sides * class_lm.CLASSES / 4


def test_no_training_rows_and_empty_table(frame):
    rows = frame([(1, "a b"), (None, None)], "doc_id long, text string")
    assert {r.base_score for r in score_documents(rows, F.lit(False)).collect()} == {0.0}
    assert score_documents(rows.limit(0), F.lit(True)).collect() == []
