"""Similar documents against all pairs compared one by one."""

from __future__ import annotations

import random

from moodtick.llm import ngram_join
from moodtick.llm.components import connected_components


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    sets = [shingles(t) for t in texts]
    links = [{j for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)}
             for i, a in enumerate(sets)]
    label = list(range(len(texts)))
    while True:
        lower = [min([label[i], *(label[j] for j in links[i])]) for i in range(len(texts))]
        if lower == label:
            return [(i, label[i], len(links[i])) for i in range(len(texts))]
        label = lower


def made_up(seed, count):
    rng = random.Random(seed)
    bases = [[f"w{rng.randrange(500)}" for _ in range(rng.randrange(30, 90))] for _ in range(8)]
    texts = [None, "", " \n", "one two", "One TWO", "one two three"]
    for _ in range(count):
        words = list(rng.choice(bases))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(50)}"
        texts.append(" ".join(words))
    return texts


def run(frame, texts):
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    found = ngram_join.similar_documents(frame(rows, "doc_id long, text string, nodes int"), recall=0.99999)
    return [tuple(r) for r in found.orderBy("doc_id").collect()]


def test_matches_all_pairs(frame):
    texts = made_up(1, 80)
    assert run(frame, texts) == brute_force(texts)


def test_large_nodes_compared_in_blocks(frame, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 4)
    texts = made_up(2, 60)
    assert run(frame, texts) == brute_force(texts)


def test_empty_table(frame):
    assert run(frame, []) == []


def test_prefix_shortens_until_recall():
    assert ngram_join.prefix_length(0.8, 0.9) > ngram_join.prefix_length(0.8, 0.9999) >= 1


def test_components_of_a_long_chain(frame):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (7, 7)]
    found = {r.u: r.v for r in connected_components(frame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 100: 90}
