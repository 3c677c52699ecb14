"""Toxicity and language models on held-out made-up texts."""

from __future__ import annotations

import random

from moodtick.llm.language_id import train_language_model
from moodtick.llm.toxicity import labelled_texts, train_toxicity

ODD = [None, "", "...", "x"]


def words(rng, letters, count):
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(2, 8))) for _ in range(count)]


def test_toxicity_on_held_out_texts(frame):
    rng = random.Random(1)
    texts = []
    for i in range(700):
        own = words(rng, "abcdefghinorst", rng.randrange(5, 80))
        if i % 5 == 0:  # invented insults
            own[1:1] = rng.sample(["zkrumpf", "VLOGGAX", "quezzit"], 2)
        texts.append(" ".join(own))
    docs = frame([(i, t, 0.5) for i, t in enumerate(texts + ODD)], "doc_id long, text string, score double")
    labels = frame([(i, int(i % 5 == 0), 1) for i in range(500)] + [(None, 1, 1), (3, None, 1)],
                   "doc_id long, toxic int, text int")
    model = train_toxicity(labelled_texts(docs, labels))
    found = {r[0]: r[1] for r in docs.select("doc_id", model.score(docs.text)).collect()}
    assert all(0 <= s <= 1 for s in found.values()) and len(found) == len(texts) + len(ODD)
    assert sum((found[i] >= 0.3) == (i % 5 == 0) for i in range(500, 700)) >= 196
    nothing = train_toxicity(labelled_texts(docs, labels.limit(0)))
    assert {r[0] for r in docs.select(nothing.score(docs.text)).collect()} == {0.5}


def test_language_on_held_out_texts(frame):
    rng = random.Random(2)
    letters = {"aa": "abcdeßü", "bb": "cdefgñó", "cc": "abfgxyz"}
    rows = [(i, " ".join(words(rng, letters[lang], rng.randrange(4, 150))), lang)
            for i, lang in enumerate(rng.choice(list(letters)) for _ in range(500))]
    rows += [(500 + i, t, "aa") for i, t in enumerate([None, "", "12 !", "é"])] + [(504, "abc abc", None)]
    docs = frame(rows, "doc_id long, text string, lang string")
    model = train_language_model(docs.where("doc_id < 350"))
    found = {r[0]: r[1] for r in docs.select("doc_id", model.predict(docs.text)).collect()}
    assert sum(found[i].lang == lang for i, _, lang in rows[350:500]) >= 147
    assert [found[i].lang for i in (500, 501, 502)] == ["und"] * 3 and found[503].lang in letters
    nothing = train_language_model(docs.limit(0))
    assert docs.select(nothing.predict(docs.text).lang).distinct().collect()[0][0] == "und"
