"""Lexicon scoring: hand-worked cases, a brute-force check on real texts, labels."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from moodtick.functions.values import sentiment_label
from moodtick.plans import scoring
from tests.conftest import data_root
from tests.lexicon_reference import label, score

HAND_CASES = [
    ("good news", 0.5),
    ("very good news", 0.75),
    ("not good", -0.25),
    ("bad and terrible", -0.75),
    ("great but weak", 0.25),
    ("not very bad", 0.375),
    ("unchanged", 0.0),
    ("", 0.0),
    (None, 0.0),
    ("VERY GOOD!", 0.75),
    ("isn't good", -0.25),
    ("very very terrible", -1.0),
    # A no-break space joins nothing and a zero-width space splits tokens.
    ("good\u00a0news, not\u200bgood", 0.125),
]


def test_labels_use_a_dead_band(spark):
    df = spark.createDataFrame([(0.05,), (-0.05,), (0.051,), (-0.051,), (0.0,)], "s double")
    got = [r.l for r in df.select(sentiment_label(F.col("s")).alias("l")).collect()]
    assert got == ["neutral", "neutral", "positive", "negative", "neutral"]


def _lexicon_dicts(root):
    rows = duckdb.sql(f"SELECT word, polarity, kind FROM '{root}/lexicon.parquet'").fetchall()
    polar = {w: p for w, p, k in rows if k == "polar"}
    boost = {w: p for w, p, k in rows if k == "intensifier"}
    negators = {w for w, p, k in rows if k == "negator"}
    return polar, boost, negators


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lexicon_polarity_matches_brute_force(spark, scale):
    root = data_root(scale)
    polar, boost, negators = _lexicon_dicts(root)
    got = {r.text: (r.sentiment_score, r.sentiment)
           for r in scoring.lexicon_polarity_report(spark, root).collect()}
    texts = {t for (t,) in duckdb.sql(
        f"SELECT DISTINCT text FROM '{root}/raw_posts.parquet' WHERE text IS NOT NULL").fetchall()}
    assert set(got) == texts
    for text in texts:
        expected = score(text, polar, boost, negators)
        assert got[text][0] == pytest.approx(expected, abs=1e-12), text
        assert got[text][1] == label(expected)


def test_label_agreement_counts_every_row(spark):
    root = data_root("odd")
    rows = scoring.label_agreement_report(spark, root).collect()
    total = duckdb.sql(f"SELECT count(*) FROM '{root}/raw_posts.parquet'").fetchall()[0][0]
    assert sum(r.row_count for r in rows) == total
    assert all(r.rescored_label in ("positive", "negative", "neutral") for r in rows)
