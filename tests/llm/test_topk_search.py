"""Top-k search against all scores sorted."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodtick.llm import topk_search


def brute_force(rows, k):
    usable = [(i, [math.floor(64 * x) for x in v]) for i, v, _ in rows
              if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, a in usable:
        if i % 5 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), j) for j, b in usable if i != j)
            found += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("count", [0, 3, 90])
def test_matches_sorting_all_scores(frame, monkeypatch, count):
    monkeypatch.setattr(topk_search, "QUERY_BLOCK", 6)
    monkeypatch.setattr(topk_search, "CANDIDATE_BLOCK", 25)
    rng = random.Random(5)
    common = [0.5, -0.25, 0.1]
    rows = [(i, common if i % 3 else [rng.uniform(-3, 3) for _ in range(3)], "x") for i in range(count)]
    if count > 10:
        rows += [(200, None, "x"), (205, [1.0, None, 2.0], "x"), (210, [1.0, float("nan"), 2.0], "x"),
                 (215, [float("inf"), 0.0, 0.0], "x"), (220, [0.0, 0.0, 0.0], "x")]
    vectors = frame(rows, "vec_id long, embedding array<float>, score string")
    found = topk_search.top_k_by_inner_product(vectors, F.col("vec_id") % 5 == 0, k=7)
    rounded = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], s)
               for i, v, s in rows]
    assert sorted(map(tuple, found.collect())) == brute_force(rounded, 7)
