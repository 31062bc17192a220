"""Top-k search against scoring every pair."""

import math
import random

from cuadra.llm import topk_search
from cuadra.llm.topk_search import top_neighbours


def direct(rows, k):
    good = {i: [math.floor(256 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in (i for i in good if i % 50 == 0):
        scored = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q)
        out += [(q, r, i, -s) for r, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


def test_equal_to_scoring_all(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "BLOCK_VECTORS", 16)
    monkeypatch.setattr(topk_search, "GROUP_VECTORS", 200)
    monkeypatch.setattr(topk_search, "CHUNK_QUERIES", 5)
    rng = random.Random(4)
    rows = [(i, [rng.choice([-1.5, -0.25, 0.001, 0.5, 3.0]) for _ in range(6)]) for i in range(-100, 900)]
    rows[3:9] = [(rows[3][0], None), (rows[4][0], [1.0, None]), (rows[5][0], [float("nan")] * 6), (rows[6][0], [float("inf")] * 6), (rows[7][0], []), (rows[8][0], [9.0])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, rank int").repartition(5)
    assert sorted(map(tuple, top_neighbours(table).collect())) == direct(rows, 5)


def test_few_and_no_vectors(spark):
    two = spark.createDataFrame([(0, [1.0]), (1, [1e12])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in top_neighbours(two).collect()] == [(0, 1, 1, 256 * 256 * 10**12)]
    assert top_neighbours(two.limit(0)).count() == 0
