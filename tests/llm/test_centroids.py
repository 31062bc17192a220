"""Clustering against a direct computation with Python's integers."""

import hashlib
import math
import random

import pytest

from cuadra.llm.centroids import with_inertia


def direct(rows, clusters=16, rounds=3, size=64):
    kept = [(i, [math.floor(64 * x) if abs(x) < 2**40 else 64 * int(x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    digest = {i: hashlib.sha256(f"1:{i}".encode()).hexdigest() for i, _ in kept}
    centroids = [v for _, v in sorted(kept, key=lambda r: (digest[r[0]], r[1]))[:clusters]]

    def nearest(v):
        found = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
        return found.index(min(found)), min(found)

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[0], []).append(v)
        for c, own in groups.items():
            centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    out = [(i, *nearest(v)) for i, v in kept]
    most = 2**63 - 1
    inertia = {c: sum(min(d, most) for _, k, d in out if k == c) for c in range(len(centroids))}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, min(d, most), min(inertia[c], most), min(sum(inertia.values()), most), names[c]) for i, c, d in out)


def table(spark, rows, kind="float"):
    return spark.createDataFrame([(i, v, -1) for i, v in rows], f"vec_id long, embedding array<{kind}>, cluster int").repartition(5)


def test_equal_to_direct_computation(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-1.5, -0.25, 0.0, 0.015625, 0.5, 3.0]) for _ in range(64)]) for i in range(-200, 2_300)]
    rows += [(5, rows[7][1]), (5, rows[7][1]), (9_000, None), (9_001, []), (9_002, [1.0] * 63), (9_003, [1.0] * 65)]
    rows += [(9_004 + k, [1.0] * 63 + [bad]) for k, bad in enumerate([None, float("nan"), float("inf"), float("-inf")])]
    assert sorted(map(tuple, with_inertia(table(spark, rows)).collect())) == direct(rows)


@pytest.mark.parametrize("large", [2.0**30, 1e30])
def test_large_components(spark, large):
    rows = [(i, [float(i % 7)] * 63 + [large * (i % 3)]) for i in range(60)]
    assert sorted(map(tuple, with_inertia(table(spark, rows, "double")).collect())) == direct(rows)


def test_few_and_no_vectors(spark):
    rows = [(1, [0.5] * 64), (2, [-0.5] * 64)]
    assert sorted(map(tuple, with_inertia(table(spark, rows)).collect())) == direct(rows)
    assert with_inertia(table(spark, rows).limit(0)).count() == 0
