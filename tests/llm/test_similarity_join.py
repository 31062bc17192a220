"""The similarity join against a comparison of all pairs."""

import itertools
import random

import numpy as np
import pyarrow as pa

from cuadra.llm import similarity_join
from cuadra.llm.similarity_join import least_difference, light_boundary, parity_map, similar_groups


def shingles(text):
    words = (text or "").encode().lower().split()
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def all_pairs(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def made_up_texts():
    """Invented texts: drifting copies, shared passages, short and odd rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=40))
    rows = [None, "", " \t\n", "one", "One", "two words", "A b\x0bC d", "a b c d", "a b c d e", "É é é É é"]
    for _ in range(12):
        text = rng.choices(words, k=rng.choice([6, 9, 12, 30, 120, 300]))
        for _ in range(8):
            rows.append(" ".join(text))
            text = list(text)
            text[rng.randrange(len(text))] = rng.choice(words)
    rows += [passage + " " + " ".join(rng.choices(words, k=60)) for _ in range(30)]
    rows += [passage] * 3 + ["long " * 30_000]
    return list(enumerate(rows, start=3))


def test_groups_equal_all_pairs(spark):
    rows = made_up_texts()
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, n int, component_id int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(table.repartition(3)).collect()}
    assert found == all_pairs(rows)


def test_long_lists_of_texts_that_do_not_link(spark, monkeypatch):
    """Invented texts from one template with their own endings, some of them alike, in blocks of few sets."""
    monkeypatch.setattr(similarity_join, "BLOCK_SETS", 7)
    rng = random.Random(8)
    template = [f"t{i}" for i in range(60)]
    rows = []
    for i in range(60):
        text = template + [f"w{rng.randrange(10_000)}" for _ in range(rng.choice([12, 15, 18]))]
        rows += [" ".join(text), " ".join(text[:-1] + ["other"])] if i % 3 == 0 else [" ".join(text)]
    rows = list(enumerate(rows))
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(table).collect()} == all_pairs(rows)


def test_texts_that_share_an_id(spark):
    rng = random.Random(3)
    rows = []
    for i in range(20):  # invented texts, two for each of the first ids, and a near copy of each
        for k in (100, 200):
            text = [f"w{rng.randrange(10_000)}" for _ in range(100)]
            rows += [(i, " ".join(text)), (i + k, " ".join([*text, "more"]))]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert {(r.doc_id, r.component_id) for r in similar_groups(table).collect()} == {(i, i % 100) for i, _ in rows}


def test_empty_table(spark):
    result = similar_groups(spark.createDataFrame([], "doc_id long, text string"))
    assert result.columns == ["doc_id", "n_shingles", "component_id"]
    assert result.count() == 0


def test_boundary_grows_with_list_length():
    assert light_boundary(0, 80) < light_boundary(50, 80) < light_boundary(500, 80)


def test_parity_maps_never_exceed_the_true_difference():
    rng = np.random.default_rng(4)
    for size in (1, 5, 63, 64, 100, 900, 5000):
        for other in (size, size + 1, size * 5 // 4):
            for shared in (0, size // 2, size):
                both = rng.integers(0, 1 << 63, size + other - shared, dtype=np.uint64)
                x, y = both[:size], both[size - shared :]
                bound = least_difference(*(np.frombuffer(parity_map(s), np.uint8) for s in (x, y)))
                assert bound <= len(x) + len(y) - 2 * shared
    far = [np.frombuffer(parity_map(rng.integers(0, 1 << 63, 1000, dtype=np.uint64)), np.uint8) for _ in range(2)]
    assert least_difference(*far) > 2000 / 9


def test_only_pairs_that_may_link_leave_a_task():
    """Sets with equal leads that differ in all the rest, and one near copy."""
    rng = np.random.default_rng(6)
    sets = [rng.integers(0, 1 << 63, size, dtype=np.uint64) for size in [300] * 30 + [250, 240]]
    sets.append(np.concatenate([sets[0][:-1], sets[1][:1]]))
    n = len(sets)
    table = pa.table(
        {
            "key": [1] * n, "i": [0] * n, "j": [0] * n, "own": [0] * n, "set_id": range(n), "n": [len(s) for s in sets],
            "component": range(n), "lead": [b"\xff" * 64] * n, "spare": [0] * n, "parity": [parity_map(s) for s in sets],
        }
    )
    assert similarity_join._open_pairs(80)(table).to_pylist() == [{"a": 0, "b": n - 1}]
