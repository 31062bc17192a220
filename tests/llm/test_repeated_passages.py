"""Repeated passages against a search over every 100-byte window."""

import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from cuadra.llm import repeated_passages
from cuadra.llm.repeated_passages import prefix_intervals, remove_repeats, repeat_digests


def direct(rows):
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        text = (text or "").encode()
        gone = bytearray(len(text))
        for i in range(len(text) - 99):
            window = text[i : i + 100]
            if window in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out[doc] = (len(text), sum(gone), len(bytes(gone).split(b"\0")) - bytes(gone).split(b"\0").count(b""), hashlib.sha256(kept).hexdigest())
    return out


def made_up():
    """Invented texts: copies, edited copies, shared passages, periodic text."""
    rng = random.Random(11)

    def words(n):
        return "".join(rng.choice("abcdé fgh") for _ in range(n))

    shared, line = [words(n) for n in (99, 100, 101, 150, 400)], words(60)
    texts = [None, "", "x" * 99, "x" * 100, "x" * 101, "ab" * 300, "\0" * 250, words(30_000)]
    for _ in range(12):
        base = words(rng.randrange(100, 1500))
        texts += [base, base]
        for _ in range(4):
            at = rng.randrange(len(base))
            base = base[:at] + "#" + base[at + rng.randrange(3) :]
            texts.append(base)
    for _ in range(60):
        texts.append(words(rng.randrange(200)) + rng.choice(shared) + words(rng.randrange(80)) + line + words(rng.randrange(80)) + rng.choice(shared))
    rng.shuffle(texts)
    return [(i * 3, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("common", [2_000, 3])
def test_equal_to_direct_search(spark, monkeypatch, common):
    monkeypatch.setattr(repeated_passages, "COMMON", common)
    rows = made_up()
    table = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, starts int").repartition(4)
    found = {r.doc_id: tuple(r)[1:] for r in repeat_digests(table).collect()}
    assert found == direct(rows)


def test_texts_keep_other_columns(spark):
    copy = "0123456789" * 3 + "abcdefghij" * 9
    table = spark.createDataFrame([(1, copy, "a"), (2, "new " + copy, "b"), (3, None, "c")], "doc_id long, text string, lang string")
    assert sorted(map(tuple, remove_repeats(table).collect())) == [(1, copy, "a"), (2, "new ", "b"), (3, None, "c")]


def test_texts_that_share_an_id(spark):
    rng = random.Random(7)
    rows = []
    for i in range(20):  # invented texts, two for each of the first ids
        for k in (100, 200):
            passage = "".join(rng.choice("abcdefgh") for _ in range(150))
            rows += [(i, "x" * (k // 20) + passage), (i + k, "new " + passage)]
    expected = [(i, 0 if i < 100 else 150) for i, _ in rows]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted((r.doc_id, r.n_removed) for r in repeat_digests(table).collect()) == sorted(expected)


def test_empty_table(spark):
    assert repeat_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_prefix_intervals():
    # banana's suffixes a, ana, anana, banana, na, nana
    assert sorted(prefix_intervals([1, 3, 0, 0, 2], 1)) == [(0, 2, 1), (1, 2, 3), (4, 5, 2)]


def test_memory_of_a_gram_with_many_nested_repeats():
    """One gram, made up, in texts that agree for ever longer stretches beside it."""
    rng, n = np.random.default_rng(9), 4_000
    texts = np.full((n, repeated_passages.SIDE + repeated_passages.LENGTH), 97, np.uint8)
    before, after = texts[:, : repeated_passages.SIDE], texts[:, repeated_passages.SIDE :]
    for side, least in ((before, 0), (after, repeated_passages.GRAM)):
        ends = rng.integers(least, side.shape[1], n)
        side[np.arange(n), ends] = rng.integers(98, 123, n)
    columns = {
        "grams": np.ones(n, np.uint64), "docs": np.arange(n), "contents": np.arange(n), "places": np.full(n, 500, np.int32),
        "lefts": np.full(n, before.shape[1], np.uint8), "rights": np.full(n, after.shape[1], np.uint8), "before": before, "after": after,
    }
    table = pa.table({name: [column.tobytes()] for name, column in columns.items()})
    tracemalloc.start()
    marks = repeated_passages._marks(table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert marks.num_rows > n / 2
    assert peak < 2_000 * n
