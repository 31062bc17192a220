"""Packing: every id in one piece, sequences full, against the tokenizer."""

import random
import time
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cuadra.llm.packing import best_pattern, pack_documents, place, plan_layout
from cuadra.llm.tokens import tokenizer_file


def test_best_pattern_equals_search():
    lengths, values = np.array([3, 5, 7]), np.array([0.2, 0.45, 0.61])
    best = max(
        (a * 0.2 + b * 0.45 + c * 0.61, (a, b, c))
        for a in range(8) for b in range(5) for c in range(4) if 3 * a + 5 * b + 7 * c <= 21
    )
    gain, pattern = best_pattern(values, lengths, 21)
    assert gain == pytest.approx(best[0]) and pattern @ values == pytest.approx(best[0])


@pytest.mark.parametrize("name", ["one length", "random", "few", "common"])
def test_layout_fills_sequences(name):
    rng = random.Random(2)
    histogram = {
        "one length": {600: 1000}, "random": {k: rng.randrange(300) for k in range(1, 1024)},
        "few": {1: 1, 1023: 2, 700: 1}, "common": {513: 5000, 3: 40, 200: 77},
    }[name]
    began = time.process_time()
    layout = plan_layout(histogram)
    assert time.process_time() - began < 120
    used = {}
    for length, n in histogram.items():
        for rank in range(n):
            pieces = place(layout, length, rank)
            assert sum(p[1] for p in pieces) == length
            for _, size, sequence, offset in pieces:
                used.setdefault(sequence, []).append((offset, size))
    assert sorted(used) == list(range(layout.sequences))
    for pieces in used.values():
        end = 0
        for offset, size in sorted(pieces):
            assert offset == end
            end += size
        assert end <= 1024
    assert layout.sequences == -(-sum(k * n for k, n in histogram.items()) // 1024) or name == "few"


def test_documents(spark):
    rng = random.Random(1)
    texts = [None, "", " ", "long word " * 5000] + [" ".join(rng.choices(["alpha", "Beta,", "çé", "42"], k=rng.randrange(900))) for _ in range(80)]
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(3)
    pieces = pack_documents(table, tokenizer_file()).collect()
    plain, used = Tokenizer.from_file(tokenizer_file()), {}
    for i, text in enumerate(texts):
        ids, at = np.array(plain.encode(text or "", add_special_tokens=False).ids + [0], "<u4"), 0
        for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + p.length]))
            used.setdefault(p.sequence_id, []).append((p.offset, p.length))
            at += p.length
        assert at == len(ids)
    for own in used.values():
        assert [o for o, _ in sorted(own)] == [0, *np.cumsum([n for _, n in sorted(own)])[:-1]]
    assert sum(1024 - sum(n for _, n in own) for own in used.values()) < 1024


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file()).count() == 0
