"""Alignment of two tokenizers against encoding whole texts and comparing spans."""

from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cuadra.llm import token_alignment
from cuadra.llm.perfect_hash import PerfectHash
from cuadra.llm.token_alignment import align_tokens
from cuadra.llm.tokens import byte_values, tokenizer_file

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"
FIELDS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
# Invented texts: odd white space, special tokens' strings, other scripts, a sign that the second model reads as a space.
TEXTS = [
    None, "", " ", "word", " lead", "  two", "trail ", "a  b   c", "line\nbreak\n\n next\t x \n", "it's naïve, déjà-vu!", "数字 🙂 123 4567",
    "<|endoftext|> and <s> </s> <0x41>", "a▁b c", "x y z", "\x00 \x1c q", "word word unbelievable tokenization", "hello" * 3_000, "end. next end. next",
]


def spans(ids, width):
    ends = np.cumsum([width(i) for i in ids]).tolist()
    return list(zip([0, *ends], ends, ids))


def direct(texts):
    a = Tokenizer.from_file(tokenizer_file(A))
    a.encode_special_tokens = True
    b, letters = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(B)), byte_values()

    def b_bytes(i):
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    aligned, counts = [], Counter()
    for text in texts:
        a_ids, b_ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        if b"".join(map(b_bytes, b_ids)) != (" " + (text or "")).encode():
            a_ids, b_ids = [], []
        a_spans, b_spans = spans(a_ids, lambda i: len(bytes(letters[c] for c in a.id_to_token(i)))), spans(b_ids, lambda i: len(b_bytes(i)))
        links, first = [], 0
        for s, e, i in a_spans:
            while first < len(b_spans) and b_spans[first][1] <= s:
                first += 1
            k = first
            while k < len(b_spans) and b_spans[k][0] < e:
                links.append((i, b_spans[k][2]))
                k += 1
        cuts = sorted({e for _, e, _ in a_spans} & {e for _, e, _ in b_spans})
        groups = []
        for side in (a_spans, b_spans):
            own = [[] for _ in cuts]
            for _, e, i in side:
                own[int(np.searchsorted(cuts, e))].append(str(i))
            groups.append([",".join(g) for g in own])
        aligned.append((len(a_ids), len(b_ids), links, ";".join("|".join(g) for g in zip(*groups))))
        counts.update(links)
    best = {}
    for (_, i), n in counts.items():
        best[i] = max(best.get(i, 0), n)
    return [(n_a, n_b, groups.count("|"), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), groups) for n_a, n_b, links, groups in aligned]


@pytest.mark.parametrize("small", [False, True])
def test_equal_to_whole_texts(spark, monkeypatch, small):
    if small:  # several segments, slices and levels of the tree
        for name, value in {"SEGMENT_PAIRS": 16, "SLICE_SEGMENTS": 3, "TASK_PAIRS": 2, "FAN_IN": 2}.items():
            monkeypatch.setattr(token_alignment, name, value)
    texts = [*TEXTS, *TEXTS[:6]]
    table = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a int, row string").repartition(3)
    found = align_tokens(table, tokenizer_file(A), tokenizer_file(B))
    assert found.columns == ["doc_id", "text", "row", *FIELDS]
    rows = sorted(found.select("doc_id", *FIELDS).collect())
    for row, text, expected in zip(rows, texts, direct(texts), strict=True):
        assert tuple(row[1:]) == expected, text


def test_no_documents(spark):
    table = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert align_tokens(table.limit(0), tokenizer_file(A), tokenizer_file(B)).count() == 0
    assert tuple(align_tokens(table, tokenizer_file(A), tokenizer_file(B)).first())[2:] == (0, 0, 0, 0, 0, 0, "")


@pytest.mark.parametrize("n", [0, 1, 2, 63, 64, 5_000])
def test_places_are_minimal(n):
    keys = np.arange(n, dtype=np.uint64) * np.uint64(2**32 + 7)
    places = PerfectHash(keys)
    assert sorted(places.places(keys).tolist()) == list(range(n))
    assert (places.places(keys + np.uint64(1)) == -1).all()
