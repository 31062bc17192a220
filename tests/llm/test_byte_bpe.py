"""Byte-level BPE against plain merging, the library that defines the ids, and
exact round trips."""

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cuadra.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode_ids, encode_text, read_ranks
from cuadra.llm.tokens import tokenizer_file

FILES = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")
# Invented texts: odd white space, other scripts, special tokens' strings, long runs.
TEXTS = [
    "", " ", "word", "it's  two\n\n lines \t", "naïve déjà-vu 数字 123", "<|endoftext|>", "🙂🙂 é", "\x00\x7f",
    " " * 3_000, "a" * 20_000, "ab" * 9_000, "=-" * 5_000, "\n \n" * 999,
]


@pytest.fixture(scope="module", params=FILES)
def coders(request):
    ranks = read_ranks(tokenizer_file(request.param))
    return ByteBpe(ranks), tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("text", TEXTS)
def test_ids_and_round_trip(coders, text):
    own, plain = coders
    ids = own.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(text)
    assert own.decode(ids) == text.encode()


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.text("abc", min_size=2, max_size=2), st.none(), max_size=9), st.text("abc", max_size=30), st.randoms())
def test_small_vocabularies(pairs, text, rng):
    """Vocabularies grown by merging known tokens, as training would."""
    ranks = {bytes([b]): b for b in range(256)}
    for pair in pairs:
        ranks.setdefault(pair.encode(), len(ranks))
    for _ in range(8):
        grown = b"".join(rng.sample([t for t in ranks if t.isalpha() and set(t) <= set(b"abc")], 2))
        if ByteBpe(ranks).merged(grown) and len(ByteBpe(ranks).merged(grown)) == 2:
            ranks.setdefault(grown, len(ranks))
    own = ByteBpe(ranks)
    assert not text or own.encode_piece(text.encode()) == own.merged(text.encode())


def test_columns(spark):
    path = tokenizer_file(FILES[0])
    rows = [(i, t, "kept") for i, t in enumerate([*TEXTS, None, "word"])]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    found = table.select("doc_id", "text", encode_text("text", path).alias("made"), "ids").withColumn("back", decode_ids("made", path))
    assert found.count() == len(rows)
    for row in found.collect():
        assert bytes(row.back).decode() == (row.text or "") and row.ids == "kept"
        assert (len(row.made) == 0) == (not row.text)
    assert found.limit(0).count() == 0
