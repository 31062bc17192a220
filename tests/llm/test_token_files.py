"""Token ids, their coding and the files: exact round trips."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cuadra.llm import simple8b
from cuadra.llm.token_files import read_token_index, write_token_files
from cuadra.llm.tokens import TextEncoder, tokenizer_file

# Invented texts with irregular spaces, special tokens and other scripts.
TEXTS = [
    "", " ", "word", " lead", "two  spaces", "trail ", "it's John's\n\nnew line", "  x", "a  b", "naïve café, déjà-vu!",
    "<|endoftext|>", "say <|endoftext|> now", "数 字 123 456", "tab\t x", "x \ty", "'s 's 'll", "end.\nNext word", "a 'tis", "🙂 🙂",
    "new a\ua7cb letters", "a  b élan.\nÉté\n\n\nx", "it’s 12th, 3.5%\x1c x\x85y",
]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(tokenizer_file())


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_file(tokenizer_file())


@pytest.mark.parametrize("text", TEXTS)
def test_ids_equal_the_tokenizer(encoder, plain, text):
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids + [0]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab é'\n\t .,1s 　", max_size=30))
def test_any_text(text):
    own, plain = _shared()
    assert np.frombuffer(own.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids + [0]


def test_new_words_share_their_parts(plain):
    encoder, calls = TextEncoder(tokenizer_file()), []
    ids = encoder._ids
    encoder._ids = lambda letters: calls.append(letters) or ids(letters)
    some = [f"{a}{b}" for a in "bdfgk" for b in ("ilo", "ura")]
    text = "all " + " ".join(f"{a}{mark}{b}" for a in some for b in some for mark in (".\n", "\n\n", "-"))
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids + [0]
    assert len(calls) < 3 * len(some)


def _shared(cache=[]):
    if not cache:
        cache.append((TextEncoder(tokenizer_file()), Tokenizer.from_file(tokenizer_file())))
    return cache[0]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 59).flatmap(lambda b: st.integers(0, 2 ** (b + 1) - 1)), max_size=200))
def test_coding_round_trip(ids):
    ids = np.array(ids, np.uint64)
    assert (simple8b.decode(simple8b.encode(ids)) == ids).all()


def test_small_ids_share_words():
    assert len(simple8b.encode(np.ones(600, np.uint64))) == 10


def test_files(spark, scratch_dir, plain):
    rows = [(i * 7 % 101, t) for i, t in enumerate([*TEXTS, None, "long text " * 40_000])]
    table = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, start int")
    write_token_files(table.repartition(5), f"{scratch_dir}/ids", tokenizer_file(), partitions=4)
    found = sorted(read_token_index(spark, f"{scratch_dir}/ids").collect())
    start = 0
    for row, (doc, text) in zip(found, sorted(rows, key=lambda r: r[0]), strict=True):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert tuple(row) == (doc, start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert os.listdir(f"{scratch_dir}/ids")


def test_no_documents(spark, scratch_dir):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch_dir}/none", tokenizer_file())
    assert read_token_index(spark, f"{scratch_dir}/none").count() == 0
