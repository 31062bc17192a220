"""Benchmark hits against a direct search for word windows."""

import random
import re

from cuadra.llm import decontamination
from cuadra.llm.decontamination import find_contamination

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").encode().lower())


def direct(text, items):
    own, hit, found = words(text), set(), set()
    for item, other in items:
        other = words(other)
        width = min(13, len(other))
        for i in range(len(other) - width + 1 if width else 0):
            for j in range(len(own) - width + 1):
                if own[j : j + width] == other[i : i + width]:
                    hit |= set(range(j, j + width))
                    found.add(str(item))
    return len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)


def made_up():
    """Invented items and texts that quote them, whole, in part and reworded."""
    rng = random.Random(3)
    pool = [f"Wört{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(pool, k=rng.choice([3, 13, 14, 40])))) for i in range(12)] + [(12, None), (13, ""), (3, "again, again!")]
    texts = [None, "", "...", "again AGAIN", "againagain"]
    for _ in range(60):
        quote = rng.choice(items)[1] or ""
        texts.append(" ".join(rng.choices(pool, k=rng.randrange(300))) + "\n" + quote.upper().replace(" ", ", ") + " - " + quote[rng.randrange(5) :])
    return items, list(enumerate(texts))


def check(spark):
    items, texts = made_up()
    documents = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, n_words int")
    rows = find_contamination(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id][1]
        assert (r.n_words, r.n_hit, r.item_ids, r.contaminated) == direct(text, items)
        raw = (text or "").encode()
        if len(set(zip(r.starts, r.ends))) == len(r.starts) == 1:
            assert len(words(raw[r.starts[0] : r.ends[0]].decode())) == r.n_hit


def test_hits_equal_direct_search(spark):
    check(spark)


def test_hits_with_several_automata(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_AUTOMATON_BYTES", 900)
    check(spark)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    documents = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert find_contamination(documents, none).first().n_hit == 0
    assert find_contamination(documents.limit(0), none).count() == 0
