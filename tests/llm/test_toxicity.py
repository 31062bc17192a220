"""The classifier chain: held-out accuracy on invented texts."""

import random

from pyspark.sql import functions as F

from cuadra.llm.toxicity import CATEGORY_TERMS, score_toxicity, train_toxicity


def made_up(n, seed):
    """Invented texts; toxic ones use seed words, and some labels are wrong."""
    rng, rows = random.Random(seed), []
    terms = [t for own in CATEGORY_TERMS.values() for t in own]
    for i in range(n):
        toxic = rng.random() < 0.2
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(5, 400))]
        for _ in range(1 + len(words) // 40 if toxic else 0):
            words[rng.randrange(len(words))] = rng.choice(terms).upper() + ","
        rows.append((i, " ".join(words), toxic, int(toxic != (rng.random() < 0.03))))
    return rows


def test_held_out_accuracy(spark):
    train, other = made_up(3000, 1), made_up(600, 2)
    table = spark.createDataFrame([(r[0], r[1]) for r in train], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in train] + [(-1, 1), (5, None)], "doc_id long, toxic int")
    chain = train_toxicity(table, labels)
    test = spark.createDataFrame([(r[0], r[1], "x") for r in other] + [(9999, None, "x"), (9998, "", "x")], "doc_id long, text string, is_toxic string")
    found = {r.doc_id: r.is_toxic for r in score_toxicity(test, chain).collect()}
    assert not found.pop(9999) and not found.pop(9998)
    missed = sum(r[2] and not found[r[0]] for r in other)
    wrong = sum(found[r[0]] and not r[2] for r in other)
    assert missed <= 0.05 * sum(r[2] for r in other) and wrong <= 3


def test_without_labels(spark):
    table = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    chain = train_toxicity(table, spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_toxicity(table, chain).where(F.col("is_toxic")).count() == 0
    assert score_toxicity(table.limit(0), chain).count() == 0
