"""Toxicity by a chain of classifiers.

The categories are predicted one after another by linear models over the words
of a text. Each later model also sees the probabilities of the earlier
categories. In training these come from models that did not see the row
(out-of-fold), so later models learn how far earlier ones can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.llm.storage import Scratch
from cuadra.llm.word_hash import small_batches, text_buffer, word_hashes

#: Seed words of the categories before the final, labelled one.
CATEGORY_TERMS = {
    "insult": ("idiot", "moron", "clown", "loser", "scum"),
    "contempt": ("stupid", "pathetic", "worthless", "disgusting", "trash"),
}
#: Labelled rows that the models are fitted on, chosen by a hash of their id.
MAX_TRAINING_ROWS = 20_000
FEATURES = 400
FOLDS = 5
LEAST_THRESHOLD = 0.2
#: Beginnings of words count as well: many languages inflect and join words.
PREFIX_BYTES = 6
_SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _word(term: str) -> int:
    return int(word_hashes(np.frombuffer(term.encode(), np.uint8), np.array([0, len(term.encode())]), _SEPARATORS)[0][0])


def word_rates(raw: np.ndarray, offsets: np.ndarray, vocabulary: np.ndarray | None = None):
    """Text number, hash and rate (log of uses per thousand words) of the different
    words and word beginnings of each text; only those of a sorted vocabulary, if
    given."""
    hashes, first = word_hashes(raw, offsets, _SEPARATORS)
    beginnings, _ = word_hashes(raw, offsets, _SEPARATORS, PREFIX_BYTES)
    lengths = np.diff(first)
    text = np.tile(np.repeat(np.arange(len(lengths)), lengths), 2)
    hashes = np.concatenate([hashes, ~beginnings])
    if vocabulary is not None:
        seen = np.zeros(1 << 16, bool)
        seen[(vocabulary >> np.uint64(48)).astype(np.int64)] = True
        maybe = np.flatnonzero(seen[(hashes >> np.uint64(48)).astype(np.int64)])
        maybe = maybe[np.isin(hashes[maybe], vocabulary)]
        hashes, text = hashes[maybe], text[maybe]
    by = np.lexsort((hashes, text))
    hashes, text = hashes[by], text[by]
    new = np.ones(len(by), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    counts = np.diff(np.append(at, len(by)))
    return text[at], hashes[at], np.log1p(1000 * counts / lengths[text[at]])


@dataclass
class Linear:
    """A logistic model over its own words and the earlier probabilities."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def predict(self, rates: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        score = np.concatenate([rates, earlier], axis=1) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(score, -40, 40)))


def _matrix(rows: tuple, n: int, words: np.ndarray) -> np.ndarray:
    text, hashes, rates = rows
    out = np.zeros((n, len(words)), np.float32)
    if len(words):
        at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
        hit = words[at] == hashes
        out[text[hit], at[hit]] = rates[hit]
    return out


def fit_linear(rows: tuple, n: int, target: np.ndarray, earlier: np.ndarray, use: np.ndarray) -> Linear:
    """Fit on the texts in ``use``: the words that differ most between the classes,
    then ridge logistic regression by Newton's method."""
    text, hashes, _ = rows
    inside = use[text]
    words, at = np.unique(hashes[inside], return_inverse=True)
    positive = target[text[inside]]
    n1, n0 = max(int(target[use].sum()), 1), max(int((~target & use).sum()), 1)
    in1, in0 = np.bincount(at, weights=positive, minlength=len(words)), np.bincount(at, weights=~positive, minlength=len(words))
    share = (in1 + in0 + 1) / (n1 + n0 + 2)
    z = np.abs(in1 / n1 - in0 / n0) / np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0) + 1e-12)
    words = np.sort(words[(in1 + in0 >= 3) & (z > 4)][np.argsort(-z[(in1 + in0 >= 3) & (z > 4)])[:FEATURES]])
    x = np.concatenate([_matrix(rows, n, words)[use], earlier[use], np.ones((int(use.sum()), 1))], axis=1, dtype=np.float32)
    y, w = target[use].astype(float), np.zeros(x.shape[1])
    ridge = np.diag(np.append(0.3 * np.ones(x.shape[1] - 1), 1e-3))
    for _ in range(15):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
        step = np.linalg.solve((x * (p * (1 - p)).astype(np.float32)[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return Linear(words, w[:-1], float(w[-1]))


@dataclass
class Chain:
    """Models of all categories in order, and the last one's threshold."""

    names: list[str]
    models: list[Linear] = field(default_factory=list)
    threshold: float = 0.5

    def predict(self, rows: tuple, n: int) -> np.ndarray:
        earlier = np.zeros((n, 0))
        for model in self.models:
            own = model.predict(_matrix(rows, n, model.words), earlier)
            earlier = np.concatenate([earlier, own[:, None]], axis=1)
        return earlier

    @property
    def vocabulary(self) -> np.ndarray:
        return np.unique(np.concatenate([m.words for m in self.models])) if self.models else np.zeros(0, np.uint64)


def fit_chain(rows: tuple, n: int, targets: dict[str, np.ndarray]) -> Chain:
    """Fit the categories in order. The threshold gives the last category's
    out-of-fold predictions the best F-score that counts precision twice as much
    as recall."""
    chain, earlier = Chain(list(targets)), np.zeros((n, 0))
    fold, held_out = np.arange(n) % FOLDS, np.zeros(n)
    for target in targets.values():
        held_out = np.zeros(n)
        for k in range(FOLDS):
            model = fit_linear(rows, n, target, earlier, fold != k)
            held_out[fold == k] = model.predict(_matrix(rows, n, model.words), earlier)[fold == k]
        chain.models.append(fit_linear(rows, n, target, earlier, np.ones(n, bool)))
        earlier = np.concatenate([earlier, held_out[:, None]], axis=1)
    by = np.argsort(-held_out)
    right = np.cumsum(target[by])
    score = 1.25 * right / (0.25 * target.sum() + np.arange(1, n + 1))
    chain.threshold = max(LEAST_THRESHOLD, float(held_out[by][score.argmax()]))
    return chain


def train_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Chain:
    """Fit the chain on ``documents(doc_id, text)`` with ``labels(doc_id, toxic)``.

    At most ``max_rows`` labelled rows are used, chosen by a hash of their id. A
    row belongs to a seeded category if it is labelled toxic and uses one of its
    words. Null labels and null texts are left out; without both toxic and other
    rows the chain is empty and finds nothing.
    """
    sample = labels.where("toxic is not null").select("doc_id", "toxic").distinct()
    sample = sample.orderBy(F.xxhash64("doc_id"), "toxic").limit(max_rows)
    rows = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    found = rows.select("doc_id", "toxic", "text").mapInArrow(_training_rows, _ROWS)
    found = Scratch(documents.sparkSession, "toxicity").save(found, "training-rows")
    words = _telling_words(found).sort_values().to_numpy()
    table = found.mapInArrow(_only(words.view(np.uint64)), _ROWS).toArrow().sort_by("doc_id")
    n = len(table)
    toxic = np.array(table["toxic"].to_pylist(), int) > 0
    if not n or toxic.all() or not toxic.any():
        return Chain([*CATEGORY_TERMS, "toxic"])
    words = [np.frombuffer(x, np.uint64) for x in table["words"].to_pylist()]
    rates = np.concatenate([np.frombuffer(x, np.float32) for x in table["rates"].to_pylist()]).astype(float)
    text = np.repeat(np.arange(n), [len(w) for w in words])
    words = np.concatenate(words)
    targets = {}
    for name, terms in CATEGORY_TERMS.items():
        targets[name] = np.zeros(n, bool)
        targets[name][text[np.isin(words, np.array([_word(t) for t in terms], np.uint64))]] = True
        targets[name] &= toxic
    return fit_chain((text, words, rates), n, targets | {"toxic": toxic})


_ROWS = "doc_id long, toxic int, words binary, rates binary"


def _telling_words(rows: DataFrame) -> pd.Series:
    """The words whose share differs most between toxic and other rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = np.array(batch.column(1).to_pylist(), int) > 0
            words = [np.frombuffer(x, np.int64) for x in batch.column(2).to_pylist()]
            kinds, at = np.unique(np.concatenate(words), return_inverse=True)
            share = np.bincount(at, weights=np.repeat(toxic, [len(w) for w in words]), minlength=len(kinds))
            yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(share), pa.array(np.bincount(at) - share)], ["word", "toxic", "other"])

    size = rows.agg(F.sum((F.col("toxic") > 0).cast("double")), F.count("*")).first()
    n1, n0 = max(size[0] or 0, 1), max(size[1] - (size[0] or 0), 1)
    words = rows.mapInArrow(count, "word long, toxic double, other double").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    share = (F.col("toxic") + F.col("other") + 1) / (n1 + n0 + 2)
    z = F.abs(F.col("toxic") / n1 - F.col("other") / n0) / F.sqrt(share * (1 - share))
    return words.where("toxic + other >= 3").orderBy(F.desc(z), "word").limit(5 * FEATURES).select("word").toPandas()["word"]


def _only(vocabulary: np.ndarray):
    """Keep only the words of a sorted vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [np.frombuffer(x, np.uint64) for x in batch.column(2).to_pylist()]
            rates = [np.frombuffer(x, np.float32) for x in batch.column(3).to_pylist()]
            kept = [np.isin(w, vocabulary) for w in words]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array([v[k].tobytes() for v, k in zip(c, kept)], pa.binary()) for c in (words, rates))],
                batch.schema.names,
            )

    return run


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 2):
        raw, offsets = text_buffer(batch.column(2))
        text, words, rates = word_rates(raw, offsets)
        cuts = np.searchsorted(text, np.arange(len(offsets)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1).cast(pa.int32()),
             pa.array([words[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
             pa.array([rates[a:b].astype(np.float32).tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
            ["doc_id", "toxic", "words", "rates"],
        )


def score_toxicity(documents: DataFrame, chain: Chain) -> DataFrame:
    """``documents`` with one probability column ``p_<category>`` each and
    ``is_toxic``. Null and empty texts are not toxic; all rows and columns stay,
    but earlier columns of those names are replaced."""
    names = [f"p_{name}" for name in chain.names]
    kept = [c for c in documents.columns if c not in (*names, "is_toxic")]
    schema = documents.select(*kept).schema
    for name in names:
        schema = schema.add(name, "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = chain.vocabulary
        for batch in small_batches(batches, kept.index("text")):
            raw, offsets = text_buffer(batch.column(kept.index("text")))
            n = len(offsets) - 1
            values = np.zeros((n, len(names)))
            if chain.models:
                values = chain.predict(word_rates(raw, offsets, vocabulary), n)
                values[np.diff(offsets) == 0] = 0
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(v) for v in values.T)], [*kept, *names])

    scored = documents.select(*kept).mapInArrow(run, schema)
    return scored.withColumn("is_toxic", F.col(names[-1]) >= F.lit(chain.threshold))
