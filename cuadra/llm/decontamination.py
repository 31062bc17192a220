"""Benchmark decontamination: find test questions and answers inside texts.

All 13-word windows of the normalised test items form one Aho-Corasick
automaton. Each text is normalised the same way and scanned once; the hits are
mapped back to word numbers and to byte offsets of the original text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.llm.word_hash import small_batches, text_buffer

WINDOW_WORDS = 13
#: Test items are scanned for in parts of at most so many bytes each, as every
#: task holds the automaton of a part.
MAX_AUTOMATON_BYTES = 8_000_000

#: ASCII other than letters and digits separates words; A-Z become a-z; bytes
#: of other characters belong to words.
_NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)
_FOUND = (
    "doc_id long, text_key long, n_words long, item_ids array<string>, "
    "first_words array<int>, last_words array<int>, starts array<long>, ends array<long>"
)


def normalised_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMAL).split()


class _Windows:
    """The automaton of the items' windows, built once in each Python worker."""

    def __init__(self, items: list[tuple[str, bytes]], width: int):
        self.items, self.width, self._built = items, width, None

    def __getstate__(self):
        return self.items, self.width

    def __setstate__(self, state):
        (self.items, self.width), self._built = state, None

    def automaton(self):
        if self._built is None:
            owners: dict[bytes, tuple[int, set[str]]] = {}
            for item, text in self.items:
                words = normalised_words(text)
                for i in range(max(len(words) - self.width + 1, min(len(words), 1))):
                    window = words[i : i + self.width]
                    owners.setdefault(b" ".join(window), (len(window), set()))[1].add(item)
            self._built = ahocorasick.Automaton()
            for window, owner in owners.items():
                self._built.add_word(f" {window.decode('latin-1')} ", owner)
            if owners:
                self._built.make_automaton()
        return self._built


def _scan(windows):
    def hits(text: bytes, normal: str) -> tuple[list, list, list, list, list]:
        """Item ids, runs of hit words and their byte offsets in the text."""
        found, spaces, items = [], None, set()
        for end, (length, owners) in windows.value.automaton().iter(normal):
            if spaces is None:
                spaces = np.flatnonzero(np.frombuffer(normal.encode("latin-1"), np.uint8) == 32)
            last = int(np.searchsorted(spaces, end)) - 1
            found.append((last - length + 1, last))
            items |= owners
        if not found:
            return [], [], [], [], []
        runs: list[list[int]] = []
        for first, last in sorted(found):
            if runs and first <= runs[-1][1] + 1:
                runs[-1][1] = max(runs[-1][1], last)
            else:
                runs.append([first, last])
        inside = np.frombuffer(text.translate(_NORMAL), np.uint8) != 32
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
        firsts, lasts = [r[0] for r in runs], [r[1] for r in runs]
        return sorted(items), firsts, lasts, edges[::2][firsts].tolist(), edges[1::2][lasts].tolist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some = len(windows.value.automaton()) > 0
        for batch in small_batches(batches, 2):
            raw, offsets = text_buffer(batch.column(2))
            counts, found = [], []
            for a, b in zip(offsets[:-1], offsets[1:]):
                text = raw[a:b].tobytes()
                words = normalised_words(text)
                counts.append(len(words))
                found.append(hits(text, f" {b' '.join(words).decode('latin-1')} ") if some and words else ([], [], [], [], []))
            columns = list(zip(*found)) or [[]] * 5
            kinds = (pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64()),
                 *(pa.array(list(c), pa.list_(k)) for c, k in zip(columns, kinds))],
                ["doc_id", "text_key", "n_words", "item_ids", "first_words", "last_words", "starts", "ends"],
            )

    return run


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, min_percent: int = 5
) -> DataFrame:
    """Hits of ``benchmark(item_id, text)`` in ``documents(doc_id, text)``.

    An item's windows are its runs of ``width`` consecutive words; an item of
    fewer words is one window. A word is hit when it lies in any occurrence of a
    window. Returns, per document, ``n_words``, ``n_hit``, ``item_ids`` (sorted
    strings), ``starts`` and ``ends`` (byte offsets of the hit runs in the
    original text) and ``contaminated``: whether at least ``min_percent`` of
    the words are hit. Null and empty texts have no words and no hits; an empty
    benchmark hits nothing; repeated items count once. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    items = benchmark.where("text is not null").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / MAX_AUTOMATON_BYTES))
    found = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        windows = spark.sparkContext.broadcast(_Windows([(r.item_id, r.text.encode()) for r in own], width))
        scanned = texts.mapInArrow(_scan(windows), _FOUND)
        if found is None:
            found = scanned
            continue
        more = scanned.where(F.size("item_ids") > 0).dropDuplicates(["doc_id", "text_key"])
        more = more.select("doc_id", "text_key", *(F.col(c).alias(f"more_{c}") for c in scanned.columns[3:]))
        found = found.join(more, ["doc_id", "text_key"], "left").select(
            "doc_id", "text_key", "n_words",
            *(F.concat(c, F.coalesce(f"more_{c}", F.array().cast(scanned.schema[c].dataType))).alias(c) for c in scanned.columns[3:]),
        )
    return found.select(
        "doc_id", "n_words", _covered("first_words", "last_words", parts).alias("n_hit"),
        F.array_sort(F.array_distinct("item_ids")).alias("item_ids"), "starts", "ends",
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * min_percent))


def _covered(first: str, last: str, parts: int) -> F.Column:
    """Words covered by the runs; runs of several parts may overlap."""
    lengths = F.transform(F.arrays_zip(first, last), lambda r: r[last] - r[first] + 1)
    if parts > 1:
        words = F.flatten(F.transform(F.arrays_zip(first, last), lambda r: F.sequence(r[first], r[last])))
        return F.size(F.array_distinct(words)).cast("long")
    return F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b)
