"""Alignment of two tokenizers over a corpus, with corpus-wide link counts.

Both tokenizers encode a text with a space before it. Where tokens of both end at
the same byte, the text is cut into groups; inside a group, every two tokens whose
bytes overlap are linked. How often each pair of ids is linked in all texts tells
which token of the one vocabulary stands for a token of the other.

Counting takes two passes. The first aligns all texts and writes each task's pairs
of ids with their number. A minimal perfect hash over the distinct pairs gives each
a place in a dense vector of counts, cut into segments of bounded size; vectors are
summed in a tree. The second pass aligns the texts again and looks their pairs up,
a bounded slice of segments at a time.

No token of either vocabulary reaches over a single space between two words, so a
word is aligned once and its result is used wherever it occurs.
"""

from __future__ import annotations

import os
import pickle
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cuadra.llm.perfect_hash import PerfectHash
from cuadra.llm.storage import Scratch
from cuadra.llm.tokens import byte_values

#: Words that each worker process remembers, and characters in them.
MAX_WORDS, MAX_CHARS = 350_000, 20_000_000
#: Texts cut into words at a time, and new words encoded in one row.
TEXTS, ROW_WORDS = 256, 500
#: Distinct pairs in a segment, segments looked up in one pass, and pairs summed in one task.
SEGMENT_PAIRS, SLICE_SEGMENTS, TASK_PAIRS = 1 << 16, 48, 1 << 22
#: Vectors added by one task of the tree.
FAN_IN = 16

#: A single space between two words.
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
#: Ever larger parts of a text that may stand alone. Only words come without a space before them.
_CUTS = (
    lambda text: text.split(" "),
    lambda text: [" " + part for part in _BETWEEN_WORDS.split(text)],
    lambda text: [" " + text],
    lambda text: [],
)


class _Places(dict):
    """Numbers parts of texts in the order in which they first come."""

    new: list[str]

    def __missing__(self, part: str) -> int:
        self.new.append(part)
        place = self[part] = len(self)
        return place


def _room(rows: np.ndarray, n: int) -> np.ndarray:
    """The array, doubled with zeros if it holds fewer than n rows."""
    return rows if len(rows) >= n else np.concatenate([rows, np.zeros((max(n, 1_024), *rows.shape[1:]), rows.dtype)])


class Aligner:
    """Aligns words and texts, and remembers them by their place: ``sizes`` (numbers
    of tokens of both tokenizers, groups and links), ``groups`` and ``links``."""

    def __init__(self, a_file: str, b_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = Tokenizer.from_file(a_file)
        self.a.encode_special_tokens = True
        letters = byte_values()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_file)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = np.array([*map(len, self.a_bytes)]), np.array([*map(len, self.b_bytes)])
        # Ids as text with the sign that follows them: inside a group, before its second half, after it.
        ids = range(max(len(self.a_bytes), len(self.b_bytes)))
        self.names, self.last_a, self.last_b = (np.array([f"{i}{sign}" for i in ids], object) for sign in ",|;")
        self.clear()

    def clear(self) -> None:
        self.places = _Places()
        self.places.new = []
        self.sizes, self.apart = np.zeros((0, 4), np.int64), np.zeros(0, bool)
        self.groups: list[str] = []
        self.links: list[bytes] = []
        self.chars = 0

    def full(self) -> bool:
        return len(self.places) > MAX_WORDS or self.chars > MAX_CHARS

    def cut(self, texts: list[str | None]) -> list[np.ndarray]:
        """The places of each text's parts, all of which can stand alone; none if the text has no tokens."""
        parts = [np.zeros(0, np.int64) for _ in texts]
        left = [i for i, text in enumerate(texts) if text]
        for way in _CUTS:
            for i in left:
                parts[i] = np.fromiter(map(self.places.__getitem__, way(texts[i])), np.int64)
            self._learn()
            left = [i for i in left if self.apart[parts[i]].any()]
        return parts

    def _learn(self) -> None:
        """Align the parts that came for the first time."""
        new, self.places.new = self.places.new, []
        n = len(self.places)
        self.sizes, self.apart = _room(self.sizes, n), _room(self.apart, n)
        self.groups += [""] * len(new)
        self.links += [b""] * len(new)
        self.chars += sum(map(len, new))
        words, others = [], []
        for part in new:
            if part[:1] == " ":
                others.append([part])
            elif not part or part[0].isspace() or part[-1].isspace():
                self.apart[self.places[part]] = True
            else:
                words.append(part)
        # Words are encoded many at a time, with single spaces between them.
        rows = [words[at : at + ROW_WORDS] for at in range(0, len(words), ROW_WORDS)] + others
        while rows:
            texts = [" ".join(row).removeprefix(" ") for row in rows]
            a = self.a.encode_batch_fast([" " + text for text in texts], add_special_tokens=False)
            failed, whole = [], []
            for row, text, a_ids, b_ids in zip(rows, texts, (e.ids for e in a), self.b.encode(texts, num_threads=1)):
                given = (" " + text).encode()
                if b"".join(map(self.a_bytes.__getitem__, a_ids)) == given == b"".join(map(self.b_bytes.__getitem__, b_ids)):
                    whole.append((row, a_ids, b_ids))
                elif len(row) > 1:
                    failed += [[part] for part in row]
                else:
                    self.apart[self.places[row[0]]] = True
            if whole:
                own, a_ids, b_ids = ([*chain.from_iterable(x)] for x in zip(*whole))
                self._align(own, np.array(a_ids), np.array(b_ids))
            rows = failed

    def _align(self, parts: list[str], a_ids: np.ndarray, b_ids: np.ndarray) -> None:
        """Align the tokens of many parts, laid end to end, at once."""
        ends = np.cumsum([len(part.encode()) + (part[0] != " ") for part in parts])
        a_ends, b_ends = np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids])
        first = np.searchsorted(b_ends, a_ends - self.a_sizes[a_ids], "right")
        links = np.searchsorted(b_ends - self.b_sizes[b_ids], a_ends, "left") - first
        linked = np.repeat(first - np.cumsum(links) + links, links) + np.arange(links.sum())
        pairs = (np.repeat(a_ids, links) << 32 | b_ids[linked]).astype("<u8").tobytes()
        a_cuts, b_cuts = np.isin(a_ends, b_ends), np.isin(b_ends, a_ends)
        groups = np.concatenate([np.cumsum(a_cuts) - a_cuts, np.cumsum(b_cuts) - b_cuts])
        names = np.concatenate([np.where(a_cuts, self.last_a[a_ids], self.names[a_ids]), np.where(b_cuts, self.last_b[b_ids], self.names[b_ids])])
        names = names[np.argsort(groups, kind="stable")].tolist()
        # How many tokens, groups and links lie before the end of each part.
        a_before, b_before = np.searchsorted(a_ends, ends, "right"), np.searchsorted(b_ends, ends, "right")
        before = np.column_stack([a_before, b_before, np.cumsum(a_cuts)[a_before - 1], np.cumsum(links)[a_before - 1]])
        places = [self.places[part] for part in parts]
        self.sizes[places] = np.diff(before, axis=0, prepend=0)
        name, pair = 0, 0
        for place, name_end, pair_end in zip(places, (a_before + b_before).tolist(), (8 * before[:, 3]).tolist()):
            self.groups[place] = "".join(names[name:name_end])[:-1]
            self.links[place] = pairs[pair:pair_end]
            name, pair = name_end, pair_end


@lru_cache(1)
def aligner_for(a_file: str, b_file: str) -> Aligner:
    """This process's aligner for two tokenizer files; it keeps known words."""
    return Aligner(a_file, b_file)


def _pair_counts(aligner: Aligner, times: np.ndarray) -> pa.RecordBatch:
    """The distinct pairs of ids in known words, with their links in all the words' occurrences."""
    used = np.flatnonzero(times)
    pairs = np.frombuffer(b"".join([aligner.links[place] for place in used.tolist()]), "<u8")
    weights = np.repeat(times[used], aligner.sizes[used, 3])
    order = np.argsort(pairs)
    starts = np.flatnonzero(np.diff(pairs[order], prepend=~pairs[order][:1]))
    sums = np.add.reduceat(weights[order], starts) if len(starts) else weights
    return pa.RecordBatch.from_arrays([pa.array(pairs[order][starts].astype(np.int64)), pa.array(sums)], ["pair", "n"])


def _count_pairs(a_file: str, b_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, times = aligner_for(a_file, b_file), np.zeros(0, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                if aligner.full():
                    yield _pair_counts(aligner, times)
                    times = np.zeros(0, np.int64)
                    aligner.clear()
                parts = np.concatenate(aligner.cut(batch.column(0).slice(at, TEXTS).to_pylist()))
                times = _room(times, len(aligner.places))
                np.add.at(times, parts, 1)
        yield _pair_counts(aligner, times)

    return run


def _hash_segment(table: pa.Table) -> pa.Table:
    places = PerfectHash(table.column("pair").to_numpy().view(np.uint64))
    return pa.table({"segment": table.column("segment")[:1], "places": pa.array([pickle.dumps(places)], pa.binary())})


def _dense_counts(key, pairs: pa.Table, hashes: pa.Table) -> pa.Table:
    """The counts of some tasks' pairs, each at its place in the segment's vector."""
    places = pickle.loads(hashes.column("places")[0].as_py())
    counts = np.zeros(len(places.keys), np.int64)
    np.add.at(counts, places.places(pairs.column("pair").to_numpy().view(np.uint64)), pairs.column("n").to_numpy())
    return pa.table({"segment": hashes.column("segment")[:1], "part": hashes.column("part")[:1], "counts": pa.array([counts.tobytes()], pa.binary())})


def _add_counts(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(c, np.int64) for c in table.column("counts").to_pylist())
    return pa.table({"segment": table.column("segment")[:1], "part": table.column("part")[:1], "counts": pa.array([total.tobytes()], pa.binary())})


def _highest_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every id of the second vocabulary, its highest count in a segment."""
    for batch in batches:
        for places, counts in zip(batch.column("places").to_pylist(), batch.column("counts").to_pylist()):
            ids = (pickle.loads(places).keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
            highest = np.zeros(ids.max() + 1, np.int64)
            np.maximum.at(highest, ids, np.frombuffer(counts, np.int64))
            found = np.flatnonzero(highest)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(highest[found])], ["b", "highest"])


def count_links(texts: DataFrame, a_file: str, b_file: str, scratch: Scratch) -> DataFrame:
    """How often each pair of ids is linked: ``segment, places, counts``, where
    ``places`` is a pickled :class:`PerfectHash` over the segment's pairs
    (``a << 32 | b``) and ``counts`` its dense vector of 64-bit numbers."""
    pairs = scratch.save(texts.mapInArrow(_count_pairs(a_file, b_file), "pair long, n long"), "pairs")
    distinct = scratch.save(pairs.select("pair").distinct(), "distinct")
    segments = -(-distinct.count() // SEGMENT_PAIRS) or 1
    parts = -(-pairs.count() // (segments * TASK_PAIRS)) or 1
    segment = F.pmod(F.xxhash64("pair"), F.lit(segments)).cast("int").alias("segment")
    hashes = distinct.select("pair", segment).groupBy("segment").applyInArrow(_hash_segment, "segment int, places binary")
    hashes = scratch.save(hashes, "hashes")
    dealt = pairs.select("pair", "n", segment, (F.spark_partition_id() % parts).alias("part")).groupBy("segment", "part")
    everywhere = hashes.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).groupBy("segment", "part")
    vectors = "segment int, part int, counts binary"
    counts = dealt.cogroup(everywhere).applyInArrow(_dense_counts, vectors)
    while parts > 1:
        parts = -(-parts // FAN_IN)
        counts = counts.withColumn("part", F.floor(F.col("part") / FAN_IN).cast("int"))
        counts = counts.groupBy("segment", "part").applyInArrow(_add_counts, vectors)
    return scratch.save(hashes.join(counts.drop("part"), "segment"), "counts")


class _Lookup:
    """Counts of one slice of segments, and what they say about known words."""

    def __init__(self, aligner: Aligner, segments: list[tuple[bytes, bytes]], highest: np.ndarray):
        self.aligner = aligner
        self.highest = np.pad(highest, (0, len(aligner.b_bytes) - len(highest)))
        self.segments = [(pickle.loads(places), np.frombuffer(counts, np.int64)) for places, counts in segments]
        self.clear()

    def clear(self) -> None:
        self.links, self.known = np.zeros((0, 2), np.int64), 0  # best links and summed counts, by place

    def counts(self, pairs: np.ndarray) -> np.ndarray:
        """Corpus-wide counts of pairs, 0 for those of other slices."""
        distinct, where = np.unique(pairs, return_inverse=True)
        found = np.zeros(len(distinct), np.int64)
        for places, counts in self.segments:
            place = places.places(distinct)
            found[place >= 0] = counts[place[place >= 0]]
        return found[where]

    def learn(self) -> None:
        """Look up the pairs of words that the aligner has learnt since."""
        n, new = len(self.aligner.places), slice(self.known, len(self.aligner.places))
        pairs = np.frombuffer(b"".join(self.aligner.links[new]), "<u8")
        counts = self.counts(pairs)
        best = (counts > 0) & (counts == self.highest[(pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)])
        summed = np.pad(np.cumsum(np.column_stack([best, counts]), axis=0), ((1, 0), (0, 0)))
        ends = np.cumsum(self.aligner.sizes[new, 3])
        self.links, self.known = _room(self.links, n), n
        self.links[new] = np.diff(summed[ends], axis=0, prepend=0)

    def describe(self, texts: list[str | None]) -> Iterator[tuple]:
        if self.aligner.full():
            self.aligner.clear()
            self.clear()
        parts = self.aligner.cut(texts)
        self.learn()
        for own in parts:
            sizes, links = self.aligner.sizes[own].sum(axis=0), self.links[own].sum(axis=0)
            yield *sizes.tolist(), *links.tolist(), ";".join(map(self.aligner.groups.__getitem__, own.tolist()))


@lru_cache(1)
def _lookup_for(run: str, a_file: str, b_file: str, table: Broadcast) -> _Lookup:
    return _Lookup(aligner_for(a_file, b_file), *table.value)


_FIELDS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
_TYPE = ", ".join(f"{name} long" for name in _FIELDS[:-1]) + ", groups string"


def _describe(a_file: str, b_file: str, table: Broadcast):
    run = uuid.uuid4().hex

    def apply(texts: pa.Array) -> pa.Array:
        lookup = _lookup_for(run, a_file, b_file, table)
        types = [pa.int64()] * (len(_FIELDS) - 1) + [pa.string()]
        parts = [pa.StructArray.from_arrays([pa.array([], t) for t in types], _FIELDS)]
        for at in range(0, len(texts), TEXTS):
            columns = zip(*lookup.describe(texts.slice(at, TEXTS).to_pylist()))
            parts.append(pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], _FIELDS))
        return pa.concat_arrays(parts)

    return F.arrow_udf(apply, _TYPE)


def align_tokens(documents: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Add the alignment of two tokenizers to every row of ``documents``.

    ``a_file`` is a byte-level BPE tokenizer, ``b_file`` a SentencePiece model that
    puts a space before a text; both must be readable by every executor. Strings of
    special tokens are plain text. Added columns:

    - ``n_a``, ``n_b``, ``n_groups``, ``n_links``: tokens, groups and links;
    - ``n_best``: links whose pair is linked as often in all texts as any pair with
      the same second id; ``count_sum``: the counts of all links' pairs, added up;
    - ``groups``: ids as ``a1,a2|b1;a3|b2,b3``.

    A null or empty text, or one whose tokens don't give back its bytes, has no
    tokens: zeros and an empty string. Repeated rows count each time. Other columns
    stay as they are; those with the names above are replaced.
    """
    spark, scratch = documents.sparkSession, Scratch(documents.sparkSession, "token-alignment")
    counts = count_links(documents.select("text"), a_file, b_file, scratch)
    highest = counts.mapInArrow(_highest_counts, "b long, highest long").groupBy("b").agg(F.max("highest"))
    by_id = dict(highest.collect())  # at most one row per id of the second vocabulary
    highest = np.zeros(max(by_id, default=-1) + 1, np.int64)
    highest[list(by_id)] = list(by_id.values())
    segments = (counts.agg(F.max("segment")).first()[0] or 0) + 1
    kept = [c for c in documents.columns if c not in _FIELDS]
    found = documents.select("text", F.struct(*kept).alias("row"))
    starts = range(0, segments, SLICE_SEGMENTS)
    for start in starts:
        own = counts.where(F.col("segment").between(start, start + SLICE_SEGMENTS - 1)).select("places", "counts")
        table = spark.sparkContext.broadcast(([(bytes(p), bytes(c)) for p, c in own.collect()], highest))  # a slice has a bounded size
        found = found.withColumn(f"slice_{start}", _describe(a_file, b_file, table)("text"))
        if start != starts[-1]:
            found = scratch.save(found, f"slice-{start}")

    def value(name: str):
        slices = [F.col(f"slice_{start}")[name] for start in starts]
        return sum(slices[1:], slices[0]) if name in ("n_best", "count_sum") else slices[0]

    return found.select(*(F.col("row")[c].alias(c) for c in kept), *(value(name).alias(name) for name in _FIELDS))
