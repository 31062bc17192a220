"""Packing documents into training sequences as a cutting-stock problem.

Whole sequences are cut off each document; what remains is shorter than a
sequence, so a histogram of at most ``capacity - 1`` lengths describes all
remainders, however many there are. On it, column generation solves the linear
program of cutting patterns: a knapsack by dynamic programming prices new
patterns until none helps. Rounded patterns are then dealt to the remainders in
the order of their ranks within each length. Sequences that patterns leave
partly empty are filled by cutting up the worst ones, so hardly any padding is
left, whatever the lengths.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadra.llm.storage import Scratch
from cuadra.llm.tokens import MAX_WORDS, encoder_for

CAPACITY = 1024
#: The linear program stops within this share of its lower bound.
GAP = 0.003
#: Length classes of the linear program; exact lengths are chosen within them.
CLASSES = 64
MAX_BROADCAST_ROWS = 2_000_000


def best_pattern(values: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern: an unbounded knapsack by dynamic programming."""
    value = np.full(capacity + 1, -1e18)
    value[lengths] = values
    best, item = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for c in range(1, capacity + 1):
        options = best[c - 1 :: -1][:c] + value[1 : c + 1]
        k = int(options.argmax())
        if options[k] > best[c - 1]:
            best[c], item[c] = options[k], k + 1
        else:
            best[c] = best[c - 1]
    counts, c = np.zeros(capacity + 1, int), capacity
    while c > 0:
        counts[item[c]] += item[c] > 0
        c -= max(item[c], 1)
    return float(best[capacity]), counts[lengths]


def cutting_patterns(lengths: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows) and how often to use each, fractional, by column generation."""
    fits = capacity // lengths
    patterns = np.diag(fits).astype(float)
    inverse = np.diag(1 / fits)
    use = demand / fits
    for _ in range(20 * len(lengths)):
        prices = inverse.sum(0)
        gain, pattern = best_pattern(prices, lengths, capacity)
        if gain <= 1 + GAP:
            break
        column = inverse @ pattern
        ratio = np.where(column > 1e-9, use / np.where(column > 1e-9, column, 1), np.inf)
        leaves = int(ratio.argmin())
        step = ratio[leaves]
        use = np.maximum(use - step * column, 0)
        use[leaves] = step
        row = inverse[leaves] / column[leaves]
        inverse -= np.outer(column, row)
        inverse[leaves] = row
        patterns[:, leaves] = pattern
    return patterns.T.astype(int), use


def _exact(pattern: np.ndarray, kind: np.ndarray, lengths: np.ndarray, left: np.ndarray, capacity: int) -> np.ndarray | None:
    """A pattern of length classes with lengths that are still there, the longest
    of each class first, topped up with what fits; None if a class is used up."""
    exact, room = np.zeros(len(lengths), np.int64), capacity
    for k in np.flatnonzero(pattern):
        need = int(pattern[k])
        for i in np.flatnonzero((kind == k) & (left > 0))[::-1]:
            exact[i] = min(need, left[i])
            need -= exact[i]
            room -= exact[i] * lengths[i]
            if not need:
                break
        if need:
            return None
    return _top_up(exact, room, lengths, left)


def _top_up(pattern: np.ndarray, room: int, lengths: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Add the largest remaining pieces that fit into the room."""
    while len(fits := np.flatnonzero((left > pattern) & (lengths <= room))):
        k = fits[-1]
        more = min(left[k] - pattern[k], room // lengths[k])
        pattern[k] += more
        room -= more * lengths[k]
    return pattern


@dataclass
class Layout:
    """Where the remainders of each length go, by rank within the length.

    ``slots``: length, first rank, pieces per sequence (0: cut up), first
    sequence or stream position, offset. ``gaps``: stream position, first
    sequence, room and offset of the sequences that cut-up pieces fill.
    """

    slots: np.ndarray
    gaps: np.ndarray
    sequences: int


def plan_layout(histogram: dict[int, int], capacity: int = CAPACITY) -> Layout:
    """Place ``histogram[length]`` remainders of each length into sequences."""
    lengths = np.array(sorted(k for k, n in histogram.items() if n), int)
    left = np.array([histogram[k] for k in lengths], np.int64)
    groups: list[tuple[int, int, np.ndarray]] = []  # room, times, pattern

    def use(pattern: np.ndarray, times: int) -> int:
        has = pattern > 0
        times = min(times, int((left[has] // pattern[has]).min()))
        left[:] -= times * pattern
        groups.append((capacity - int(pattern @ lengths), times, pattern))
        return times

    unit = -(-capacity // CLASSES)
    classes = -(-lengths // unit)
    if len(lengths):
        kinds, kind = np.unique(classes, return_inverse=True)
        patterns, often = cutting_patterns(kinds, np.bincount(kind, weights=left), capacity // unit)
        for k in np.argsort(-often):
            times = int(often[k])
            while times > 0 and (pattern := _exact(patterns[k], kind, lengths, left, capacity)) is not None:
                times -= use(pattern, times)
    while left.any():  # what rounding left over: largest pieces first
        use(_top_up(np.zeros(len(lengths), np.int64), capacity, lengths, left), int(left.max()))
    groups.sort(key=lambda g: g[0])

    # Cut up the emptiest sequences until their pieces fill the room in the others.
    room, cut, whole = sum(g[0] * g[1] for g in groups), [], []
    loose = 0
    for free, times, pattern in reversed(groups):
        some = min(times, -(-max(room - loose, 0) // capacity)) if free else 0
        room -= some * free
        loose += some * (capacity - free)
        if some:
            cut.append((some, pattern))
        if times > some:
            whole.append((free, times - some, pattern))
    slots, gaps, sequence, stream = [], [], 0, 0
    ranks = np.zeros(len(lengths), np.int64)
    for free, times, pattern in reversed(whole):
        offset = 0
        for k in np.flatnonzero(pattern):
            slots.append((lengths[k], ranks[k], pattern[k], sequence, offset))
            ranks[k] += times * pattern[k]
            offset += pattern[k] * lengths[k]
        if free:
            gaps.append((stream, sequence, free, capacity - free))
            stream += free * times
        sequence += times
    gaps.append((stream, sequence, capacity, 0))
    position = 0
    for times, pattern in cut:
        for k in np.flatnonzero(pattern):
            slots.append((lengths[k], ranks[k], 0, position, 0))
            ranks[k] += times * pattern[k]
            position += times * pattern[k] * lengths[k]
    sequence += -(-max(position - stream, 0) // capacity)
    slots.sort()
    return Layout(np.array(slots, np.int64).reshape(-1, 5), np.array(gaps, np.int64), int(sequence))


def place(layout: Layout, length: int, rank: int) -> list[tuple[int, int, int, int]]:
    """Pieces (start, length, sequence, offset) of one remainder."""
    slots = layout.slots
    low, high = np.searchsorted(slots[:, 0], [length, length + 1])
    own = slots[low + int(np.searchsorted(slots[low:high, 1], rank, side="right")) - 1]
    _, first, per, base, offset = own.tolist()
    if per:
        return [(0, length, base + (rank - first) // per, offset + (rank - first) % per * length)]
    at, done, pieces = base + (rank - first) * length, 0, []
    while done < length:
        stream, sequence, room, start = layout.gaps[int(np.searchsorted(layout.gaps[:, 0], at, side="right")) - 1].tolist()
        index, inside = divmod(at - stream, room)
        size = min(length - done, room - inside)
        pieces.append((done, size, sequence + index, start + inside))
        done, at = done + size, at + size
    return pieces


_ENCODED = "part int, doc_id long, n_tokens long, first_full long, sums binary, tail int, rank long, tail_ids binary"


def _encode(tokenizer: str, end_id: int, capacity: int, max_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ranks, full = encoder_for(tokenizer, end_id, max_words), {}, 0
        for batch in batches:
            rows = []
            for doc, text, part in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                ids = encoder.encode(text.as_py())
                n = len(ids) // 4
                tail = n % capacity
                sums = [zlib.crc32(ids[4 * i : 4 * (i + capacity)]) for i in range(0, n - tail, capacity)]
                rest = np.frombuffer(ids[len(ids) - 4 * tail :], "<u4")
                rest = rest.astype("<u2") if tail and rest.max() < 65536 else rest
                rows.append((part, doc, n, full, np.array(sums, "<u4").tobytes(), tail, ranks.get(tail, 0), rest.tobytes()))
                ranks[tail] = ranks.get(tail, 0) + 1
                full += len(sums)
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64(), pa.binary())
            names = [x.split()[0] for x in _ENCODED.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds], names)

    return run


_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def _assign(layout, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan: Layout = layout.value
        for batch in batches:
            rows = []
            for doc, n, first_full, sums, tail, rank, ids in zip(*(batch.column(k).to_pylist() for k in range(7))):
                sums = np.frombuffer(sums, "<u4").tolist()
                rows += [(doc, i * capacity, capacity, c, n, plan.sequences + first_full + i, 0) for i, c in enumerate(sums)]
                if tail:
                    ids = np.frombuffer(ids, "<u2" if len(ids) == 2 * tail else "<u4").astype("<u4")
                    for start, size, sequence, offset in place(plan, tail, rank):
                        rows.append((doc, n - tail + start, size, zlib.crc32(ids[start : start + size]), n, sequence, offset))
            columns = list(zip(*rows)) or [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [x.split()[0] for x in _PIECES.split(", ")])

    return run


def pack_documents(
    documents: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = CAPACITY, max_words: int = MAX_WORDS
) -> DataFrame:
    """Pack ``documents(doc_id, text)`` into sequences of ``capacity`` tokens.

    One row per piece: ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``ids_crc32`` (of the piece's little-endian unsigned 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Every document
    ends with ``end_id``; a null text is empty, so it has that id alone. Rows that
    repeat an id are packed each; other columns are ignored; an empty table gives
    no pieces. Worker processes remember the ids of up to ``max_words`` words each:
    fewer take less memory and more time.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "packing")
    texts = documents.select("doc_id", "text", F.spark_partition_id().alias("part"))
    encoded = scratch.save(texts.mapInArrow(_encode(tokenizer, end_id, capacity, max_words), _ENCODED), "encoded")
    counts = scratch.save(encoded.groupBy("part", "tail").agg(F.count("*").alias("n")), "tails")
    histogram = {r.tail: r.n for r in counts.where("tail > 0").groupBy("tail").agg(F.sum("n").alias("n")).collect()}
    layout = spark.sparkContext.broadcast(plan_layout(histogram, capacity))

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    full = encoded.groupBy("part").agg(F.sum(F.octet_length("sums") / 4).cast("long").alias("full"))
    full = full.select("part", F.coalesce(F.sum("full").over(earlier), F.lit(0)).alias("full_before"))
    before = counts.select("part", "tail", F.coalesce(F.sum("n").over(earlier.partitionBy("tail")), F.lit(0)).alias("before"))
    before = before.join(full, "part")
    if counts.count() <= MAX_BROADCAST_ROWS:
        before = F.broadcast(before)
    ranked = encoded.join(before, ["part", "tail"]).select(
        "doc_id", "n_tokens", F.col("first_full") + F.col("full_before"), "sums", "tail", F.col("rank") + F.col("before"), "tail_ids"
    )
    return ranked.toDF("doc_id", "n_tokens", "first_full", "sums", "tail", "rank", "tail_ids").mapInArrow(_assign(layout, capacity), _PIECES)
