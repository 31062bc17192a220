"""Exact repeats of long byte strings across and within documents.

Removes every byte that lies in a 100-byte string which also starts earlier. A
suffix array of the whole corpus fits no machine, so it is built in pieces that
answer the same question:

1. Every 100-byte window names one of its 32-byte grams as its anchor, the one
   with the smallest hash. Equal windows have equal anchors, and only about one
   position in 35 is an anchor.
2. Anchors that occur once can't lie in a repeat and are dropped.
3. For each remaining gram, the texts that follow its occurrences are sorted
   into a suffix array with common-prefix lengths. A stack scan lists the
   intervals of its prefix tree; within each, the same scan over the texts before
   the occurrences, read backwards, splits off the groups that extend equally far
   to the left. Those groups are the maximal repeats, with all their occurrences;
   all but the first of each are marked.

Equal documents are one document until the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.llm.storage import Scratch
from cuadra.llm.word_hash import POWERS, mix, small_batches, text_buffer

LENGTH = 100
GRAM = 32
#: Bytes of a window besides its anchor; the longest context to the left.
SIDE = LENGTH - GRAM
#: Occurrences above which a gram is split by the text beside it.
COMMON = 2_000
#: Anchors that one task sorts at a time.
BUCKET_ROWS = 1_000_000
#: Anchors whose surroundings are cut out, and compared, at a time.
CONTEXT_ROWS = 20_000
#: Tables of positions are broadcast only up to so many numbers.
MAX_BROADCAST_NUMBERS = 8_000_000
_BLOCK = 1 << 20
_PLACES = np.cumprod(np.full(GRAM + SIDE // 2, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)
_RAW = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def anchors(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and gram hashes of all anchors of the texts in the buffer."""
    whole = np.ones(len(raw), bool)  # where a window fits into its text
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        whole[max(a, b - LENGTH + 1) : b] = False
    places, hashes = [], []
    for low in range(0, len(raw) - LENGTH + 1, _BLOCK):
        high = min(low + _BLOCK + LENGTH - 1, len(raw))
        up, down = POWERS.get(_BLOCK + LENGTH)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_RAW[raw[low:high]] * up[: high - low], out=sums[1:])
        grams = mix((sums[GRAM:] - sums[:-GRAM]) * down[: high - low - GRAM + 1])
        least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        reach = 1
        while reach < SIDE + 1:
            shift = min(reach, SIDE + 1 - reach)
            least = np.minimum(least[:-shift], least[shift:])
            reach += shift
        at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)[whole[low : low + len(least)]]
        at = np.unique(at[np.concatenate([[True], at[1:] != at[:-1]])]) if len(at) else at
        places.append(at + low)
        hashes.append(grams[at])
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    places, hashes = np.concatenate(places), np.concatenate(hashes)
    places, first = np.unique(places, return_index=True)
    return places, hashes[first]


def _split(bucket: np.ndarray, columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    """One row per bucket with the columns' bytes."""
    by = np.argsort(bucket, kind="stable")
    bucket = bucket[by]
    cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
    ends = np.append(cuts[1:], len(bucket))
    columns = [c[by] for c in columns]
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[cuts], pa.int32()), *(pa.array([c[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()) for c in columns)],
        ["bucket", *names],
    )


def _joined(table: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _anchor_rows(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            raw, offsets = text_buffer(batch.column(1))
            at, grams = anchors(raw, offsets)
            if not len(at):
                continue
            text = np.searchsorted(offsets, at, side="right") - 1
            contents = batch.column(0).to_numpy(zero_copy_only=False)[text]
            yield _split(
                (grams % np.uint64(buckets)).astype(np.int64),
                [(grams >> np.uint64(32)).astype(np.uint32), contents, (at - offsets[text]).astype(np.int32)],
                ["grams", "contents", "places"],
            )

    return run


def _repeated(table: pa.Table) -> pa.Table:
    """Anchors of one bucket whose gram occurs again; common ones are negative."""
    gram, content, place = (_joined(table, *c) for c in (("grams", "u4"), ("contents", "i8"), ("places", "i4")))
    by = np.argsort(gram, kind="stable")
    gram = gram[by]
    same = gram[1:] == gram[:-1]
    several = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    gram, content, place = gram[several], content[by][several], place[by][several]
    by = np.lexsort((place, content, gram))
    gram, content, place = gram[by], content[by], place[by]
    new = np.ones(len(gram), bool)  # copies of a document are one
    new[1:] = (gram[1:] != gram[:-1]) | (content[1:] != content[:-1]) | (place[1:] != place[:-1])
    gram, content, place = gram[new], content[new], place[new]
    _, group, count = np.unique(gram, return_inverse=True, return_counts=True)
    count = count[group] if len(gram) else count
    kept = count > 1
    place = np.where(count > COMMON, -1 - place, place)
    return pa.table({"content": content[kept], "place": pa.array(place[kept], pa.int32())})


def _context_rows(buckets: int):
    """The surroundings of each repeated anchor, packed by gram."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            raw, offsets = text_buffer(batch.column(1))
            docs, contents = batch.column(0).to_numpy(), batch.column(3).to_numpy()
            padded = np.concatenate([np.zeros(SIDE, np.uint8), raw, np.zeros(LENGTH, np.uint8)])
            lists = batch.column(2)
            places = lists.flatten().to_numpy().astype(np.int64)
            text = np.repeat(np.arange(len(docs)), lists.value_lengths().to_numpy())
            for low in range(0, len(places), CONTEXT_ROWS):
                place, own = places[low : low + CONTEXT_ROWS], text[low : low + CONTEXT_ROWS]
                common, place = place < 0, np.where(place < 0, -1 - place, place)
                at = offsets[own] + place
                left = np.minimum(place, SIDE)
                right = np.minimum(offsets[own + 1] - at, LENGTH)
                view = np.lib.stride_tricks.sliding_window_view(padded, SIDE + LENGTH)[at]
                before, after = view[:, :SIDE][:, ::-1].copy(), view[:, SIDE:].copy()
                before[np.arange(SIDE) >= left[:, None]] = 0
                after[np.arange(LENGTH) >= right[:, None]] = 0
                gram = (_RAW[after[:, :GRAM]] * _PLACES[:GRAM]).sum(1, dtype=np.uint64)
                half = SIDE // 2
                to_left = mix(gram + (_RAW[before[:, :half]] * _PLACES[GRAM:]).sum(1, dtype=np.uint64))
                to_right = mix(gram - (_RAW[after[:, GRAM : GRAM + half]] * _PLACES[GRAM:]).sum(1, dtype=np.uint64))
                rare = np.flatnonzero(~common)
                wide_left, wide_right = np.flatnonzero(common & (left >= half)), np.flatnonzero(common & (right >= GRAM + half))
                rows = np.concatenate([rare, wide_left, wide_right])
                key = np.concatenate([mix(gram[rare]), to_left[wide_left], to_right[wide_right]])
                if len(rows):
                    yield _split(
                        (key % np.uint64(buckets)).astype(np.int64),
                        [key, docs[own[rows]], contents[own[rows]], place[rows].astype(np.int32), left[rows].astype(np.uint8), right[rows].astype(np.uint8), before[rows], after[rows]],
                        ["grams", "docs", "contents", "places", "lefts", "rights", "before", "after"],
                    )

    return run


def prefix_intervals(common: list[int], least: int) -> list[tuple[int, int, int]]:
    """The nodes of a common-prefix interval tree, by a stack scan.

    ``common[i]`` is the common prefix of the sorted strings i and i + 1. Returns
    ``(first, last, depth)`` for each maximal interval of strings with a common
    prefix of ``depth >= least``.
    """
    found, stack = [], []
    for i, depth in enumerate([*common, -1]):
        first = i
        while stack and stack[-1][1] > depth:
            first, above = stack.pop()
            if above >= least:
                found.append((first, i, above))
        if not stack or stack[-1][1] < depth:
            stack.append((first, depth))
    return found


def _common(strings: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Common prefix lengths of the strings a and b."""
    common = np.minimum(lengths[a], lengths[b])
    for low in range(0, len(a), CONTEXT_ROWS):
        part = slice(low, low + CONTEXT_ROWS)
        differ = strings[a[part]] != strings[b[part]]
        common[part] = np.minimum(common[part], np.where(differ.any(1), differ.argmax(1), strings.shape[1]))
    return common


def _again(columns: list[np.ndarray], by: np.ndarray) -> np.ndarray:
    """Which rows, taken in the order ``by``, are equal to an earlier one."""
    rows = np.concatenate(columns, axis=1)
    rows = np.concatenate([rows, np.zeros((len(rows), -rows.shape[1] % 8), np.uint8)], axis=1)
    numbers, names = rows.view(np.uint64), rows.view(f"V{rows.shape[1]}").ravel()
    hashed = np.empty(len(by), np.uint64)
    for low in range(0, len(by), CONTEXT_ROWS):
        part = numbers[by[low : low + CONTEXT_ROWS]]
        hashed[low : low + CONTEXT_ROWS] = mix(part * _PLACES[0] + np.arange(part.shape[1], dtype=np.uint64)).sum(1, dtype=np.uint64)
    grouped = np.argsort(hashed, kind="stable")
    again = np.zeros(len(by), bool)
    for low in range(1, len(by), CONTEXT_ROWS):
        part = grouped[low : low + CONTEXT_ROWS]
        again[part] = names[by[part]] == names[by[grouped[low - 1 : low - 1 + len(part)]]]
    return again


def _order(keys: np.ndarray, strings: np.ndarray) -> np.ndarray:
    rows = np.concatenate([keys.astype(">u8").view(np.uint8).reshape(-1, 8), strings], axis=1)
    return np.argsort(np.ascontiguousarray(rows).view(f"V{rows.shape[1]}").ravel(), kind="stable")


def _marks(table: pa.Table) -> pa.Table:
    """The later occurrences of the maximal repeats around one bucket's grams."""
    key, place = _joined(table, "grams", "u8"), _joined(table, "places", "i4").astype(np.int64)
    ids, contents = _joined(table, "docs", "i8"), _joined(table, "contents", "i8")
    # Documents are numbered in their order; texts that share an id are several.
    by = np.lexsort((contents, ids))
    new = np.ones(len(by), bool)
    new[1:] = (ids[by[1:]] != ids[by[:-1]]) | (contents[by[1:]] != contents[by[:-1]])
    doc = np.empty(len(by), np.int64)
    doc[by] = np.cumsum(new) - 1
    ids, contents = ids[by[new]], contents[by[new]]
    left, right = _joined(table, "lefts", "u1").astype(np.int64), _joined(table, "rights", "u1").astype(np.int64)
    before, after = _joined(table, "before", "u1").reshape(-1, SIDE), _joined(table, "after", "u1").reshape(-1, LENGTH)
    # All repeats around an occurrence hold its gram, so together they are one span:
    # the farthest reach to either side, or 0 where nothing repeats.
    lefts, rights = np.zeros(len(key), np.int64), np.zeros(len(key), np.int64)

    def mark(rows, to_left, to_right):
        keep = to_left + to_right >= LENGTH
        rows = rows[keep]
        lefts[rows] = np.maximum(lefts[rows], to_left[keep])
        rights[rows] = np.maximum(rights[rows], to_right[keep])

    # Occurrences with equal surroundings: all but the first are repeats.
    by = np.lexsort((place, doc))
    sides = [x[:, None].astype(np.uint8) for x in (left, right)]
    again = _again([key.view(np.uint8).reshape(-1, 8), before, after, *sides], by)
    copies = by[again]
    mark(copies, left[copies], right[copies])

    rest = np.sort(by[~again])
    order = rest[_order(key[rest], after[rest])]
    edges = np.flatnonzero(np.concatenate([[True], key[order][1:] != key[order][:-1], [True]]))
    sizes = np.diff(edges)
    two = edges[:-1][sizes == 2]
    a, b = order[two], order[two + 1]
    later = np.where((doc[a] > doc[b]) | ((doc[a] == doc[b]) & (place[a] > place[b])), a, b)
    mark(later, _common(before, left, a, b), _common(after, right, a, b))

    for first, size in zip(edges[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        own = order[first : first + size]
        follow = _common(after, right, own[:-1], own[1:])
        backwards = _order(np.zeros(size, np.uint64), before[own])
        rank = np.empty(size, np.int64)
        rank[backwards] = np.arange(size)
        time = np.empty(size, np.int64)
        time[np.lexsort((place[own], doc[own]))] = np.arange(size)
        for i, j, depth in prefix_intervals(follow.tolist(), LENGTH - SIDE):
            inside = i + np.argsort(rank[i : j + 1])
            lead = _common(before, left, own[inside[:-1]], own[inside[1:]])
            for k, m, extension in prefix_intervals(lead.tolist(), LENGTH - depth):
                group = inside[k : m + 1]
                others = own[group[time[group] != time[group].min()]]
                lefts[others] = np.maximum(lefts[others], extension)
                rights[others] = np.maximum(rights[others], depth)
    rows = np.flatnonzero(rights)
    # Spans of one document that overlap become one; the others stay apart.
    docs, number = np.unique(doc[rows], return_inverse=True)
    shift = number.astype(np.int64) << 33
    starts, ends = merged(place[rows] - lefts[rows] + shift, place[rows] + rights[rows] + shift)
    number = starts >> 33
    return pa.table({"doc_id": ids[docs[number]], "content": contents[docs[number]], "start": starts - (number << 33), "end": ends - (number << 33)})


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted, disjoint, maximal spans covering the given ones."""
    by = np.argsort(starts, kind="stable")
    starts, reach = starts[by], np.maximum.accumulate(ends[by])
    first = np.concatenate([[True], starts[1:] > reach[:-1]]) if len(by) else np.zeros(0, bool)
    return starts[first], reach[np.append(np.flatnonzero(first)[1:] - 1, len(by) - 1)] if len(by) else reach


def _merge_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [merged(np.array(a, np.int64), np.array(b, np.int64)) for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), *(pa.array([r[k] for r in rows], pa.list_(pa.int64())) for k in (0, 1))],
            ["doc_id", "content", "starts", "ends"],
        )


def _small(table: DataFrame, rows: int) -> DataFrame:
    """Broadcast a table of so many numbers only if that is few."""
    return F.broadcast(table) if rows <= MAX_BROADCAST_NUMBERS else table


def repeated_spans(documents: DataFrame, scratch: Scratch) -> DataFrame:
    """``doc_id, content, starts, ends`` of the bytes to remove, for documents
    with any; ``content`` is the ``xxhash64`` of the text.

    ``documents`` has ``doc_id`` and ``text``. The spans of a document are
    disjoint, sorted byte ranges of its UTF-8 text. "Earlier" means a smaller
    ``doc_id``, or an earlier start in the same document. Null and short texts
    have no spans; rows that repeat both id and text count as one document, and
    different texts of one id as several, in the order of ``content``.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.xxhash64("text").alias("content"), "text")
    sizes = texts.select("doc_id", "content", F.octet_length("text").alias("n"))
    sizes = scratch.save(sizes.where(F.col("n") >= LENGTH), "sizes")
    firsts = scratch.save(sizes.groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.max("n").alias("n")), "firsts")
    total = firsts.agg(F.sum("n")).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // (35 * BUCKET_ROWS))

    rows = texts.where(F.octet_length("text") >= LENGTH).select("content", "text").mapInArrow(
        _anchor_rows(buckets), "bucket int, grams binary, contents binary, places binary"
    )
    repeated = rows.groupBy("bucket").applyInArrow(_repeated, "content long, place int")
    places = repeated.groupBy("content").agg(F.collect_list("place").alias("places")).join(firsts.select("content", "doc_id"), "content")
    places = scratch.save(places.select("doc_id", "content", "places"), "places")
    held = places.agg(F.sum(F.size("places") + 4)).first()[0] or 0

    with_places = texts.join(places, ["doc_id", "content"])
    repeats = sizes.count() > sizes.select("doc_id").distinct().count()
    contexts = with_places.dropDuplicates(["doc_id", "content"]) if repeats else with_places
    packed = ", ".join(f"{name} binary" for name in ("grams", "docs", "contents", "places", "lefts", "rights", "before", "after"))
    buckets = max(buckets, held // CONTEXT_ROWS)
    contexts = contexts.select("doc_id", "text", "places", "content").mapInArrow(_context_rows(buckets), f"bucket int, {packed}")
    marks = contexts.groupBy("bucket").applyInArrow(_marks, "doc_id long, content long, start long, end long")
    marks = marks.groupBy("doc_id", "content").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    marks = marks.mapInArrow(_merge_rows, "doc_id long, content long, starts array<long>, ends array<long>")
    marks = scratch.save(marks, "marks")

    later = sizes.join(firsts.select("content", F.col("doc_id").alias("first_id")), "content").where("doc_id > first_id").distinct()
    whole = later.select("doc_id", "content", F.array(F.lit(0).cast("long")).alias("starts"), F.array(F.col("n").cast("long")).alias("ends"))
    return scratch.save(marks.union(whole), "spans")


def _cut(text: bytes, starts: list[int], ends: list[int]) -> bytes:
    return b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 1):
        raw, offsets = text_buffer(batch.column(1))
        starts, ends = batch.column(2).to_pylist(), batch.column(3).to_pylist()
        kept = [_cut(raw[a:b].tobytes(), s or [], e or []) for a, b, s, e in zip(offsets[:-1], offsets[1:], starts, ends)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(offsets)), pa.array(np.diff(offsets) - np.array([len(k) for k in kept], np.int64)),
             pa.array([len(s or []) for s in starts], pa.int64()), pa.array([hashlib.sha256(k).hexdigest() for k in kept])],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.schema.names
        raw, offsets = text_buffer(batch.column(names.index("text")))
        starts, ends = batch.column(names.index("_starts")).to_pylist(), batch.column(names.index("_ends")).to_pylist()
        texts = batch.column(names.index("text")).to_pylist()
        texts = [
            _cut(raw[a:b].tobytes(), s, e).decode("utf-8", "ignore") if s else t
            for t, a, b, s, e in zip(texts, offsets[:-1], offsets[1:], starts, ends)
        ]
        yield pa.RecordBatch.from_arrays(
            [pa.array(texts, pa.string()) if n == "text" else c for n, c in zip(names, batch.columns) if n not in ("_starts", "_ends")],
            [n for n in names if n not in ("_starts", "_ends")],
        )


def _with_spans(documents: DataFrame) -> DataFrame:
    scratch = Scratch(documents.sparkSession, "repeated-passages")
    spans = repeated_spans(documents, scratch)
    held = spans.agg(F.sum(F.size("starts") * 2 + 5)).first()[0] or 0
    spans = spans.select("doc_id", F.col("content").alias("_content"), F.col("starts").alias("_starts"), F.col("ends").alias("_ends"))
    documents = documents.withColumn("_content", F.xxhash64("text"))
    return documents.join(_small(spans, held), ["doc_id", "_content"], "left")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with the repeated bytes cut from ``text``; all rows and other
    columns stay. Bytes of a character that is cut in two are dropped."""
    return _with_spans(documents).select(*documents.columns, "_starts", "_ends").mapInArrow(_cut_texts, documents.schema)


def repeat_digests(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: ``doc_id, n_bytes, n_removed, n_spans`` and the
    ``kept_sha256`` of the remaining bytes. A null text is empty."""
    return _with_spans(documents.select("doc_id", "text")).select("doc_id", "text", "_starts", "_ends").mapInArrow(
        _digests, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
