"""Similarity join of texts on their word n-grams (Jaccard), heavy and light
sets apart.

A text is the set of its distinct five-word shingles. Two sets link when their
intersection holds at least 80 % of their union. Links are found without
comparing all texts:

1. Shingles are put in one global order, frequent ones last. Linked sets of
   sizes m and n share at least ``ceil(0.8 * max(m, n))`` shingles, so they
   share one within the leading fifth of each set, and two within a lead one
   longer.
2. *Light* (small) sets enumerate all two-element subsets of their lead; two
   light sets are candidates only if a whole subset is equal. *Heavy* sets
   scan the inverted lists of single leading shingles, which also hold the
   light sets that are large enough to link with a heavy one. The boundary
   between light and heavy is the size at which enumerating subsets begins to
   cost more than scanning lists of the mean length found in these texts.
3. Candidates that share enough leading shingles for their sizes are compared by
   small parity maps of their sets, which bound their difference from below, and
   those that may still link are checked exactly on their full sets. Large groups of alike
   texts are first joined through single representatives; only sets of one
   list that are still in different components are then compared. That is done
   in blocks of a list, by small bit maps of the sets' leads and by their parity
   maps, and only pairs that may link by both leave a task.

Equal sets are one set throughout, so copies never meet each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadra.llm.components import connected_components
from cuadra.llm.storage import Scratch
from cuadra.llm.word_hash import mix, shingle_sets, small_batches, text_buffer

SHINGLE_WORDS = 5
MIN_PERCENT = 80
#: Reading one entry of an inverted list and judging the candidate it gives,
#: against writing one signature.
SCAN_COST = 1.0
#: At most so many frequent shingles are sent to every task (12 bytes each).
MAX_FREQUENT = 1 << 20
#: Signatures that one task sorts at a time.
BUCKET_ROWS = 1_000_000
#: Shingles among which a task counts repeats at a time.
COUNT_BLOCK = 1 << 22
#: Ids of texts to read again that may be broadcast (8 bytes each).
MAX_BROADCAST_IDS = 2_000_000

#: Bits of a lead's map, and sets of one list compared in one go.
LEAD_BITS, BLOCK_SETS = 512, 1_024
#: Parity maps that go with the entries of lists are folded to so many bytes.
LIST_PARITY_BYTES = 512
#: Entries of lists that one task compares.
TASK_ENTRIES = 50_000

_SUMMARY = "doc_id long, n_shingles int, set_id long, parity binary, repeated binary, counts binary"


def _set_id(members: np.ndarray) -> int:
    """A 64-bit name of a set; equal sets have equal names."""
    return int(mix(np.sum(mix(members), keepdims=True, dtype=np.uint64) + np.uint64(len(members))).view(np.int64)[0])


def parity_map(members: np.ndarray) -> bytes:
    """For each of about as many places as a set has members, whether an odd number
    of members falls there. Places where the maps of two sets differ are at most as
    many as the members that only one of them has."""
    places = 1 << max(6, int(len(members)).bit_length())
    odd = np.bincount((mix(members) & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _folded(maps: np.ndarray, length: int) -> np.ndarray:
    """Parity maps (along the last axis) folded to ``length`` bytes at most."""
    while (half := maps.shape[-1] // 2) >= length:
        maps = maps[..., :half] ^ maps[..., half:]
    return maps


def least_difference(x: np.ndarray, y: np.ndarray) -> int:
    """The least number of members that only one of two sets has, by their parity
    maps; the longer map is folded to the length of the other."""
    length = min(len(x), len(y))
    return int(np.bitwise_count(_folded(x, length) ^ _folded(y, length)).sum(dtype=np.int64))


def most_difference(sizes: np.ndarray, percent: int) -> np.ndarray:
    """The most members that only one of two linked sets has, by their sizes' sum."""
    return sizes - 2 * -(-sizes * percent // (100 + percent))


class _ParityMaps:
    """Parity maps of many sets, compared many at a time."""

    def __init__(self, maps: list[bytes]):
        self.lengths = np.array([len(m) for m in maps], np.int64)
        self.maps = maps
        self.tables: dict[int, np.ndarray] = {}

    def _table(self, length: int) -> np.ndarray:
        """All maps of at least ``length`` bytes, folded to it."""
        if length not in self.tables:
            table = np.zeros((len(self.maps), length), np.uint8)
            for own in np.unique(self.lengths[self.lengths >= length]).tolist():
                rows = np.flatnonzero(self.lengths == own)
                table[rows] = _folded(np.frombuffer(b"".join(self.maps[r] for r in rows), np.uint8).reshape(-1, own), length)
            self.tables[length] = table.view(np.uint64)
        return self.tables[length]

    def least_difference(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``least_difference`` of the sets a and b, pair by pair."""
        shorter, out = np.minimum(self.lengths[a], self.lengths[b]), np.zeros(len(a), np.int64)
        for length in np.unique(shorter).tolist():
            at, table = np.flatnonzero(shorter == length), self._table(length)
            out[at] = np.bitwise_count(table[a[at]] ^ table[b[at]]).sum(axis=1, dtype=np.int64)
        return out


def _summarise(words: int):
    """Size, name and parity map of each text's set, and the shingles that several
    sets of one block of this task share, with their counts."""

    def repeats(block: list[np.ndarray]) -> pa.RecordBatch:
        values = np.sort(np.concatenate(block)) if block else np.zeros(0, np.uint64)
        at = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, int)
        counts = np.diff(np.append(at, len(values)))
        many = counts > 1
        return pa.RecordBatch.from_arrays(
            [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int32()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()),
             pa.array([values[at[many]].tobytes()], pa.binary()),
             pa.array([counts[many].astype(np.int64).tobytes()], pa.binary())],
            ["doc_id", "n_shingles", "set_id", "parity", "repeated", "counts"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: dict[int, np.ndarray] = {}
        held = 0
        for batch in small_batches(batches, 1):
            sets = shingle_sets(*text_buffer(batch.column(1)), words)
            names = [_set_id(s) if len(s) else None for s in sets]
            n = len(sets)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int32()), pa.array(names, pa.int64()),
                 pa.array([parity_map(s) if len(s) else None for s in sets], pa.binary()),
                 pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary())],
                ["doc_id", "n_shingles", "set_id", "parity", "repeated", "counts"],
            )
            for name, members in zip(names, sets):
                if name is not None and name not in block:
                    block[name] = members
                    held += len(members)
                    if held >= COUNT_BLOCK:
                        yield repeats(list(block.values()))
                        block, held = {}, 0
        yield repeats(list(block.values()))

    return run


def _unpack_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for keys, counts in zip(batch.column(0), batch.column(1)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(keys.as_py(), np.int64)), pa.array(np.frombuffer(counts.as_py(), np.int64))],
                ["key", "n"],
            )


def light_boundary(mean_list: float, percent: int) -> int:
    """The largest set size at which enumerating the pairs of the lead costs no
    more than scanning the inverted lists of single shingles."""
    size = 0
    for n in range(4, 10_000):
        lead = n - -(-n * percent // 100) + 1
        if (lead + 1) * lead / 2 > lead * (1 + SCAN_COST * mean_list):
            break
        size = n
    return size


class _Order:
    """The global order of shingles: rare ones by hash, then frequent ones by
    how many sets hold them."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        by_key = np.argsort(keys)
        self.keys = keys[by_key]
        self.rank = np.empty(len(keys), np.int64)
        self.rank[np.lexsort((self.keys, counts[by_key]))] = np.arange(len(keys))
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(self.keys >> np.uint64(44)).astype(np.int64)] = True

    def lead(self, members: np.ndarray, length: int) -> tuple[np.ndarray, int]:
        """The first ``length`` members in the order, and how many are rare."""
        maybe = np.flatnonzero(self.seen[(members >> np.uint64(44)).astype(np.int64)]) if len(self.keys) else ()
        if not len(maybe):
            return members[:length], min(length, len(members))
        at = np.minimum(np.searchsorted(self.keys, members[maybe]), len(self.keys) - 1)
        hit = self.keys[at] == members[maybe]
        rare = np.delete(members, maybe[hit])
        if len(rare) >= length:
            return rare[:length], length
        frequent = members[maybe[hit]][np.argsort(self.rank[at[hit]])]
        return np.concatenate([rare, frequent])[:length], len(rare)


def _signatures(words: int, percent: int, light: int, buckets: int, order):
    """Packed signatures by bucket; those made of frequent shingles alone go to
    bucket -1, as their lists may be long."""

    def pack(keys, sets, sizes, frequent) -> Iterator[pa.RecordBatch]:
        keys, frequent = np.concatenate(keys), np.concatenate(frequent)
        sets, sizes = np.concatenate(sets), np.concatenate(sizes)
        bucket = np.where(frequent, -1, (keys % np.uint64(buckets)).astype(np.int64))
        by = np.argsort(bucket, kind="stable")
        bucket, keys, sets, sizes = bucket[by], keys[by], sets[by], sizes[by]
        cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
        ends = np.append(cuts[1:], len(bucket))
        pieces = [(int(bucket[a]), keys[a:b].tobytes(), sets[a:b].tobytes(), sizes[a:b].tobytes()) for a, b in zip(cuts, ends)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*pieces), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
            ["bucket", "keys", "sets", "sizes"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = order.value
        done: set[int] = set()
        keys, sets, sizes, frequent, held = [], [], [], [], 0
        for batch in small_batches(batches, 0):
            for members in shingle_sets(*text_buffer(batch.column(0)), words):
                n = len(members)
                if n < 4 or (name := _set_id(members)) in done:
                    continue  # sets under four link only with equal ones
                done.add(name)
                length = n - -(-n * percent // 100) + 1
                made = []
                if n <= light:
                    lead, rare = rank.lead(members, length + 1)
                    i, j = np.triu_indices(len(lead), 1)
                    made.append((mix(lead[i] * np.uint64(3) + mix(lead[j])), i >= rare))
                if n * 100 >= (light + 1) * percent:
                    lead, rare = rank.lead(members, length)
                    made.append((lead, np.arange(len(lead)) >= rare))
                for k, f in made:
                    keys.append(k)
                    frequent.append(f)
                    sets.append(np.full(len(k), name, np.int64))
                    sizes.append(np.full(len(k), n, np.int32))
                    held += len(k)
            if held >= 500_000:
                yield from pack(keys, sets, sizes, frequent)
                keys, sets, sizes, frequent, held = [], [], [], [], 0
        if held:
            yield from pack(keys, sets, sizes, frequent)

    return run


def _postings(key: np.ndarray, name: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(key.view(np.int64)), pa.array(name), pa.array(size)], ["key", "set_id", "n"]
    )


def _shared_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The signatures of one bucket that at least two different sets have."""
    parts = [(b.column(1).to_pylist(), b.column(2).to_pylist(), b.column(3).to_pylist()) for b in batches]
    key = np.frombuffer(b"".join(x for p in parts for x in p[0]), np.uint64)
    name = np.frombuffer(b"".join(x for p in parts for x in p[1]), np.int64)
    size = np.frombuffer(b"".join(x for p in parts for x in p[2]), np.int32)
    if not len(key):
        return
    by = np.argsort(key)
    key = key[by]
    same = key[1:] == key[:-1]
    several = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    by, key = by[several], key[several]
    name, size = name[by], size[by]
    by = np.lexsort((name, key))
    key, name, size = key[by], name[by], size[by]
    if not len(key):
        return
    new = np.concatenate([[True], (key[1:] != key[:-1]) | (name[1:] != name[:-1])])
    key, name, size = key[new], name[new], size[new]
    same = key[1:] == key[:-1]
    several = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    yield _postings(key[several], name[several], size[several])


def _unpack_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k, s, n in zip(*(batch.column(c).to_pylist() for c in (1, 2, 3))):
            yield _postings(np.frombuffer(k, np.uint64), np.frombuffer(s, np.int64), np.frombuffer(n, np.int32))


def _full_sets(words: int):
    """The members of the wanted sets; an id's other texts have other sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            sets = shingle_sets(*text_buffer(batch.column(1)), words)
            found = [(name, s.tobytes()) for name, s in zip(batch.column(0).to_pylist(), sets) if len(s) and _set_id(s) == name]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.binary())], ["set_id", "members"]
            )

    return run


def _lead_maps(words: int, percent: int, order):
    """For each wanted set a bit map of its leading shingles, how many of them fell
    on a bit already taken (``spare``), and its folded parity map."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = order.value
        for batch in small_batches(batches, 1):
            names, maps, spare, parity = [], [], [], []
            for name, members in zip(batch.column(0).to_pylist(), shingle_sets(*text_buffer(batch.column(1)), words)):
                if not len(members) or _set_id(members) != name:
                    continue
                lead, _ = rank.lead(members, len(members) - -(-len(members) * percent // 100) + 1)
                taken = np.zeros(LEAD_BITS, bool)
                taken[(mix(lead) % np.uint64(LEAD_BITS)).astype(np.int64)] = True
                names.append(name)
                maps.append(np.packbits(taken).tobytes())
                spare.append(len(lead) - int(taken.sum()))
                parity.append(_folded(np.frombuffer(parity_map(members), np.uint8), LIST_PARITY_BYTES).tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.int64()), pa.array(maps, pa.binary()), pa.array(spare, pa.int32()), pa.array(parity, pa.binary())],
                ["set_id", "lead", "spare", "parity"],
            )

    return run


def least_shared_lead(n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    """How many leading shingles linked sets of sizes n and m share at least."""
    overlap = -(-(n + m) * percent // (100 + percent))
    return overlap + 1 + (-np.maximum(n, m) * percent // 100)


def _open_pairs(percent: int):
    """Pairs of sets in one list that are in different components, fit in size, may
    share enough leading shingles and may differ in few enough others. Bits set in
    both lead maps count one shared shingle, and no more than the smaller ``spare``
    can hide behind them; parity maps bound the difference."""

    def run(table: pa.Table) -> pa.Table:
        key, i, j, own, name, n, component, spare = (
            table.column(c).to_numpy().astype(np.int64) for c in ("key", "i", "j", "own", "set_id", "n", "component", "spare")
        )
        maps = np.frombuffer(b"".join(table.column("lead").to_pylist()), np.uint64).reshape(len(key), -1)
        _, first, number = np.unique(name, return_index=True, return_inverse=True)
        parity = _ParityMaps(table.column("parity").take(pa.array(first)).to_pylist())
        by = np.lexsort((own, j, i, key))
        group = np.stack([key[by], i[by], j[by]])
        starts = np.flatnonzero(np.concatenate([[True], (group[:, 1:] != group[:, :-1]).any(axis=0)]))
        a, b = [], []
        for start, end in zip(starts, np.append(starts[1:], len(by))):
            rows = by[start:end]
            same_block = i[rows[0]] == j[rows[0]]
            left = rows if same_block else rows[own[rows] == i[rows]]
            right = rows if same_block else rows[own[rows] == j[rows]]
            for at in range(0, len(left), 64):
                x, y = left[at : at + 64, None], right[None, :]
                low, high = np.minimum(n[x], n[y]), np.maximum(n[x], n[y])
                may = (component[x] != component[y]) & (low * 100 >= high * percent)
                if same_block:
                    may &= name[x] < name[y]
                p, q = np.nonzero(may)
                p, q = left[at + p], right[q]
                shared = np.bitwise_count(maps[p] & maps[q]).sum(axis=1, dtype=np.int64) + np.minimum(spare[p], spare[q])
                enough = shared >= least_shared_lead(n[p], n[q], percent)
                p, q = p[enough], q[enough]
                near = parity.least_difference(number[p], number[q]) <= most_difference(n[p] + n[q], percent)
                a.append(name[p[near]])
                b.append(name[q[near]])
        a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (a, b))
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return run


def _may_link(percent: int):
    """Pairs whose parity maps leave room for a link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).to_numpy().astype(np.int64) + batch.column(3).to_numpy()
            most = most_difference(sizes, percent)
            keep = [
                least_difference(np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8)) <= d
                for x, y, d in zip(batch.column(4), batch.column(5), most.tolist())
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _linked(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def similar_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = SHINGLE_WORDS,
    percent: int = MIN_PERCENT,
) -> DataFrame:
    """Groups of texts joined by links of at least ``percent`` Jaccard similarity.

    Returns one row per input row: the id, ``n_shingles`` (size of the text's
    set) and ``component_id``, the smallest id that links reach, its own
    included. Null texts and texts without words have no shingles and stand
    alone. Ids are integers; rows that repeat an id stay separate rows. Other
    columns are ignored. An empty table gives an empty result. Sets are compared
    through 64-bit hashes.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "similar-groups")
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    summary = scratch.save(texts.mapInArrow(_summarise(words), _SUMMARY), "summary")
    documents_sets = summary.where("n_shingles is not null").select("doc_id", "n_shingles", "set_id")
    sets = summary.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n"), F.first("parity").alias("parity")
    )
    sets = scratch.save(sets, "sets")
    total = sets.agg(F.sum("n")).first()[0] or 0

    counts = summary.where("repeated is not null").select("repeated", "counts").mapInArrow(_unpack_counts, "key long, n long")
    counts = scratch.save(counts.groupBy("key").agg(F.sum("n").alias("n")), "counts")
    # Few different counts exist; their histogram gives the lowest count for
    # which the frequent shingles stay within the limit.
    by_count = Window.orderBy(F.desc("n"))
    levels = counts.groupBy("n").agg(F.count("*").alias("keys")).withColumn("running", F.sum("keys").over(by_count))
    least = levels.where(F.col("running") <= MAX_FREQUENT).agg(F.min("n")).first()[0]
    frequent = counts.where(F.col("n") >= F.lit(least)).toArrow()
    # Leads hold the other shingles: their mean list is what a heavy set scans.
    rest = counts.where((F.col("n") < F.lit(least)) | F.lit(least).isNull())
    seen = rest.agg(F.sum("n"), F.sum(F.col("n").cast("double") * F.col("n"))).first()
    mean_list = ((seen[1] or 0) + total - (seen[0] or 0)) / max(total, 1)
    light = light_boundary(mean_list, percent)
    order = spark.sparkContext.broadcast(
        _Order(frequent["key"].to_numpy().view(np.uint64).copy(), frequent["n"].to_numpy().copy())
    )

    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // (5 * BUCKET_ROWS))
    packed = texts.select("text").mapInArrow(
        _signatures(words, percent, light, buckets, order), "bucket int, keys binary, sets binary, sizes binary"
    )
    packed = scratch.save(packed.withColumn("part", F.expr("if(bucket < 0, 'frequent', 'rare')")), "signatures", "part")
    schema = "key long, set_id long, n int"
    columns = ("bucket", "keys", "sets", "sizes")
    rare = packed.where("part = 'rare'").select(*columns).groupBy("bucket").applyInArrow(_by_bucket, schema)
    long_lists = packed.where("part = 'frequent'").select(*columns).mapInArrow(_unpack_postings, schema)
    lists = scratch.save(rare.union(long_lists.distinct()), "lists")
    scratch.discard("signatures", "counts")

    # Lists with the same members lead to the same pairs: one stands for all.
    by_key = lists.groupBy("key").agg(
        F.count("*").alias("members"), F.sum(F.xxhash64("set_id").cast("decimal(20,0)")).alias("content")
    )
    kept = by_key.where("members > 1").groupBy("members", "content").agg(F.min("key").alias("key"), F.count("*").alias("keys"))
    lists = scratch.save(lists.join(kept.select("key", "keys"), "key"), "distinct-lists")
    scratch.discard("lists")

    def read_sets(names: DataFrame, read, schema: str, name: str) -> DataFrame:
        """What ``read`` makes of the texts of the named sets, once per set."""
        wanted = names.distinct().join(sets, "set_id")
        wanted = scratch.save(wanted.select("set_id", F.col("first_id").alias("doc_id")), f"{name}-wanted")
        if wanted.count() <= MAX_BROADCAST_IDS:
            wanted = F.broadcast(wanted)
        found = texts.join(wanted, "doc_id").select("set_id", "text").mapInArrow(read, schema)
        members = scratch.save(found.dropDuplicates(["set_id"]), f"{name}-members")
        scratch.discard(f"{name}-wanted")
        return members

    def check(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs (a, b) that link: those that may by their parity maps, judged
        on their full sets."""
        left = sets.select(F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("parity").alias("x"))
        right = sets.select(F.col("set_id").alias("b"), F.col("n").alias("n_b"), F.col("parity").alias("y"))
        mapped = pairs.join(left, "a").join(right, "b").select("a", "b", "n_a", "n_b", "x", "y")
        pairs = scratch.save(mapped.mapInArrow(_may_link(percent), "a long, b long"), f"{name}-pairs")
        names = pairs.select(F.explode(F.array("a", "b")).alias("set_id"))
        members = read_sets(names, _full_sets(words), "set_id long, members binary", name)
        left = members.select(F.col("set_id").alias("a"), F.col("members").alias("x"))
        right = members.select(F.col("set_id").alias("b"), F.col("members").alias("y"))
        joined = pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y")
        links = scratch.save(joined.mapInArrow(_linked(percent), "a long, b long"), name)
        scratch.discard(f"{name}-pairs", f"{name}-members")
        return links

    # Linked sets of sizes m and n share this many leading shingles at least.
    low, high = F.least("n", "other_n"), F.greatest("n", "other_n")
    overlap = F.ceil((low + high) * percent / F.lit(100 + percent) - 1e-9)
    least_shared = overlap + 1 - F.ceil(high * percent / F.lit(100) - 1e-9)
    least_shared = F.when(high <= light, least_shared * (least_shared + 1) / 2).otherwise(least_shared)
    fits = low * 100 >= high * percent
    # First one representative for each set: large groups of alike texts join.
    # The least changed text of a group is in the most lists.
    weights = lists.groupBy("set_id").agg(F.sum("keys").alias("weight"))
    head = lists.join(weights, "set_id").groupBy("key").agg(F.max(F.struct("weight", "set_id", "n")).alias("head"))
    stars = lists.join(head, "key").select(F.col("set_id").alias("a"), "n", "keys", F.col("head.set_id").alias("b"), F.col("head.n").alias("other_n"))
    stars = stars.where(fits & F.expr("a <> b")).groupBy("a", "b", "n", "other_n").agg(F.sum("keys").alias("shared"))
    stars = stars.where(F.col("shared") * 2 >= least_shared).groupBy("a").agg(F.max_by("b", F.struct("shared", "b")).alias("b"))
    links = check(stars, "star-links")
    joined = connected_components(links, scratch, "stars")

    # Then the sets of a list that are not in one component yet.
    known = lists.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left")
    known = known.select("key", "set_id", "n", F.coalesce("component", "set_id").alias("component"))
    open_keys = known.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"))
    known = scratch.save(known.join(open_keys.where("low <> high").select("key", "members"), "key"), "open-lists")
    leads = read_sets(known.select("set_id"), _lead_maps(words, percent, order), "set_id long, lead binary, spare int, parity binary", "leads")
    # Every two blocks of a list meet in one task; most lists are one block.
    blocks = F.ceil(F.col("members") / BLOCK_SETS).cast("int")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), known.count() // TASK_ENTRIES)
    own = F.pmod(F.hash("set_id"), blocks).alias("own")
    # Entries are narrow until they meet the other block.
    dealt = known.select("key", "set_id", "n", "component", own, blocks.alias("blocks")).join(leads, "set_id")
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select(
        "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "set_id", "n", "component", "lead", "spare", "parity"
    ).withColumn("task", F.pmod(F.hash("key", "i", "j"), F.lit(tasks)))
    pairs = dealt.groupBy("task").applyInArrow(_open_pairs(percent), "a long, b long").distinct()
    more = check(pairs, "other-links")
    components = connected_components(links.union(more), scratch, "all")

    named = sets.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
    named = named.select("set_id", "first_id", F.coalesce("component", "set_id").alias("component"))
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(lowest, "component").select("set_id", "component_id")
    result = documents_sets.join(named, "set_id", "left").select(
        F.col("doc_id").alias(id_column), F.col("n_shingles").cast("long").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )
    return result


def _by_bucket(table: pa.Table) -> pa.Table:
    out = list(_shared_lists(iter(table.to_batches())))
    return pa.Table.from_batches(out) if out else pa.table(
        {"key": pa.array([], pa.int64()), "set_id": pa.array([], pa.int64()), "n": pa.array([], pa.int32())}
    )
