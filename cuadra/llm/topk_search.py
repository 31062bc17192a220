"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are quantised to integers and stored in blocks of consecutive ids. A
block keeps a forward index (its vectors) and the largest and smallest value of
each component. For a query, the summed component maxima bound every score in a
block. Blocks are scored from the highest bound down, until the next bound falls
below the query's k-th score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadra.llm.storage import Scratch

BLOCK_VECTORS = 512
#: Vectors that one search task holds, and queries it answers together.
GROUP_VECTORS = 16_384
CHUNK_QUERIES = 2_048
_NONE = np.iinfo(np.int64).min


def quantised(lists: pa.Array, scale: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that take part and their components as ``floor(scale * x)``.

    Null vectors and those with null or non-finite components take no part;
    shorter ones count as padded with zeros."""
    rows, keep = [], []
    for i, values in enumerate(lists):
        if values.is_valid:
            x = values.values.to_numpy(zero_copy_only=False).astype(np.float64)
            if np.isfinite(x).all():
                keep.append(i)
                rows.append(np.pad(np.floor(x * scale), (0, size - len(x))))
    return np.array(keep, int), np.array(rows).reshape(-1, size).astype(np.int64)


def _chunks(scale: int, size: int, rows: int):
    """Blocks of up to ``rows`` vectors in the order they come, with their ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = np.zeros(0, np.int64), np.zeros((0, size), np.int64)
        for batch in batches:
            keep, found = quantised(batch.column(1), scale, size)
            ids = np.concatenate([ids, batch.column(0).to_numpy(zero_copy_only=False)[keep].astype(np.int64)])
            vectors = np.concatenate([vectors, found])
            while len(ids) >= rows:
                yield _packed(ids[:rows], vectors[:rows])
                ids, vectors = ids[rows:], vectors[rows:]
        if len(ids):
            yield _packed(ids, vectors)

    return run


def _packed(ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([ids.tobytes()], pa.binary()), pa.array([np.ascontiguousarray(vectors).tobytes()], pa.binary())], ["ids", "vectors"]
    )


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products, through floating point where that is exact."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(queries.shape[1], 1)
    if largest < 2**53:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    return queries @ vectors.T


def search_blocks(
    query_ids: np.ndarray, queries: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The k best ids and scores of each query over the blocks, best first; ties
    go to the smaller id. Unused places hold the smallest integer."""
    n = len(query_ids)
    high = np.stack([v.max(0) for _, v in blocks])
    low = np.stack([v.min(0) for _, v in blocks])
    bounds = _scores(np.maximum(queries, 0), high) + _scores(np.minimum(queries, 0), low)
    order = np.argsort(-bounds, axis=1, kind="stable")
    best_ids, best = np.full((n, k), _NONE), np.full((n, k), _NONE)
    active = np.arange(n)
    for turn in range(len(blocks)):
        active = active[bounds[active, order[active, turn]] >= best[active, -1]]
        for b in np.unique(order[active, turn]):
            rows = active[order[active, turn] == b]
            ids, vectors = blocks[b]
            scores = _scores(queries[rows], vectors)
            own = ids[None, :] == query_ids[rows, None]
            # Only scores that reach the k-th so far can enter.
            for row, line, same in zip(rows, scores, own):
                enter = np.flatnonzero((line >= best[row, -1]) & ~same)
                if len(enter) > 8 * k:
                    least = np.partition(line[enter], len(enter) - k)[len(enter) - k]
                    enter = enter[line[enter] >= least]
                if len(enter):
                    all_ids = np.concatenate([best_ids[row], ids[enter]])
                    all_scores = np.concatenate([best[row], line[enter]])
                    top = _top(all_ids, all_scores, k)
                    best_ids[row], best[row] = all_ids[top], all_scores[top]
    return best_ids, best


def _top(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    by_id = np.argsort(ids, kind="stable")
    return by_id[np.argsort(-1 - scores[by_id], kind="stable")][:k]  # -1 - x never overflows


def _search(size: int, k: int):
    def run(key, queries: pa.Table, blocks: pa.Table) -> pa.Table:
        def unpack(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
            pairs = zip(table.column("ids").to_pylist(), table.column("vectors").to_pylist())
            return [(np.frombuffer(a, np.int64), np.frombuffer(b, np.int64).reshape(-1, size)) for a, b in pairs]

        asked, indexed = unpack(queries), unpack(blocks)
        if not asked or not indexed:
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        query_ids = np.concatenate([q[0] for q in asked])
        ids, scores = search_blocks(query_ids, np.concatenate([q[1] for q in asked]), indexed, k)
        found = scores.ravel() != _NONE
        return pa.table({"query_id": np.repeat(query_ids, k)[found], "vec_id": ids.ravel()[found], "score": scores.ravel()[found]})

    return run


def top_neighbours(embeddings: DataFrame, k: int = 5, scale: int = 256, query_every: int = 50) -> DataFrame:
    """The ``k`` other vectors of highest inner product for every query vector.

    Queries are the rows of ``embeddings(vec_id, embedding)`` whose id is divisible
    by ``query_every``; candidates are all rows with another id. Components become
    ``floor(scale * x)``. Returns ``query_id, rank`` (from 1), ``vec_id, score``;
    fewer than ``k`` rows if there are fewer candidates. Null vectors and vectors
    with null or non-finite components take no part, other columns are ignored,
    and an empty table gives an empty result. Scores are 64-bit.
    """
    shape = embeddings.agg(F.max(F.size("embedding")), F.count("*")).first()
    size, rows = max(shape[0] or 0, 1), shape[1]
    groups, chunks = -(-rows // GROUP_VECTORS) or 1, -(-rows // (query_every * CHUNK_QUERIES)) or 1
    vectors = embeddings.select("vec_id", "embedding")
    packed = "ids binary, vectors binary"
    ordered = vectors.repartitionByRange(groups, "vec_id").sortWithinPartitions("vec_id")
    blocks = ordered.mapInArrow(_chunks(scale, size, BLOCK_VECTORS), packed)
    # A group is one range of ids, so it holds about GROUP_VECTORS vectors at any size.
    blocks = blocks.withColumn("part", F.spark_partition_id().cast("long") % groups)
    asked = vectors.where(F.col("vec_id") % query_every == 0).repartition(chunks)
    asked = asked.mapInArrow(_chunks(scale, size, CHUNK_QUERIES), packed).withColumn("chunk", F.monotonically_increasing_id())
    asked = Scratch(embeddings.sparkSession, "top-neighbours").save(asked, "queries")
    # Each block meets each chunk of queries once; both are of bounded size.
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    blocks = blocks.join(asked.select(F.col("chunk").alias("chunk"), F.col("part").alias("part")), "part")
    found = asked.groupBy("chunk", "part").cogroup(blocks.groupBy("chunk", "part"))
    return _ranked(found.applyInArrow(_search(size, k), "query_id long, vec_id long, score long"), k)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
