"""Clustering of vectors around centroids by scalar lookup tables.

Components are integers, so a dimension holds few different values. In each round
every batch of vectors tabulates the squared difference of each value that occurs
in a dimension to that dimension of every centroid. A vector's distances are then
sums of table rows: nothing is multiplied per vector. Tasks add up their vectors
by cluster, and only these sums, one row per task and cluster, leave them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.llm.storage import Scratch

#: Vectors whose distances are summed at a time.
BATCH_VECTORS = 1_024
#: Components below this keep squared distances within 64 bits; beyond it, Python's integers are used.
_SMALL = 2.0**24
_LARGEST = 2**63 - 1


def whole_numbers(values: np.ndarray) -> np.ndarray:
    """Doubles without fractions as integers, exact at any size."""
    if np.abs(values).max(initial=0) < _SMALL:
        return values.astype(np.int64)
    return np.array([int(v) for v in values.ravel()], object).reshape(values.shape)


def distances(vectors: np.ndarray, centroids: list[list[int]]) -> np.ndarray:
    """Squared distances of integer vectors (rows) to centroids (columns)."""
    small = vectors.dtype != object and all(abs(x) < _SMALL for c in centroids for x in c)
    numbers = np.int64 if small else object
    centres, vectors = np.array(centroids, numbers), vectors.astype(numbers)
    total = np.zeros((len(vectors), len(centres)), numbers)
    for dimension in range(vectors.shape[1]):
        values, places = np.unique(vectors[:, dimension], return_inverse=True)
        table = (values[:, None] - centres[None, :, dimension]) ** 2
        total += table[places]
    return total


def _batches(batch: pa.RecordBatch, size: int, scale: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and integer vectors, a bounded number at a time."""
    for at in range(0, batch.num_rows, BATCH_VECTORS):
        part = batch.slice(at, BATCH_VECTORS)
        values = part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        yield part.column(0), whole_numbers(np.floor(values * scale)).reshape(-1, size)


def _cluster_sums(centroids: list[list[int]], scale: int):
    """Number and sum of the vectors nearest to each centroid, once per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for _, vectors in _batches(batch, len(centroids[0]), scale):
                nearest = distances(vectors, centroids).argmin(axis=1)
                for c in np.unique(nearest).tolist():
                    own = vectors[nearest == c]
                    n, total = sums.get(c, (0, [0] * len(centroids[0])))
                    sums[c] = n + len(own), [a + int(b) for a, b in zip(total, own.sum(axis=0))]
        yield _sum_rows(sums)

    return run


def _sum_rows(sums: dict[int, tuple[int, list[int]]]) -> pa.RecordBatch:
    rows = [{"cluster": c, "n": n, "total": [str(x) for x in total]} for c, (n, total) in sums.items()]
    return pa.RecordBatch.from_pylist(rows, pa.schema([("cluster", pa.int32()), ("n", pa.int64()), ("total", pa.list_(pa.string()))]))


def _added(table: pa.Table) -> pa.Table:
    """One cluster's sums over all tasks."""
    totals = [sum(map(int, column)) for column in zip(*table.column("total").to_pylist())]
    return pa.Table.from_batches([_sum_rows({table.column("cluster")[0].as_py(): (sum(table.column("n").to_pylist()), totals)})])


def _assignments(centroids: list[list[int]], scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, vectors in _batches(batch, len(centroids[0]), scale):
                found = distances(vectors, centroids)
                nearest = found.argmin(axis=1)
                least = np.minimum(found[np.arange(len(found)), nearest], _LARGEST).astype(np.int64)
                yield pa.RecordBatch.from_arrays([ids, pa.array(nearest, pa.int32()), pa.array(least)], ["vec_id", "cluster", "distance"])

    return run


def cluster_vectors(
    embeddings: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1
) -> tuple[DataFrame, list[list[int]]]:
    """Every vector's cluster and squared distance, and the centroids.

    Vectors of ``embeddings(vec_id, embedding)`` with exactly ``size`` components,
    none null or non-finite, take part; others are left out. Components become
    ``floor(scale * x)``. The first centroids are the vectors whose ``seed:vec_id``
    has the smallest SHA-256 digests (of rows with one id, the smallest vectors).
    Each round assigns all vectors to the nearest centroid, the first of equally
    near ones, and moves each centroid to the floor of its vectors' mean; one
    without vectors stays. Repeated rows count each time. With fewer vectors than
    ``clusters`` there are as many clusters as vectors, and none for an empty table.
    Distances beyond 64 bits are given as the largest 64-bit integer.

    Returns ``vec_id, cluster, distance`` and the final centroids.
    """
    spark = embeddings.sparkSession
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    kept = embeddings.select("vec_id", "embedding").where((F.size("embedding") == size) & finite)
    first = kept.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "embedding").limit(clusters)
    centroids = [whole_numbers(np.floor(np.array(row.embedding, np.float64) * scale)).tolist() for row in first.collect()]
    if not centroids:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), []
    sums = "cluster int, n long, total array<string>"
    for _ in range(rounds):
        added = kept.mapInArrow(_cluster_sums(centroids, scale), sums).groupBy("cluster").applyInArrow(_added, sums)
        for row in added.collect():  # one row per cluster
            centroids[row.cluster] = [int(total) // row.n for total in row.total]
    return kept.mapInArrow(_assignments(centroids, scale), "vec_id long, cluster int, distance long"), centroids


def with_inertia(embeddings: DataFrame, **options: int) -> DataFrame:
    """The clusters of :func:`cluster_vectors` with, for every vector,
    ``cluster_inertia`` and ``inertia`` (distances summed over its cluster and over
    all, at most the largest 64-bit integer) and ``centroid_sha256`` (of the final
    centroid's components, joined by commas)."""
    assigned, centroids = cluster_vectors(embeddings, **options)
    assigned = Scratch(embeddings.sparkSession, "centroids").save(assigned, "assigned")

    def total(distances):
        return F.least(F.sum(distances), F.lit(_LARGEST).cast("decimal(38,0)"))

    by_cluster = assigned.groupBy("cluster").agg(total(F.col("distance").cast("decimal(20,0)")).alias("of_cluster"))
    overall = by_cluster.agg(total(F.col("of_cluster").cast("decimal(28,0)"))).first()[0]
    digests = [(c, hashlib.sha256(",".join(map(str, x)).encode()).hexdigest()) for c, x in enumerate(centroids)]
    digests = embeddings.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string")
    per_cluster = by_cluster.join(F.broadcast(digests), "cluster")  # one row per cluster
    return assigned.join(F.broadcast(per_cluster), "cluster").select(
        "vec_id", "cluster", "distance", F.col("of_cluster").cast("long").alias("cluster_inertia"),
        F.lit(overall).cast("long").alias("inertia"), "centroid_sha256",
    )
