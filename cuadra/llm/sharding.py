"""Sharding through fixed virtual slots.

Rows hash into a few thousand virtual slots that never change. A small,
versioned map says which shard owns each slot; the map is edited, slot by slot,
until the shards hold near-equal bytes. Moving data later means editing the map
again, not hashing again. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadra.llm.storage import Scratch
from cuadra.sources.warehouse import Warehouse

VIRTUAL_SLOTS = 4096
#: Each virtual slot is numbered in so many parts, so that a slot that holds a
#: very common text is not numbered by one task.
NUMBERING_PARTS = 16


def balanced_owners(sizes: list[int], owners: list[int], shards: int, tolerance: float = 1e-4) -> list[int]:
    """Edit the slot owners until shard sizes are near equal.

    Each edit moves a slot from the largest shard to the smallest one, or swaps
    two of their slots, whichever halves the gap best; it stops when the gap is
    below ``tolerance`` of a shard or no edit narrows it.
    """
    size, owner = np.asarray(sizes, np.int64), np.asarray(owners, np.int64).copy()
    load = np.bincount(owner, weights=size, minlength=shards).astype(np.int64)
    while True:
        high, low = int(load.argmax()), int(load.argmin())
        gap = load[high] - load[low]
        if gap <= max(1, tolerance * load.mean()):
            break
        give = np.flatnonzero((owner == high) & (size > 0))
        take = np.append(np.flatnonzero((owner == low) & (size > 0)), -1)
        moved = size[give][:, None] - np.where(take < 0, 0, size[take])[None, :]
        off = np.where((moved > 0) & (moved < gap), np.abs(2 * moved - gap), np.iinfo(np.int64).max)
        i, j = np.unravel_index(int(off.argmin()), off.shape)
        if off[i, j] == np.iinfo(np.int64).max:
            break
        owner[give[i]] = low
        if take[j] >= 0:
            owner[take[j]] = high
        load[high] -= moved[i, j]
        load[low] += moved[i, j]
    return owner.tolist()


def slot_map(spark: SparkSession, versions: list[list[int]], sizes: list[int], first: int = 0) -> DataFrame:
    """``version, virtual_slot, bytes, shard`` of every version of the map, the
    versions numbered from ``first``."""

    def numbers(values: list[int]) -> F.Column:
        return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")

    rows = spark.range(len(versions)).select(
        (F.col("id") + first).cast("int").alias("version"),
        F.element_at(F.array(*map(numbers, versions)), F.col("id").cast("int") + 1).alias("owners"),
        numbers(sizes).alias("sizes"),
    )
    pairs = rows.select("version", F.posexplode(F.arrays_zip("owners", "sizes")).alias("virtual_slot", "x"))
    return pairs.select("version", "virtual_slot", F.col("x.sizes").alias("bytes"), F.col("x.owners").cast("int").alias("shard"))


def latest_owners(stored: DataFrame | None, virtual_slots: int) -> tuple[int, list[int]]:
    """The number of the latest version of a stored slot map and its slots' shards;
    -1 and no shards if there is none."""
    newest = stored.agg(F.max("version")).first()[0] if stored is not None else None
    if newest is None:
        return -1, []
    rows = stored.where(F.col("version") == newest).orderBy("virtual_slot").collect()
    if [r.virtual_slot for r in rows] != list(range(virtual_slots)):
        raise ValueError(f"the stored map does not have {virtual_slots} virtual slots")
    return newest, [r.shard for r in rows]


def shard_by_slots(
    documents: DataFrame,
    shards: int = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
    virtual_slots: int = VIRTUAL_SLOTS,
    maps: Warehouse | None = None,
    map_name: str = "slot_map",
) -> tuple[DataFrame, DataFrame]:
    """Assign every row to a shard; returns the assignment and the slot map.

    The assignment has the id, ``size`` (UTF-8 bytes of the text plus one; a
    null text has none), ``text_crc32``, ``virtual_slot``, ``shard`` and
    ``position``, the row's number in its shard, from 0 without gaps. Equal texts
    share a slot, and so a shard, unless together they exceed a shard's fair
    share; then they are spread by id. Other columns are ignored. An empty table
    gives an empty assignment. Version 0 of the map deals slots out in turn,
    version 1 is balanced.

    With ``maps`` the slot map is kept there under ``map_name``. A later call, with
    other rows or another number of shards, edits the latest version and adds the
    result as the next one, so only rows of the slots that it moves change shards.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "shards")
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = scratch.save(
        documents.select(
            F.col(id_column).alias("id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("content"),
        ),
        "sizes",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    # Fewer texts than shards can each exceed a shard's share.
    large = rows.groupBy("content").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > total // shards).collect()
    spread = F.col("content").isin([r.content for r in large]) if large else F.lit(False)
    rows = rows.select(
        "id", "size", "text_crc32", F.pmod(F.xxhash64("id"), F.lit(NUMBERING_PARTS)).alias("part"),
        F.pmod(F.xxhash64("content", F.when(spread, F.col("id"))), F.lit(virtual_slots)).cast("int").alias("virtual_slot"),
    )
    parts = scratch.save(rows.groupBy("virtual_slot", "part").agg(F.count("*").alias("n"), F.sum("size").alias("bytes")), "slots")
    sizes = [0] * virtual_slots
    for r in parts.groupBy("virtual_slot").agg(F.sum("bytes").alias("bytes")).collect():
        sizes[r.virtual_slot] = r.bytes
    dealt = [slot % shards for slot in range(virtual_slots)]
    stored = maps.read_snapshot(map_name) if maps else None
    newest, owners = latest_owners(stored, virtual_slots)
    if owners:  # slots of shards that no longer exist are dealt out again
        owners = [owner if owner < shards else new for owner, new in zip(owners, dealt)]
        edited = slot_map(spark, [balanced_owners(sizes, owners, shards)], sizes, newest + 1)
        versions = stored.unionByName(edited)
    else:
        versions = slot_map(spark, [dealt, balanced_owners(sizes, dealt, shards)], sizes)
        newest = 0
    versions = maps.write_snapshot(versions, map_name) if maps else scratch.save(versions, "slot-map")

    current = versions.where(F.col("version") == newest + 1).select("virtual_slot", "shard")
    before = Window.partitionBy("shard").orderBy("virtual_slot", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.join(F.broadcast(current), "virtual_slot").select(
        "virtual_slot", "part", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")
    )
    number = F.row_number().over(Window.partitionBy("virtual_slot", "part").orderBy("id", "size", "text_crc32"))
    # At most virtual_slots * NUMBERING_PARTS rows of starts.
    placed = rows.withColumn("number", number).join(F.broadcast(starts), ["virtual_slot", "part"])
    assigned = placed.select(
        F.col("id").alias(id_column), "size", "text_crc32", "virtual_slot", "shard",
        (F.col("start") + F.col("number") - 1).alias("position"),
    )
    return assigned, versions
