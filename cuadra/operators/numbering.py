"""Gap-free numbering of rows in a stated total order, at scale.

``row_number()`` over an un-partitioned window moves every row into one
task. Instead the rows are range-partitioned on the full sort key (Spark
samples the key to pick the bounds, so even a key value that holds a third
of the rows is split by the trailing sort columns), sorted within each
partition, and tagged with their position inside the partition. A second
pass over those tagged rows counts rows per partition; the running sum of
those counts (one row per partition, so its size is bounded by the
partition count) is broadcast back as each partition's offset.

The tagged rows are checkpointed (reliably, to the session's checkpoint
folder) before they are used twice. Both uses then read the same
partitions: recomputing the range partitioning could sample different
bounds (shuffle fetch order is not fixed) and shift rows between
partitions, which would misalign positions and offsets.

Callers must supply a total order: ties would be numbered arbitrarily.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadra.sources.warehouse import checkpoint_root

_ROW_ID = "_row_id"
_PART = "_part"
_POS = "_pos"
_OFFSET = "_offset"
_LOW_BITS = (1 << 33) - 1


def ascending_nulls_first(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in columns]


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "num",
    start: int = 1,
    step: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = start, start + step, ... following ``order``.

    ``order`` is a list of sort expressions (e.g. ``F.col('a').desc()``).
    The numbering depends only on the rows and the order, not on how the
    input was split or partitioned.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_ROW_ID, F.monotonically_increasing_id())
        .withColumn(_PART, F.shiftright(F.col(_ROW_ID), 33))
        .withColumn(_POS, F.col(_ROW_ID).bitwiseAND(F.lit(_LOW_BITS)))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _PART,
        F.coalesce(
            F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_OFFSET),
    )
    numbered = tagged.join(F.broadcast(offsets), _PART)
    position = F.col(_OFFSET) + F.col(_POS)
    return numbered.withColumn(name, (F.lit(start) + F.lit(step) * position).cast("bigint")).drop(
        _ROW_ID, _PART, _POS, _OFFSET
    )


def identity_keys(df: DataFrame, order: Sequence[Column], name: str, start: int, step: int) -> DataFrame:
    """Identity column ``START WITH start INCREMENT BY step`` over ``order``."""
    return number_rows(df, order, name=name, start=start, step=step)


def continue_numbering(
    df: DataFrame, order: Sequence[Column], name: str, current_max: int | None, step: int = 1
) -> DataFrame:
    """Number a new batch after the target's current maximum (0 if empty)."""
    base = current_max or 0
    return number_rows(df, order, name=name, start=base + step, step=step)
