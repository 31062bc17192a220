"""Every recorded version of the vouchers, with the time it was valid.

The current-voucher table answers what is known now. The history also answers what
was known at any earlier time: :func:`vouchers_at` gives the current vouchers of
that time, and the clinic reports take them as their ``vouchers``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadra.functions import ts_lit
from cuadra.sources.schemas import SCHEMAS
from cuadra.sources.tables import Tables, table_path
from cuadra.sources.warehouse import Warehouse

HISTORY_TABLE = "bono_historia"
_COLUMNS = SCHEMAS["bono_consulta"].names


def voucher_history(bono_consulta: DataFrame) -> DataFrame:
    """One version per voucher and registration time; of different rows registered at
    once, the greatest by ``costo``, then by the other columns in table order.

    Picking the greatest row is independent of order and repetition, so the history
    of old versions and a new batch together equals that of all rows at once; a late
    row ends the version before it and starts one of its own."""
    rest = [c for c in _COLUMNS if c not in ("id_bono", "fecha_registro", "costo")]
    greatest = F.max(F.struct("costo", *rest)).alias("version")
    versions = bono_consulta.groupBy("id_bono", "fecha_registro").agg(greatest)
    by_time = Window.partitionBy("id_bono").orderBy("fecha_registro")
    return versions.select(
        *(F.col(c) if c in ("id_bono", "fecha_registro") else F.col(f"version.{c}").alias(c) for c in _COLUMNS),
        F.row_number().over(by_time).cast("bigint").alias("version"),
        F.lead("fecha_registro").over(by_time).alias("vigente_hasta"),
    )


def vouchers_at(history: DataFrame, at: datetime) -> DataFrame:
    """The current vouchers as they were known at a time."""
    known = (F.col("fecha_registro") <= ts_lit(at)) & (F.col("vigente_hasta").isNull() | (F.col("vigente_hasta") > ts_lit(at)))
    return history.where(known).select(*_COLUMNS)


def voucher_history_job(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None, batch: DataFrame | None = None
) -> DataFrame:
    """Add ``batch`` (by default the delivered ``bono_consulta``) to the history table
    and return the table. A delivery that is already part of it is not added again."""
    wh = warehouse or Warehouse.for_source(spark, source_dir)
    history, delivery = wh.read_snapshot(HISTORY_TABLE), None
    if batch is None:
        delivery = wh.fingerprint(table_path(source_dir, "bono_consulta"))
        if history is not None and wh.step_result(HISTORY_TABLE, delivery) is not None:
            return history
        batch = Tables(spark, source_dir).bono_consulta
    rows = batch.select(*_COLUMNS)
    if history is not None:
        rows = history.select(*_COLUMNS).unionByName(rows)
    written = wh.write_snapshot(voucher_history(rows), HISTORY_TABLE)
    if delivery is not None:
        wh.mark_step(HISTORY_TABLE, delivery, {"snapshot": wh.snapshot_path(HISTORY_TABLE)})
    return written
