"""Streaming ingest into current-state and append-only tables.

- vouchers: each micro-batch is reduced to its latest version per voucher
  and appended to a version log; compaction folds the log into the
  current-voucher snapshot. The merge rule is a maximum, so replays,
  batch sizes and restarts cannot change the result, and a micro-batch
  costs O(batch), not O(table).
- card transactions and payments: append-only sinks that drop re-sent
  copies. A transaction is looked up among all earlier keys; exact payment
  copies share their payment time, so that lookup stays bounded.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators.dedup import current_vouchers, first_arrival_transactions
from cuadra.sources.warehouse import LOAD_COLUMN, Warehouse
from cuadra.streaming.common import default_checkpoint, epoch_load, held_back, read_stream, release, run_available, stream_path

VOUCHER_LOG = "bono_actual_log"
VOUCHER_CURRENT = "bono_actual_stream"
TRANSACTION_SINK = "transacciones_stream"
PAYMENT_SINK = "pagos_stream"


# -- vouchers -------------------------------------------------------------------

def current_voucher_table(wh: Warehouse) -> DataFrame | None:
    """Snapshot plus the log written since it, merged."""
    snapshot = wh.read_snapshot(VOUCHER_CURRENT)
    compacted = (wh.step_result("stream", VOUCHER_CURRENT) or {}).get("epoch")
    parts = []
    if snapshot is not None:
        parts.append(snapshot)
    if wh.load_ids(VOUCHER_LOG):
        log = wh.read_loads(VOUCHER_LOG)
        if compacted is not None:
            log = log.where(F.col(LOAD_COLUMN) > compacted)
        parts.append(log.drop(LOAD_COLUMN))
    if not parts:
        return None
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return current_vouchers(rows)


def compact_vouchers(wh: Warehouse) -> DataFrame | None:
    loads = wh.load_ids(VOUCHER_LOG)
    merged = current_voucher_table(wh)
    if merged is None:
        return None
    table = wh.write_snapshot(merged, VOUCHER_CURRENT)
    if loads:
        wh.mark_step("stream", VOUCHER_CURRENT, {"epoch": max(loads)})
    return table


def voucher_stream_ingest_job(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
    compact_every: int = 20,
) -> DataFrame:
    wh = warehouse or Warehouse.for_source(spark, source_dir)
    ck = checkpoint or default_checkpoint(spark, "voucher_stream_ingest", wh.root)

    def merge_batch(batch: DataFrame, epoch_id: int) -> None:
        wh.append_load(current_vouchers(batch), VOUCHER_LOG, epoch_load(epoch_id))
        if compact_every and (epoch_id + 1) % compact_every == 0:
            compact_vouchers(wh)

    stream = read_stream(spark, stream_path(source_dir, "bono_consulta"), "bono_consulta", max_files)
    run_available(stream, merge_batch, ck)
    return compact_vouchers(wh)


# -- append-only sinks without re-sent copies ---------------------------------------

def _earlier_loads(wh: Warehouse, sink: str, load: str) -> DataFrame | None:
    if not [other for other in wh.load_ids(sink) if other < load]:
        return None
    return wh.read_loads(sink).where(F.col(LOAD_COLUMN) < load)


def transaction_stream_ingest_job(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
    resend_window: timedelta | None = None,
) -> DataFrame:
    """Append each transaction's first copy to the sink, and return the sink with the
    first copies that are still held back until a later arrival.

    Copies are looked up among all keys of the sink. Where the source bounds how
    late it re-sends, ``resend_window`` limits the lookup to rows that arrived
    so long before the batch."""
    wh = warehouse or Warehouse.for_source(spark, source_dir)
    ck = checkpoint or default_checkpoint(spark, "transaction_stream_ingest", wh.root)

    def append_first_copies(batch: DataFrame, epoch_id: int) -> None:
        load = epoch_load(epoch_id)
        ready = release(wh, TRANSACTION_SINK, batch, "fecha_carga", load)
        first = first_arrival_transactions(ready)
        earlier = _earlier_loads(wh, TRANSACTION_SINK, load)
        if earlier is not None:
            seen = earlier
            if resend_window is not None:
                seconds = int(resend_window.total_seconds())
                since = ready.agg(F.min("fecha_carga")).scalar() - F.expr(f"INTERVAL {seconds} SECONDS")
                seen = earlier.where(F.col("fecha_carga") >= since)
            seen = seen.select("nro_transaccion")
            first = first.join(seen, "nro_transaccion", "left_anti")
        wh.append_load(first, TRANSACTION_SINK, load)

    stream = read_stream(
        spark, stream_path(source_dir, "transaccion_tarjeta_deudor"), "transaccion_tarjeta_deudor", max_files
    )
    run_available(stream, append_first_copies, ck)
    sink = wh.read_loads(TRANSACTION_SINK).drop(LOAD_COLUMN)
    waiting = first_arrival_transactions(held_back(wh, TRANSACTION_SINK))
    return sink.unionByName(waiting.join(sink.select("nro_transaccion"), "nro_transaccion", "left_anti"))


def payment_stream_dedup_job(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    wh = warehouse or Warehouse.for_source(spark, source_dir)
    ck = checkpoint or default_checkpoint(spark, "payment_stream_dedup", wh.root)

    def append_new_rows(batch: DataFrame, epoch_id: int) -> None:
        load = epoch_load(epoch_id)
        columns = batch.columns
        rows = batch.distinct()
        earlier = _earlier_loads(wh, PAYMENT_SINK, load)
        if earlier is not None:
            bounds = batch.agg(F.min("fecha_pago").alias("lo"), F.max("fecha_pago").alias("hi"))
            lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
            seen = earlier.where(F.col("fecha_pago").between(lo, hi)).select(*columns)
            same = [rows[c].eqNullSafe(seen[c]) for c in columns]
            rows = rows.join(seen, same, "left_anti")
        wh.append_load(rows, PAYMENT_SINK, load)

    stream = read_stream(spark, stream_path(source_dir, "pagos"), "pagos", max_files)
    run_available(stream, append_new_rows, ck)
    return wh.read_loads(PAYMENT_SINK).drop(LOAD_COLUMN)
