"""Streaming windowed aggregates that close by arrival time.

Rows arrive in order of an arrival column (registration or load time);
each row belongs to an event-time window (a visit day, a transaction hour)
that *closes* a fixed time after the window ends. A row counts only if it
arrives before its window closes, and only its key's first arrival counts.

Per micro-batch, with every write keyed by the epoch:

1. hold back the rows of the latest arrival time, since an equal arrival in
   the next batch may win over them; they count from the next batch on;
2. keep the first arrival per key within the rest, and drop keys already
   seen in earlier batches (a correction may move a voucher to another
   window, so a key is remembered even after its first window closed; the
   remembered state is one key column, joined without collecting);
3. record those keys, and add the on-time rows to per-window partial
   aggregates;
4. advance the arrival watermark (the latest arrival seen) and emit the
   windows that closed between the previous and the new watermark.

Partial aggregates are kept per window; emitted windows are final. The
final result is the emitted windows plus the still-open ones, with the rows
held back. Those can't belong to an emitted window: it closed before they came.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions import day_start, hour_start
from cuadra.operators.dedup import keep_earliest
from cuadra.sources.warehouse import LOAD_COLUMN, Warehouse
from cuadra.streaming.common import default_checkpoint, epoch_load, held_back, read_stream, release, run_available, stream_path

CLOSES = "_cierre"
WINDOW = "_ventana"


@dataclass
class ClosingWindows:
    """A windowed count/sum that closes each window ``close_after`` its
    start by arrival time."""

    name: str
    key: str
    arrival: str
    window_of: str
    window_unit: str
    close_after: timedelta
    dims: Sequence[str]
    distinct_of: str | None
    amount: str

    def _tables(self):
        return f"{self.name}_vistos", f"{self.name}_parciales", f"{self.name}_marcas", f"{self.name}_emitidos"

    def _window_start(self) -> Column:
        start = {"day": day_start, "hour": hour_start}[self.window_unit]
        return start(self.window_of)

    def _closing(self) -> Column:
        return F.col(WINDOW) + F.expr(f"INTERVAL {int(self.close_after.total_seconds())} SECONDS")

    def _first(self, rows: DataFrame, seen: DataFrame | None) -> DataFrame:
        """First arrivals of keys not seen before, with their window and its closing time."""
        first = keep_earliest(rows, self.key, self.arrival).withColumn(WINDOW, self._window_start())
        first = first.withColumn(CLOSES, self._closing())
        return first if seen is None else first.join(seen.select(self.key), self.key, "left_anti")

    def _partial(self, first: DataFrame) -> DataFrame:
        """On-time rows, counted and summed per window."""
        group = [*self.dims, WINDOW, CLOSES] + ([self.distinct_of] if self.distinct_of else [])
        return first.where(F.col(self.arrival) < F.col(CLOSES)).groupBy(*group).agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(self.amount).alias("_suma"),
            F.count(self.amount).alias("_con_monto"),
        )

    def process(self, wh: Warehouse, batch: DataFrame, epoch_id: int) -> None:
        seen_t, partial_t, marks_t, out_t = self._tables()
        load = epoch_load(epoch_id)
        seen = None
        if [other for other in wh.load_ids(seen_t) if other < load]:
            seen = wh.read_loads(seen_t).where(F.col(LOAD_COLUMN) < load)
        first = self._first(release(wh, self.name, batch, self.arrival, load), seen)
        wh.append_load(first.select(self.key, CLOSES), seen_t, load)
        wh.append_load(self._partial(first), partial_t, load)
        wh.append_load(batch.agg(F.max(self.arrival).alias("_marca")), marks_t, load)

        marks = wh.read_loads(marks_t).where(F.col(LOAD_COLUMN) <= load)
        now = marks.agg(F.max("_marca")).scalar()
        before = marks.where(F.col(LOAD_COLUMN) < load).agg(F.max("_marca")).scalar()
        closed = (F.col(CLOSES) <= now) & (before.isNull() | (F.col(CLOSES) > before))
        partials = wh.read_loads(partial_t).where(F.col(LOAD_COLUMN) <= load).where(closed)
        wh.append_load(self.finish(partials), out_t, load)

    def finish(self, partials: DataFrame) -> DataFrame:
        aggs = [
            F.sum("_n").cast("bigint").alias("_n"),
            F.when(F.sum("_con_monto") > 0, F.sum("_suma")).cast("bigint").alias("_suma"),
        ]
        if self.distinct_of:
            aggs.append(F.count_distinct(self.distinct_of).alias("_distintos"))
        return partials.groupBy(*self.dims, WINDOW).agg(*aggs)

    def result(self, wh: Warehouse) -> DataFrame:
        """Emitted windows plus the windows still open at the last arrival."""
        seen_t, partial_t, marks_t, out_t = self._tables()
        if not wh.load_ids(partial_t):
            raise ValueError(f"{self.name}: the stream has processed no data yet")
        now = wh.read_loads(marks_t).agg(F.max("_marca")).scalar()
        still_open = wh.read_loads(partial_t).where(now.isNull() | (F.col(CLOSES) > now))
        waiting = self._partial(self._first(held_back(wh, self.name), wh.read_loads(seen_t)))
        emitted = wh.read_loads(out_t).drop(LOAD_COLUMN)
        return emitted.unionByName(self.finish(still_open.drop(LOAD_COLUMN).unionByName(waiting)))


def _run(spark, source_dir, table, windows: ClosingWindows, warehouse, checkpoint, max_files, job) -> DataFrame:
    wh = warehouse or Warehouse.for_source(spark, source_dir)
    ck = checkpoint or default_checkpoint(spark, job, wh.root)
    stream = read_stream(spark, stream_path(source_dir, table), table, max_files)
    run_available(stream, lambda batch, epoch: windows.process(wh, batch, epoch), ck)
    return windows.result(wh)


DAILY_REVENUE = ClosingWindows(
    name="ingreso_diario",
    key="id_bono",
    arrival="fecha_registro",
    window_of="fecha_bono",
    window_unit="day",
    close_after=timedelta(days=8),
    dims=["esp_id"],
    distinct_of=None,
    amount="costo",
)

BRANCH_HOURLY = ClosingWindows(
    name="gasto_horario",
    key="nro_transaccion",
    arrival="fecha_carga",
    window_of="fecha_transaccion",
    window_unit="hour",
    close_after=timedelta(hours=1, days=2),
    dims=["id_sucursal"],
    distinct_of="nro_tarjeta",
    amount="monto_total_transaccion",
)


def daily_revenue_stream_job(spark: SparkSession, source_dir: str, warehouse=None, checkpoint=None, max_files=None):
    """Daily voucher count and revenue per specialty by visit day; a day
    closes seven days after it ends."""
    rows = _run(spark, source_dir, "bono_consulta", DAILY_REVENUE, warehouse, checkpoint, max_files, "daily_revenue_stream")
    return rows.select(F.col(WINDOW).alias("dia"), "esp_id", F.col("_n").alias("bonos"), F.col("_suma").alias("total"))


def branch_hourly_spend_stream_job(spark: SparkSession, source_dir: str, warehouse=None, checkpoint=None, max_files=None):
    """Hourly card spend per branch by transaction time, tolerating two
    days of lateness after each hour ends."""
    rows = _run(
        spark, source_dir, "transaccion_tarjeta_deudor", BRANCH_HOURLY, warehouse, checkpoint, max_files,
        "branch_hourly_spend_stream",
    )
    return rows.select(
        "id_sucursal",
        F.col(WINDOW).alias("ventana_inicio"),
        F.col("_n").alias("transacciones"),
        F.col("_distintos").cast("bigint").alias("tarjetas"),
        F.col("_suma").alias("monto"),
    )
