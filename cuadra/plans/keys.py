"""Generated keys: identity numbers, gap-free row numbers and sequences that
continue across loads."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions import ts_lit
from cuadra.operators.numbering import ascending_nulls_first, identity_keys, number_rows
from cuadra.plans.cards import ANALYSIS_TABLE, analysis_rows, append_numbered_batch, instalments_of, transactions_of
from cuadra.sources.tables import Tables
from cuadra.sources.warehouse import Warehouse

PAYMENT_LOAD_ORDER = ["fecha_pago", "id_pago", "id_bono", "monto", "medio_pago"]
INSTALMENT_ORDER = ["nro_tarjeta", "nro_transaccion", "nro_cuota", "fecha_venc_cuota", "valor_cuota"]
SEQUENCE_SPLIT = datetime(2023, 1, 1)


def payment_identity_keys(pagos: DataFrame, start: int = 460, step: int = 7) -> DataFrame:
    """Distinct payment rows numbered start, start + step, ... in load order."""
    rows = pagos.distinct()
    keyed = identity_keys(rows, ascending_nulls_first(PAYMENT_LOAD_ORDER), "id_carga", start, step)
    return keyed.select("id_carga", *pagos.columns)


def identity_keys_job(spark: SparkSession, source_dir: str, start: int = 460, step: int = 7) -> DataFrame:
    return payment_identity_keys(Tables(spark, source_dir).pagos, start, step)


def instalment_row_numbers(instalments: DataFrame) -> DataFrame:
    """Distinct instalment rows numbered 1..n without gaps."""
    numbered = number_rows(instalments, ascending_nulls_first(INSTALMENT_ORDER), name="num")
    return numbered.select("num", *instalments.columns)


def global_row_number_job(spark, source_dir):
    return instalment_row_numbers(instalments_of(spark, source_dir))


def sequence_keys_job(spark, source_dir, warehouse: Warehouse | None = None, split: datetime = SEQUENCE_SPLIT):
    """Load the card analysis rows in two batches (before and from
    ``split``) into an empty analysis table; each batch continues the
    numbering after the table's current maximum."""
    base = warehouse or Warehouse.for_source(spark, source_dir)
    wh = Warehouse(spark, f"{base.root}/sequence_runs/{uuid.uuid4().hex}")
    t = Tables(spark, source_dir)
    rows = analysis_rows(transactions_of(spark, source_dir, base), t.sucursal)
    early = F.col("fecha_transaccion") < ts_lit(split)
    append_numbered_batch(wh, ANALYSIS_TABLE, rows.where(early), "lote1")
    append_numbered_batch(wh, ANALYSIS_TABLE, rows.where(~early | F.col("fecha_transaccion").isNull()), "lote2")
    return wh.read_loads(ANALYSIS_TABLE).drop("carga")
