"""Card instalments in arrears: balances at a time, and moves between stages.

An instalment is in arrears at a time if it fell due before it and the payments made
before it leave a balance. ``card_arrears`` takes one time. ``arrears_roll_rates``
needs every month start: it turns due dates and payments into changes of a balance,
finds for each balance the months that it lasts, and so reads the tables once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadra.functions import as_datetime, epoch_micros, ts_lit
from cuadra.plans.cards import instalments_of
from cuadra.sources.tables import Tables

INSTALMENT = ["nro_tarjeta", "nro_transaccion", "nro_cuota"]
_DAY = 86_400_000_000
#: Most days late and the name of the stage; none in arrears is UP_TO_DATE.
STAGES = ((30, "0-30"), (60, "31-60"), (90, "61-90"), (None, "90+"))
UP_TO_DATE = "AL DIA"


def days_late(due: Column | str, at: Column) -> Column:
    """Complete 24-hour days from the due date to a time."""
    return F.floor((epoch_micros(at) - epoch_micros(due)) / F.lit(_DAY)).cast("bigint")


def stage(days: Column) -> Column:
    """The stage of a card by the most days late among its instalments in arrears."""
    named = F.when(days.isNull(), UP_TO_DATE)
    for most, name in STAGES[:-1]:
        named = named.when(days <= most, name)
    return named.otherwise(STAGES[-1][1])


def card_arrears(instalments: DataFrame, pago_cuota: DataFrame, tarjeta_deudor: DataFrame, as_of: datetime) -> DataFrame:
    """Per card with instalments in arrears: their number and balance, the balance by
    age, the oldest due date and the holder. Payments without an instalment are left out."""
    now = ts_lit(as_of)
    paid = pago_cuota.where(F.col("fecha_pago") < now).distinct().groupBy(*INSTALMENT).agg(F.sum("monto").alias("pagado"))
    due = instalments.where((F.col("fecha_venc_cuota") < now) & F.col("valor_cuota").isNotNull())
    saldo = (F.col("valor_cuota") - F.coalesce("pagado", F.lit(0))).alias("saldo")
    late = due.join(paid, INSTALMENT, "left").select("nro_tarjeta", "fecha_venc_cuota", saldo, days_late("fecha_venc_cuota", now).alias("dias"))
    late = late.where("saldo > 0")
    parts, after = [], -1
    for (most, _), name in zip(STAGES, ("saldo_30", "saldo_60", "saldo_90", "saldo_mas")):
        aged = (F.col("dias") > after) & (F.lit(True) if most is None else F.col("dias") <= most)
        parts.append(F.sum(F.when(aged, F.col("saldo")).otherwise(0)).alias(name))
        after = most
    by_card = late.groupBy("nro_tarjeta").agg(
        F.count(F.lit(1)).alias("cuotas_vencidas"), F.sum("saldo").alias("saldo_vencido"), *parts,
        F.min("fecha_venc_cuota").alias("vencimiento_mas_antiguo"), F.max("dias").alias("dias_mora"),
    )
    holders = tarjeta_deudor.select("nro_tarjeta", "numrun")
    return by_card.join(holders, "nro_tarjeta", "left").select("nro_tarjeta", "numrun", *by_card.columns[1:])


def card_arrears_job(spark: SparkSession, source_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    t = Tables(spark, source_dir)
    return card_arrears(instalments_of(spark, source_dir), t.pago_cuota, t.tarjeta_deudor, as_datetime(as_of))


def _next_month(c: Column | str) -> Column:
    """Number of the first month that starts after a time (January of year 0 is 0)."""
    return (F.year(c) * 12 + F.month(c)).cast("int")


def _month_start(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1)).cast("timestamp_ntz")


def months_in_arrears(instalments: DataFrame, pago_cuota: DataFrame, last_month: int) -> DataFrame:
    """``nro_tarjeta, mes, vencimiento``: the earliest due date among the instalments in
    arrears at the start of each month, up to ``last_month``.

    Due dates and payments count from the first month start after them."""
    no_value = F.lit(None).cast("bigint")
    due = instalments.where(F.col("valor_cuota").isNotNull()).select(
        *INSTALMENT, _next_month("fecha_venc_cuota").alias("mes"), F.lit(0).cast("bigint").alias("monto"),
        F.col("valor_cuota").alias("valor"), F.col("fecha_venc_cuota").alias("vencimiento"))
    paid = pago_cuota.distinct().where(F.col("nro_cuota").isNotNull()).select(
        *INSTALMENT, _next_month("fecha_pago").alias("mes"), "monto",
        no_value.alias("valor"), F.lit(None).cast("timestamp_ntz").alias("vencimiento"))
    changes = due.unionByName(paid).groupBy(*INSTALMENT, "mes").agg(
        F.sum("monto").alias("monto"), F.max("valor").alias("valor"), F.max("vencimiento").alias("vencimiento"))
    own = Window.partitionBy(*INSTALMENT)
    by_month = own.orderBy("mes")
    balances = changes.select(
        "nro_tarjeta", "mes",
        (F.max("valor").over(own) - F.sum("monto").over(by_month)).alias("saldo"),
        F.max("vencimiento").over(own).alias("vencimiento"),
        (F.lead("mes", 1, last_month + 1).over(by_month) - 1).alias("hasta"),
    )
    first = F.greatest("mes", _next_month("vencimiento"))
    until = F.least("hasta", F.lit(last_month))
    lasting = balances.where((F.col("saldo") > 0) & (first <= until))
    months = lasting.select("nro_tarjeta", F.explode(F.sequence(first, until)).alias("mes"), "vencimiento")
    return months.groupBy("nro_tarjeta", "mes").agg(F.min("vencimiento").alias("vencimiento"))


def arrears_roll_rates(instalments: DataFrame, pago_cuota: DataFrame, as_of: datetime) -> DataFrame:
    """Per month start and the next one not after ``as_of``: the cards with an instalment
    due before the first, by their stages at both."""
    last = as_of.year * 12 + as_of.month - 1  # the month that as_of is in
    arrears = months_in_arrears(instalments, pago_cuota, last)
    named = arrears.select("nro_tarjeta", "mes", stage(days_late("vencimiento", _month_start(F.col("mes")))).alias("etapa"))
    nothing = F.lit(None).cast("string")
    ends = named.select("nro_tarjeta", "mes", F.col("etapa").alias("desde"), nothing.alias("hacia")).unionByName(
        named.select("nro_tarjeta", (F.col("mes") - 1).alias("mes"), nothing.alias("desde"), F.col("etapa").alias("hacia")))
    moves = ends.groupBy("nro_tarjeta", "mes").agg(F.max("desde").alias("desde"), F.max("hacia").alias("hacia"))
    first = instalments.groupBy("nro_tarjeta").agg(_next_month(F.min("fecha_venc_cuota")).alias("primero"))
    moves = moves.join(first, "nro_tarjeta").where((F.col("mes") >= F.col("primero")) & (F.col("mes") < last))
    moves = moves.groupBy("mes", *(F.coalesce(c, F.lit(UP_TO_DATE)).alias(c) for c in ("desde", "hacia"))).agg(F.count(F.lit(1)).alias("tarjetas"))
    # Cards that were up to date at both times: all cards known by then, less the others.
    known = first.where(F.col("primero") < last).select(F.explode(F.sequence("primero", F.lit(last - 1))).alias("mes"))
    known = known.groupBy("mes").agg(F.count(F.lit(1)).alias("todas"))
    others = moves.groupBy("mes").agg(F.sum("tarjetas").alias("otras"))
    steady = known.join(others, "mes", "left").select(
        "mes", F.lit(UP_TO_DATE).alias("desde"), F.lit(UP_TO_DATE).alias("hacia"),
        (F.col("todas") - F.coalesce("otras", F.lit(0))).alias("tarjetas"))
    rates = moves.unionByName(steady.where("tarjetas > 0"))
    return rates.select(_month_start(F.col("mes")).alias("mes"), "desde", "hacia", "tarjetas")


def arrears_roll_rates_job(spark: SparkSession, source_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    t = Tables(spark, source_dir)
    return arrears_roll_rates(instalments_of(spark, source_dir), t.pago_cuota, as_datetime(as_of))
