"""Forecasting voucher revenue per specialty and month.

The model is a table of factors. Each specialty has a level, its mean revenue of the
last twelve months; all share a yearly growth and twelve seasonal factors, since one
specialty's months are too few to tell season from chance. Only rows registered
before the forecast's date are learnt from.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions import as_datetime, ts_lit
from cuadra.operators.dedup import current_vouchers
from cuadra.sources.tables import Tables
from cuadra.sources.warehouse import Warehouse

MONTHS_AHEAD = 6
MODEL_TABLE = "modelo_ingresos"
#: Yearly growth is kept within these bounds, against short or broken histories.
LEAST_GROWTH, MOST_GROWTH = 0.5, 2.0


def _months_before(as_of: datetime):
    """Whole months from a visit's month to the month of ``as_of``; 1 is the last one."""
    return (F.lit(as_of.year * 12 + as_of.month) - F.year("fecha_bono") * 12 - F.month("fecha_bono")).cast("int")


def monthly_revenue(bono_consulta: DataFrame, as_of: datetime) -> DataFrame:
    """Revenue per specialty and month back from ``as_of``, as known then."""
    known = (F.col("fecha_bono") < ts_lit(as_of)) & (F.col("fecha_registro") < ts_lit(as_of))
    vouchers = current_vouchers(bono_consulta.where(known))
    revenue = F.coalesce(F.sum("costo"), F.lit(0)).cast("double").alias("ingreso")
    return vouchers.groupBy("esp_id", _months_before(as_of).alias("atras")).agg(revenue)


def train_forecast(revenue: DataFrame, as_of: datetime) -> DataFrame:
    """The model: one row per specialty and month of the year, with ``nivel``,
    ``crecimiento`` (per year) and ``estacion``."""
    total = revenue.groupBy("atras").agg(F.sum("ingreso").alias("ingreso"))
    year = F.floor((F.col("atras") - 1) / 12)
    last, before = (F.sum(F.when(year == k, F.col("ingreso"))) for k in (0, 1))
    ratio = F.coalesce(F.when(before > 0, last / before), F.lit(1.0))
    growth = total.agg(F.least(F.greatest(ratio, F.lit(LEAST_GROWTH)), F.lit(MOST_GROWTH))).scalar()
    # A month's share of its own twelve-month period, without the growth inside the period.
    periods = total.groupBy(year.alias("periodo")).agg(F.avg("ingreso").alias("media"), F.count(F.lit(1)).alias("meses")).where("meses = 12 AND media > 0")
    shares = total.withColumn("periodo", year).join(periods, "periodo")
    trend = F.pow(growth, (6.5 - ((F.col("atras") - 1) % 12 + 1)) / 12)
    month = F.pmod(F.lit(as_of.month - 1) - F.col("atras"), F.lit(12)) + 1
    seasons = shares.groupBy(month.alias("mes_del_anio")).agg(F.avg(F.col("ingreso") / F.col("media") / trend).alias("estacion"))
    level = revenue.groupBy("esp_id").agg((F.coalesce(F.sum(F.when(F.col("atras") <= 12, F.col("ingreso"))), F.lit(0.0)) / 12).alias("nivel"))
    model = level.withColumn("mes_del_anio", F.explode(F.sequence(F.lit(1), F.lit(12)))).withColumn("crecimiento", growth)
    return model.join(seasons, "mes_del_anio", "left").select(
        "esp_id", "mes_del_anio", "nivel", "crecimiento", F.coalesce("estacion", F.lit(1.0)).alias("estacion")
    )


def forecast(model: DataFrame, as_of: datetime) -> DataFrame:
    """Expected revenue of the months from ``as_of`` on."""
    first = as_of.year * 12 + as_of.month - 1
    ahead = F.pmod(F.col("mes_del_anio") - as_of.month, F.lit(12))
    month = F.lit(first) + ahead
    start = F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1)).cast("timestamp_ntz")
    grown = F.col("nivel") * F.pow("crecimiento", (ahead + 6.5) / 12) * F.col("estacion")
    return model.where(ahead < MONTHS_AHEAD).select("esp_id", start.alias("mes"), F.greatest(grown, F.lit(0.0)).alias("pronostico"))


def revenue_forecast_job(
    spark: SparkSession, source_dir: str, as_of: datetime | str = "2025-01-01", warehouse: Warehouse | None = None
) -> DataFrame:
    """Learn from what was known at ``as_of``, save the model and forecast with it."""
    wh, moment = warehouse or Warehouse.for_source(spark, source_dir), as_datetime(as_of)
    revenue = monthly_revenue(Tables(spark, source_dir).bono_consulta, moment)
    model = wh.write_snapshot(train_forecast(revenue, moment), MODEL_TABLE)
    return forecast(model, moment)
