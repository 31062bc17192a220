"""How long patients take to pay their vouchers, per specialty and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadra.operators.dedup import catalog_names
from cuadra.plans.clinic import current_vouchers_of
from cuadra.sources.tables import Tables

PERCENTILES = (25, 50, 75, 90)


def specialty_payment_lag(vouchers: DataFrame, pagos: DataFrame, catalogo: DataFrame) -> DataFrame:
    """Days from visit to first payment: exact percentiles, largest and mean.

    Vouchers are first counted per number of days. A percentile is the smallest number
    of days whose running count reaches its share, so no group's values are collected
    or sorted, only its distinct days."""
    paid = pagos.groupBy("id_bono").agg(F.min("fecha_pago").alias("primer_pago"))
    group = ["esp_id", "anio"]
    counts = vouchers.join(paid, "id_bono", "left").groupBy(
        "esp_id", F.year("fecha_bono").alias("anio"), F.datediff("primer_pago", "fecha_bono").cast("bigint").alias("dias")
    ).agg(F.count(F.lit(1)).alias("n"))
    all_paid = F.when(F.col("dias").isNotNull(), F.col("n"))
    running = counts.select(
        *group, "dias", "n",
        F.sum(all_paid).over(Window.partitionBy(*group).orderBy(F.col("dias").asc_nulls_first())).alias("hasta"),
        F.sum(all_paid).over(Window.partitionBy(*group)).alias("pagados"),
    )
    known = F.col("dias").isNotNull()
    summary = running.groupBy(*group).agg(
        F.sum("n").alias("bonos"),
        F.coalesce(F.max("pagados"), F.lit(0)).alias("pagados"),
        *(F.min(F.when(known & (F.col("hasta") * 100 >= F.col("pagados") * p), F.col("dias"))).alias(f"dias_p{p}") for p in PERCENTILES),
        F.max("dias").alias("dias_max"),
        (F.sum(F.col("dias") * F.col("n")) / F.sum(F.when(known, F.col("n")))).alias("dias_media"),
    )
    named = catalog_names(catalogo, "ESPECIALIDAD").select(F.col("codigo").alias("esp_id"), F.col("nombre").alias("especialidad"))
    return summary.join(named, "esp_id", "left").select("esp_id", "especialidad", *summary.columns[1:])


def specialty_payment_lag_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return specialty_payment_lag(current_vouchers_of(spark, source_dir), t.pagos, t.catalogo)
