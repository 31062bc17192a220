"""Safety reviews over prescribed treatments.

A treatment is one medicine on one prescription. It lasts its number of days from
the day of issue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.sources.tables import Tables

#: Days in a bucket of the interval join: about as long as most treatments.
BUCKET_DAYS = 32
_EPOCH = "1970-01-01"


def treatments(receta: DataFrame, dosis: DataFrame) -> DataFrame:
    """One row per prescription and medicine with its first and last day (as days
    since 1970). Repeated rows count once, of several durations the longest."""
    lasting = dosis.groupBy("id_receta", "id_medicamento").agg(F.max("dias_tratamiento").alias("dias")).where("dias > 0")
    issued = receta.select("id_receta", "rut_pac", "rut_med", F.datediff("fecha_emision", F.lit(_EPOCH)).cast("bigint").alias("inicio"))
    return issued.distinct().join(lasting, "id_receta").select(
        "id_receta", "id_medicamento", "rut_pac", "rut_med", "inicio", (F.col("inicio") + F.col("dias") - 1).alias("fin")
    )


def overlapping_therapies(receta: DataFrame, dosis: DataFrame, registros: DataFrame) -> DataFrame:
    """Pairs of treatments of one patient with one medicine by different doctors that
    share at least a day.

    The later treatment begins on a day of the earlier one. So a treatment is put into
    the bucket of its first day, and meets only those whose days reach that bucket:
    a patient with many prescriptions is not paired in full, and each pair meets once.
    """
    known = treatments(receta, dosis).where(F.col("rut_med").isNotNull())
    last = known.agg(F.max("inicio")).scalar()  # no treatment begins after this day
    bucket = F.floor(F.col("inicio") / BUCKET_DAYS)
    reached = F.sequence(bucket, F.floor(F.least(F.col("fin"), last) / BUCKET_DAYS))
    earlier = known.withColumn("tramo", F.explode(reached)).alias("a")
    later = known.withColumn("tramo", bucket).alias("b")
    a, b = (lambda c: F.col(f"a.{c}")), (lambda c: F.col(f"b.{c}"))
    follows = (b("inicio") > a("inicio")) | ((b("inicio") == a("inicio")) & (b("id_receta") > a("id_receta")))
    same = (a("rut_pac") == b("rut_pac")) & (a("id_medicamento") == b("id_medicamento")) & (a("tramo") == b("tramo"))
    pairs = earlier.join(later, same & follows & (b("inicio") <= a("fin")) & (a("rut_med") != b("rut_med")) & (a("id_receta") != b("id_receta")))
    names = registros.where("tabla = 'medicamento'").groupBy(F.col("codigo").alias("id_medicamento")).agg(F.max("nombre").alias("medicamento"))
    found = pairs.select(
        a("rut_pac").alias("rut_pac"), a("id_medicamento").alias("id_medicamento"),
        F.least(a("id_receta"), b("id_receta")).alias("receta_1"), F.greatest(a("id_receta"), b("id_receta")).alias("receta_2"),
        F.date_add(F.lit(_EPOCH).cast("date"), b("inicio").cast("int")).cast("timestamp_ntz").alias("desde"),
        (F.least(a("fin"), b("fin")) - b("inicio") + 1).alias("dias"),
    )
    return found.join(names, "id_medicamento", "left").select(
        "rut_pac", "id_medicamento", "medicamento", "receta_1", "receta_2", "desde", "dias"
    )


def overlapping_therapies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return overlapping_therapies(t.rx_receta, t.rx_dosis, t.rx_registros)
