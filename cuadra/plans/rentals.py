"""Property rental reports: listing, lease tenure and rent by type.

``propiedad`` has columns nro_propiedad, direccion_propiedad, id_comuna,
valor_arriendo, valor_gasto_comun, nro_dormitorios (bigint unless noted)
and id_tipo_propiedad (string); ``arriendo_propiedad`` has nro_propiedad,
numrut_cli, fecini and fecter (timestamps, fecter NULL while the lease is
open).
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.functions import elapsed_days, ts_lit, whole_years

LISTED_DISTRICTS = (82, 84, 87)
# Property type codes and their names; any other code is "Otro".
PROPERTY_TYPES = {
    "A": "Casa",
    "B": "Departamento",
    "C": "Local",
    "D": "Parcela sin casa",
    "E": "Parcela con casa",
}


def property_listing(propiedad: DataFrame, max_rent: int = 600_000) -> DataFrame:
    rows = propiedad.where(
        F.col("id_comuna").isin(*LISTED_DISTRICTS)
        & (F.col("valor_arriendo") < max_rent)
        & F.col("nro_dormitorios").isNotNull()
    )
    charge = F.col("valor_gasto_comun")
    ordered = rows.orderBy(charge.asc_nulls_last(), F.col("valor_arriendo").desc(), F.col("nro_propiedad"))
    return ordered.select(
        "nro_propiedad",
        F.upper("direccion_propiedad").alias("direccion"),
        "valor_arriendo",
        "valor_gasto_comun",
        F.round(charge.cast("decimal(20,0)") * F.lit(Decimal("1.1")), 0).cast("bigint").alias("gasto_ajustado"),
        F.concat(F.lit("Propiedad ubicada en comuna "), F.col("id_comuna").cast("string")).alias("ubicacion"),
    )


def tenure_class(years) -> "F.Column":
    return (
        F.when(years >= 10, F.lit("COMPROMISO DE VENTA"))
        .when(years >= 5, F.lit("CLIENTE ANTIGUO"))
        .otherwise(F.lit("CLIENTE NUEVO"))
    )


def lease_tenure(arriendo: DataFrame, as_of: datetime, min_days: int = 3000) -> DataFrame:
    """Leases longer than ``min_days`` (open ones measured to ``as_of``)."""
    end = F.coalesce(F.col("fecter"), ts_lit(as_of))
    days = elapsed_days(end, F.col("fecini"))
    rows = arriendo.withColumn("_fin", end).withColumn("_dias", days).where(F.col("_dias") > min_days)
    years = whole_years(F.col("_fin"), F.col("fecini"))
    return rows.select(
        "nro_propiedad",
        "numrut_cli",
        "fecini",
        "fecter",
        F.round(F.col("_dias"), 0).cast("bigint").alias("dias"),
        years.alias("annos"),
        tenure_class(years).alias("clase"),
    )


def rent_by_type(propiedad: DataFrame, min_avg: int = 475_000) -> DataFrame:
    per_type = propiedad.groupBy(F.col("id_tipo_propiedad").alias("tipo")).agg(
        F.avg("valor_gasto_comun").alias("promedio_gasto_comun"),
        F.count(F.lit(1)).alias("cantidad"),
        F.avg("valor_arriendo").alias("promedio_arriendo"),
    )
    name = None
    for code, label in PROPERTY_TYPES.items():
        cond = F.col("tipo") == code
        name = F.when(cond, F.lit(label)) if name is None else name.when(cond, F.lit(label))
    return (
        per_type.where(F.col("promedio_arriendo") >= min_avg)
        .select(
            "tipo",
            name.otherwise(F.lit("Otro")).alias("descripcion"),
            F.col("promedio_gasto_comun").cast("double"),
            "cantidad",
            F.col("promedio_arriendo").cast("double"),
        )
        .orderBy("tipo")
    )
