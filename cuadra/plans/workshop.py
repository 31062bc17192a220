"""Car workshop staff reports: tax rebate and salary adjustment.

Both take a staff DataFrame with columns ``cod_mecanico`` bigint,
``nombre`` string, ``sueldo`` bigint, ``impuesto`` bigint, ``bono``
bigint and ``supervisor`` bigint. All money arithmetic is exact decimal.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REBATE_TAX_LIMIT = 40_000


def tax_rebate(mecanico: DataFrame, name_order: str = "nombre") -> DataFrame:
    """Staff with no bonus (NULL, not 0) and tax below 40,000: tax less 20%
    and salary less the reduced tax. Sorted by tax descending, then name."""
    rows = mecanico.where(F.col("bono").isNull() & (F.col("impuesto") < REBATE_TAX_LIMIT))
    reduced = (F.col("impuesto").cast("decimal(10,0)") * F.lit(Decimal("0.8"))).cast("decimal(12,1)")
    ordered = rows.orderBy(F.col("impuesto").desc(), F.col(name_order).asc(), F.col("cod_mecanico"))
    return ordered.select(
        "cod_mecanico",
        "nombre",
        "sueldo",
        "impuesto",
        reduced.alias("impuesto_rebajado"),
        (F.col("sueldo").cast("decimal(10,0)") - reduced).cast("decimal(12,1)").alias("sueldo_neto"),
    )


def salary_adjustment(mecanico: DataFrame) -> DataFrame:
    """Staff earning 600,000..900,000 or with no supervisor: a 5% raise.
    Sorted by salary ascending, then name descending."""
    rows = mecanico.where(F.col("sueldo").between(600_000, 900_000) | F.col("supervisor").isNull())
    sueldo = F.col("sueldo").cast("decimal(10,0)")
    ordered = rows.orderBy(F.col("sueldo").asc(), F.col("nombre").desc(), F.col("cod_mecanico"))
    return ordered.select(
        "cod_mecanico",
        "nombre",
        "sueldo",
        (sueldo * F.lit(Decimal("0.05"))).cast("decimal(12,2)").alias("aumento"),
        (sueldo * F.lit(Decimal("1.05"))).cast("decimal(12,2)").alias("sueldo_nuevo"),
    )
