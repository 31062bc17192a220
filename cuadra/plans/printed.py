"""The stock and lease reports as their readers get them: printed texts in columns
of fixed width."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.functions import grouped, spanish_short_date
from cuadra.sources.warehouse import Warehouse

NO_RECORD = "Sin registro"
STILL_LET = "PROPIEDAD ACTUALMENTE ARRENDADA"


def _right(text: Column, width: int) -> Column:
    """Right-aligned in ``width``; longer text is cut."""
    return F.lpad(text, width, " ")


def _amount(x: str, before: str, after: str, sep: str, missing: str) -> Column:
    whole = grouped(F.round(x, 0), sep)
    return F.coalesce(F.concat(F.lit(before), whole, F.lit(after)), F.lit(missing))


def printed_stock(alerts: DataFrame) -> DataFrame:
    """Stock alerts: dollars with a decimal comma, pesos by dots, offers by commas."""
    dollars = F.concat(F.translate(F.col("costo_usd").cast("decimal(12,2)").cast("string"), ".", ","), F.lit(" USD"))
    return alerts.select(
        F.lit("STOCK").alias("informe"), F.col("codproducto").alias("clave"),
        F.array(
            F.col("codproducto").cast("string"), F.col("descripcion"),
            _right(F.coalesce(dollars, F.lit(NO_RECORD)), 16),
            _right(_amount("costo_pesos", "$", " PESOS", ".", NO_RECORD), 17),
            _right(F.coalesce(F.col("stock").cast("string"), F.lit("Sin datos")), 7),
            F.col("alerta"),
            _right(_amount("precio_oferta", "$", "", ",", "N/A"), 15),
        ).alias("campos"),
    )


def printed_leases(leases: DataFrame) -> DataFrame:
    """Leases: short dates, days by dots, and a notice for those still running."""
    return leases.select(
        F.lit("ARRIENDO").alias("informe"), F.col("nro_propiedad").alias("clave"),
        F.array(
            F.col("nro_propiedad").cast("string"), F.col("numrut_cli").cast("string"),
            _right(spanish_short_date("fecini"), 25),
            F.when(F.col("fecter").isNull(), F.lit(STILL_LET)).otherwise(spanish_short_date("fecter")),
            _right(grouped("dias"), 15), F.col("annos").cast("string"), _right(F.col("clase"), 25),
        ).alias("campos"),
    )


def write_printed_reports(wh: Warehouse, alerts: DataFrame, leases: DataFrame) -> DataFrame:
    """Write both printed reports and return their rows."""
    stock = wh.write_snapshot(printed_stock(alerts), "informe_stock")
    return stock.unionByName(wh.write_snapshot(printed_leases(leases), "informe_arriendos"))
