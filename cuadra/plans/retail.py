"""Retail reports: invoices, client credit and product stock.

Invoices are re-sent as exact copies, so every invoice report reads the
distinct rows. The client and product reports take their tables as
DataFrames with the columns documented on each function.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions import (
    after_first,
    as_datetime,
    in_year,
    money,
    month_start,
    spanish_long_date,
    title_case,
)
from cuadra.sources.tables import Tables

# Payment codes and the printed payment form; any other code is a cheque.
PAYMENT_FORMS = {1: "EFECTIVO", 2: "TARJETA DEBITO", 3: "TARJETA CREDITO"}
OTHER_PAYMENT = "CHEQUE"

# Free-text client RUT: after removing blanks and dots, 1-8 digits, an
# optional dash and a check character 0-9 or K.
RUT_TEXT = r"^([0-9]{1,8})-?([0-9Kk])$"


def amount_band(neto) -> "F.Column":
    """BAJO for 0..50,000, MEDIO for 50,001..100,000, otherwise ALTO
    (NULL and negative amounts included)."""
    return (
        F.when(neto.between(0, 50_000), F.lit("BAJO"))
        .when(neto.between(50_001, 100_000), F.lit("MEDIO"))
        .otherwise(F.lit("ALTO"))
    )


def payment_form(codpago) -> "F.Column":
    expr = None
    for code, label in PAYMENT_FORMS.items():
        expr = (F.when(codpago == code, F.lit(label)) if expr is None else expr.when(codpago == code, F.lit(label)))
    return expr.otherwise(F.lit(OTHER_PAYMENT))


def invoices(factura: DataFrame) -> DataFrame:
    """Distinct invoice rows (re-sent copies are identical)."""
    return factura.distinct()


# -- invoice analysis ----------------------------------------------------------

def invoice_analysis(factura: DataFrame, as_of: datetime) -> DataFrame:
    rows = invoices(factura.where(in_year("fecha", as_of.year - 1)))
    return rows.select(
        "numfactura",
        "fecha",
        spanish_long_date("fecha").alias("fecha_emision"),
        F.lpad("rutcliente", 10, "0").alias("rut_cliente"),
        money("neto").alias("monto_neto"),
        money("iva").alias("monto_iva"),
        money("total").alias("total_factura"),
        amount_band(F.col("neto")).alias("categoria"),
        payment_form(F.col("codpago")).alias("forma_pago"),
    )


def invoice_analysis_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return invoice_analysis(Tables(spark, source_dir).factura, as_datetime(as_of))


# -- client RUT parsing ---------------------------------------------------------

def parse_rut(text) -> tuple:
    """``(number, check character)`` of a free-text RUT, or NULLs.

    ``'12.345.678-k'``, ``' 12345678-K '`` and ``'12345678K'`` all give
    ``(12345678, 'K')``."""
    cleaned = F.regexp_replace(text, r"[\s.]", "")
    ok = cleaned.rlike(RUT_TEXT)
    number = F.when(ok, F.regexp_extract(cleaned, RUT_TEXT, 1).cast("bigint"))
    check = F.when(ok, F.upper(F.regexp_extract(cleaned, RUT_TEXT, 2)))
    return number, check


def invoice_rut_parse(factura: DataFrame) -> DataFrame:
    number, check = parse_rut(F.col("rutcliente"))
    return invoices(factura).select("numfactura", "rutcliente", number.alias("rut_num"), check.alias("rut_dv"))


def invoice_rut_parse_job(spark, source_dir):
    return invoice_rut_parse(Tables(spark, source_dir).factura)


# -- totals and monthly summary ---------------------------------------------------

def invoice_total_check(factura: DataFrame) -> DataFrame:
    neto, iva, total = F.col("neto"), F.col("iva"), F.col("total")
    missing = neto.isNull() | iva.isNull() | total.isNull()
    rows = invoices(factura).where(missing | (total != neto + iva))
    return rows.select(
        "numfactura",
        "neto",
        "iva",
        "total",
        (total - (neto + iva)).alias("diferencia"),
        F.when(missing, F.lit("MONTO_NULO")).otherwise(F.lit("TOTAL_DISTINTO")).alias("regla"),
    )


def invoice_total_check_job(spark, source_dir):
    return invoice_total_check(Tables(spark, source_dir).factura)


def invoice_monthly_summary(factura: DataFrame) -> DataFrame:
    rows = invoices(factura).where(F.col("fecha").isNotNull())
    return rows.groupBy(
        month_start("fecha").alias("mes"),
        amount_band(F.col("neto")).alias("categoria"),
        payment_form(F.col("codpago")).alias("forma_pago"),
    ).agg(
        F.count(F.lit(1)).alias("facturas"),
        F.sum("neto").alias("neto"),
        F.sum("iva").alias("iva"),
        F.sum("total").alias("total"),
    )


def invoice_monthly_summary_job(spark, source_dir):
    return invoice_monthly_summary(Tables(spark, source_dir).factura)


# -- client credit classification -------------------------------------------------

def credit_classification(cliente: DataFrame) -> DataFrame:
    """Active clients with credit, classed by balance-to-credit ratio.

    ``cliente``: rutcliente string, nombre string, telefono bigint,
    estado string, credito bigint, saldo bigint, mail string.
    The ratio bands are compared in exact integer arithmetic
    (``saldo / credito < 0.5`` as ``2 * saldo < credito``).
    """
    active = cliente.where((F.col("estado") == "A") & (F.col("credito") > 0))
    saldo, credito = F.col("saldo"), F.col("credito")
    good = saldo * 2 < credito
    fair = (saldo * 2 >= credito) & (saldo * 10 <= credito * 8)
    return active.select(
        F.lpad("rutcliente", 12, "*").alias("rut"),
        title_case("nombre").alias("cliente"),
        F.coalesce(F.col("telefono").cast("string"), F.lit("Sin telefono")).alias("telefono"),
        F.when(good, F.lit("BUENO")).when(fair, F.lit("REGULAR")).otherwise(F.lit("CRITICO")).alias("clase"),
        F.when(good, credito - saldo).when(fair, saldo).cast("bigint").alias("monto"),
        F.when(F.col("mail").isNull(), F.lit("Correo no registrado"))
        .otherwise(after_first("mail", "@"))
        .alias("dominio"),
    )


# -- product stock alerts ----------------------------------------------------------

def stock_alerts(
    producto: DataFrame, rate: int = 950, low: int = 40, high: int = 60, word: str = "zapato"
) -> DataFrame:
    """Imported products whose description contains ``word``.

    ``producto``: codproducto bigint, descripcion string, procedencia string,
    valorcompradolar decimal(10,2), totalstock int, vunitario bigint.
    """
    rows = producto.where(
        (F.lower("procedencia") == "i") & F.lower("descripcion").contains(word.lower())
    )
    stock = F.col("totalstock")
    usd = F.col("valorcompradolar")
    return rows.select(
        "codproducto",
        title_case("descripcion").alias("descripcion"),
        usd.cast("decimal(10,2)").alias("costo_usd"),
        F.round(usd * F.lit(Decimal(rate)), 0).cast("bigint").alias("costo_pesos"),
        stock.cast("int").alias("stock"),
        F.when(stock.isNull(), F.lit("Sin datos"))
        .when(stock < low, F.lit("¡ALERTA stock muy bajo!"))
        .when(stock.between(low, high), F.lit("¡Reabastecer pronto!"))
        .otherwise(F.lit("OK"))
        .alias("alerta"),
        F.when((stock > 80) & usd.isNotNull(), F.col("vunitario").cast("decimal(11,0)") * F.lit(Decimal("0.9")))
        .cast("decimal(12,1)")
        .alias("precio_oferta"),
    )
