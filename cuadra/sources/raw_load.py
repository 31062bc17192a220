"""Raw loads: read delivered files with declared schemas, conform values,
quarantine unusable rows and write typed tables.

Each table is read once per output (typed rows, quarantined rows); every
quarantined row carries the names of all the rules it fails.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cuadra.functions import is_clock
from cuadra.operators.integrity import failed_rules, union_all
from cuadra.plans.retail import parse_rut
from cuadra.sources.schemas import CARD_TABLES, CLINIC_TABLES
from cuadra.sources.tables import read_table
from cuadra.sources.warehouse import Warehouse

RULES_COLUMN = "reglas"
RUN_RANGE = (1, 99_999_999)



def conform(df: DataFrame, upper: Sequence[str] = ()) -> DataFrame:
    """Empty strings become NULL; the named columns are upper-cased."""
    out = {}
    for field in df.schema.fields:
        if isinstance(field.dataType, StringType):
            c = F.col(field.name)
            c = F.when(c == "", F.lit(None).cast("string")).otherwise(c)
            if field.name in upper:
                c = F.upper(c)
            out[field.name] = c
    return df.withColumns(out)


def _present(df: DataFrame, names: Sequence[str]) -> list[str]:
    return [n for n in names if n in df.columns]


def _any(conditions: list[Column]) -> Column | None:
    out = None
    for cond in conditions:
        out = cond if out is None else out | cond
    return out


def standard_rules(df: DataFrame, runs=(), non_negative=(), at_least_one=(), required=(), clock=()) -> list[tuple[str, Column]]:
    """The quarantine rules, as ``(name, ok)`` pairs; only columns present
    in ``df`` take part."""
    c = F.col
    rules = [("primera_columna_nula", c(df.columns[0]).isNotNull())]
    checks = [
        ("run_fuera_de_rango", [~c(n).between(*RUN_RANGE) for n in _present(df, runs)]),
        ("valor_negativo", [c(n) < 0 for n in _present(df, non_negative)]),
        ("menor_a_uno", [c(n) < 1 for n in _present(df, at_least_one)]),
        ("fecha_nula", [c(n).isNull() for n in _present(df, required)]),
        ("hora_invalida", [c(n).isNotNull() & ~is_clock(n) for n in _present(df, clock)]),
    ]
    for name, failing in checks:
        bad = _any(failing)
        if bad is not None:
            rules.append((name, ~F.coalesce(bad, F.lit(False))))
    return rules


def load_table(
    df: DataFrame, name: str, rules: list[tuple[str, Column]], wh: Warehouse, prefix: str
) -> DataFrame:
    """Write typed and quarantined rows; return ``(table_name, rows_read,
    rows_loaded, rows_quarantined)``."""
    tagged = df.withColumn(RULES_COLUMN, failed_rules(rules))
    loaded = wh.overwrite(tagged.where(F.size(RULES_COLUMN) == 0).drop(RULES_COLUMN), f"{prefix}/{name}")
    quarantined = wh.overwrite(tagged.where(F.size(RULES_COLUMN) > 0), f"{prefix}_cuarentena/{name}")
    counts = count_sources(rows_read=df, rows_loaded=loaded, rows_quarantined=quarantined)
    return counts.select(F.lit(name).alias("table_name"), "rows_read", "rows_loaded", "rows_quarantined")


def count_sources(**frames: DataFrame) -> DataFrame:
    """One row with the row count of each frame, from a single aggregate
    over their union."""
    tags = union_all(df.select(F.lit(tag).alias("_fuente")) for tag, df in frames.items())
    return tags.agg(*[F.count_if(F.col("_fuente") == tag).alias(tag) for tag in frames])


CLINIC_RULES = dict(runs=("pac_run", "rut_med"), non_negative=("costo", "monto", "sueldo_base"), clock=("hr_consulta",))
CARD_RULES = dict(
    runs=("numrun",),
    non_negative=("cupo_disp_compra", "valor_cuota", "monto_total_transaccion"),
    at_least_one=("nro_cuota", "total_cuotas_transaccion"),
    required=("fecha_venc_cuota", "fecha_transaccion"),
)


def raw_load(
    spark: SparkSession, source_dir: str, tables: Sequence[str], upper: Sequence[str], rules: dict,
    warehouse: Warehouse | None = None, prefix: str = "tipado",
) -> DataFrame:
    wh = warehouse or Warehouse.for_source(spark, source_dir)
    results = []
    for name in tables:
        df = conform(read_table(spark, source_dir, name), upper)
        results.append(load_table(df, name, standard_rules(df, **rules), wh, prefix))
    return union_all(results)


def raw_load_clinic_job(spark, source_dir, warehouse=None):
    return raw_load(spark, source_dir, CLINIC_TABLES, ("dv_run",), CLINIC_RULES, warehouse)


def raw_load_cards_job(spark, source_dir, warehouse=None):
    return raw_load(spark, source_dir, CARD_TABLES, ("dvrun",), CARD_RULES, warehouse)


def raw_load_invoices_job(spark, source_dir, warehouse: Warehouse | None = None) -> DataFrame:
    """Distinct invoice rows with the client RUT split into number and check
    character; rows without number or date, or with an unreadable RUT, go to
    quarantine."""
    wh = warehouse or Warehouse.for_source(spark, source_dir)
    raw = read_table(spark, source_dir, "factura")
    number, check = parse_rut(F.col("rutcliente"))
    rows = raw.distinct().withColumns({"rut_num": number, "rut_dv": check})
    c = F.col
    rules = [
        ("numfactura_nulo", c("numfactura").isNotNull()),
        ("fecha_nula", c("fecha").isNotNull()),
        ("rut_ilegible", c("rutcliente").isNull() | c("rut_num").isNotNull()),
    ]
    tagged = rows.withColumn(RULES_COLUMN, failed_rules(rules))
    loaded = wh.overwrite(tagged.where(F.size(RULES_COLUMN) == 0).drop(RULES_COLUMN), "tipado/factura")
    quarantined = wh.overwrite(tagged.where(F.size(RULES_COLUMN) > 0), "tipado_cuarentena/factura")
    return count_sources(rows_read=raw, rows_distinct=rows, rows_loaded=loaded, rows_quarantined=quarantined)
