"""Table contracts of the clinic, card and invoice tables, and the jobs that
check stored rows against them.

The contracts are plain data (required columns, declared widths, keys,
unique columns, references, allowed lists and bounds); each check job
turns one kind of rule into Spark scans via ``operators.integrity``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions import is_clock
from cuadra.operators.integrity import (
    capacity,
    composite_orphans,
    failed_rules,
    failing_key_rows,
    membership_flag,
    null_counts,
    orphans,
    out_of_range,
    outside_domain,
    repeated_keys,
    repeated_values,
    self_reference_orphans,
    union_all,
)
from cuadra.sources.tables import Tables, table_path
from cuadra.sources.warehouse import Warehouse

REQUIRED = {
    "bono_consulta": ["id_bono", "pac_run", "rut_med", "costo", "fecha_bono"],
    "pagos": ["id_pago", "id_bono", "fecha_pago", "monto"],
    "paciente": ["pac_run", "dv_run", "pnombre", "apaterno"],
    "medico": ["rut_med", "dv_run", "pnombre", "apaterno"],
    "deudor": ["numrun", "dvrun", "pnombre", "appaterno"],
    "tarjeta_deudor": ["nro_tarjeta", "numrun"],
    "cuota_tarjetas": ["nro_tarjeta", "nro_cuota", "valor_cuota", "fecha_venc_cuota"],
    "transaccion_tarjeta_deudor": ["nro_transaccion", "nro_tarjeta", "monto_total_transaccion", "fecha_transaccion"],
    "factura": ["numfactura", "fecha", "neto"],
}

_RUN = ("digits", 8)
_DV = ("bytes", 1)
_NAME = ("bytes", 30)
_ADDRESS = ("bytes", 100)
DECLARED_WIDTHS = {
    "paciente": {"pac_run": _RUN, "dv_run": _DV, "pnombre": _NAME, "snombre": _NAME, "apaterno": _NAME, "amaterno": _NAME},
    "medico": {"rut_med": _RUN, "dv_run": _DV, "pnombre": _NAME, "apaterno": _NAME, "amaterno": _NAME},
    "deudor": {
        "numrun": _RUN, "dvrun": _DV, "pnombre": _NAME, "snombre": _NAME, "appaterno": _NAME,
        "apmaterno": _NAME, "direccion": _ADDRESS,
    },
    "sucursal": {"direccion": _ADDRESS},
    "bono_consulta": {"pac_run": _RUN, "rut_med": _RUN, "hr_consulta": ("bytes", 5), "costo": ("digits", 7)},
}

PRIMARY_KEYS = {
    "bono_consulta": ["id_bono"],
    "pagos": ["id_pago"],
    "paciente": ["pac_run"],
    "medico": ["rut_med"],
    "salud": ["sal_id"],
    "catalogo": ["lista", "codigo"],
    "deudor": ["numrun"],
    "tarjeta_deudor": ["nro_tarjeta"],
    "cuota_tarjetas": ["nro_tarjeta", "nro_transaccion", "nro_cuota"],
    "transaccion_tarjeta_deudor": ["nro_transaccion"],
    "sucursal": ["id_sucursal"],
    "factura": ["numfactura"],
}

UNIQUE = [
    ("deudor", ["fono_contacto"]),
    ("sucursal", ["direccion"]),
    ("medico", ["pnombre", "apaterno", "amaterno"]),
]

# (child table, child column, parent table, parent column, catalog list or None)
REFERENCES = [
    ("bono_consulta", "pac_run", "paciente", "pac_run", None),
    ("bono_consulta", "rut_med", "medico", "rut_med", None),
    ("bono_consulta", "esp_id", "catalogo", "codigo", "ESPECIALIDAD"),
    ("pagos", "id_bono", "bono_consulta", "id_bono", None),
    ("paciente", "sal_id", "salud", "sal_id", None),
    ("medico", "uni_id", "catalogo", "codigo", "UNIDAD"),
    ("medico", "car_id", "catalogo", "codigo", "CARGO"),
    ("deudor", "cod_ocupacion", "catalogo", "codigo", "OCUPACION"),
    ("deudor", "cod_tipo_cliente", "catalogo", "codigo", "TIPO_CLIENTE"),
    ("tarjeta_deudor", "numrun", "deudor", "numrun", None),
    ("transaccion_tarjeta_deudor", "nro_tarjeta", "tarjeta_deudor", "nro_tarjeta", None),
    ("transaccion_tarjeta_deudor", "id_sucursal", "sucursal", "id_sucursal", None),
    ("cuota_tarjetas", "nro_tarjeta", "tarjeta_deudor", "nro_tarjeta", None),
    ("cuota_tarjetas", "nro_transaccion", "transaccion_tarjeta_deudor", "nro_transaccion", None),
]

# (child table, parent table, columns that refer together)
COMPOSITE_REFERENCES = [
    ("cuota_tarjetas", "transaccion_tarjeta_deudor", ["nro_tarjeta", "nro_transaccion"]),
    ("pago_cuota", "cuota_tarjetas", ["nro_tarjeta", "nro_transaccion", "nro_cuota"]),
]

# Allowed check characters of a run, and the code lists of the catalog.
CHECK_CHARACTERS = ["0", "1", "2", "3", "4", "5", "6", "7", "8", "9", "K"]
CATALOG_LISTS = ["ESPECIALIDAD", "UNIDAD", "CARGO", "OCUPACION", "TIPO_CLIENTE"]
DOMAINS = [
    ("paciente", "dv_run", CHECK_CHARACTERS),
    ("medico", "dv_run", CHECK_CHARACTERS),
    ("deudor", "dvrun", CHECK_CHARACTERS),
    ("catalogo", "lista", CATALOG_LISTS),
    ("factura", "codpago", [1, 2, 3, 4]),
]

# (rule name, table, column, predicate that must hold)
RANGES = [
    ("pagos.monto", "pagos", "monto", lambda c: c > 0),
    ("bono_consulta.costo", "bono_consulta", "costo", lambda c: c >= 0),
    ("cuota_tarjetas.valor_cuota", "cuota_tarjetas", "valor_cuota", lambda c: c > 0),
    ("cuota_tarjetas.nro_cuota", "cuota_tarjetas", "nro_cuota", lambda c: c >= 1),
    ("transaccion_tarjeta_deudor.monto_total_transaccion", "transaccion_tarjeta_deudor", "monto_total_transaccion",
     lambda c: c > 0),
    ("transaccion_tarjeta_deudor.total_cuotas_transaccion", "transaccion_tarjeta_deudor", "total_cuotas_transaccion",
     lambda c: c.between(1, 48)),
    ("tarjeta_deudor.cupo_disp_compra", "tarjeta_deudor", "cupo_disp_compra", lambda c: c >= 0),
]


def _parent_keys(t: Tables, table: str, column: str, lista: str | None) -> DataFrame:
    parent = t[table]
    if lista is not None:
        parent = parent.where(F.col("lista") == lista)
    return parent.select(column)


# -- the checks -------------------------------------------------------------------

def check_not_null(t: Tables) -> DataFrame:
    return union_all(null_counts(t[name], name, cols) for name, cols in REQUIRED.items())


def check_capacity(t: Tables) -> DataFrame:
    return union_all(capacity(t[name], name, rules) for name, rules in DECLARED_WIDTHS.items())


def check_primary_key(t: Tables) -> DataFrame:
    return union_all(repeated_keys(t[name], name, key) for name, key in PRIMARY_KEYS.items())


def check_unique(t: Tables) -> DataFrame:
    return union_all(repeated_values(t[name], name, cols) for name, cols in UNIQUE)


def check_foreign_key(t: Tables) -> DataFrame:
    return union_all(
        orphans(t[child], col, _parent_keys(t, parent, pcol, lista), f"{child}.{col}")
        for child, col, parent, pcol, lista in REFERENCES
    )


def check_composite_reference(t: Tables) -> DataFrame:
    """Instalments of a purchase by another card, and payments of an instalment that
    the card's purchase doesn't have."""
    found = []
    for child, parent, columns in COMPOSITE_REFERENCES:
        part = F.col("nro_cuota") if "nro_cuota" in columns else F.lit(None).cast("bigint")
        orphan = composite_orphans(t[child], columns, t[parent])
        found.append(orphan.select(F.lit(child).alias("reference"), "nro_tarjeta", "nro_transaccion", part.alias("nro_cuota"), "row_count"))
    return union_all(found)


def check_domain(t: Tables) -> DataFrame:
    return union_all(outside_domain(t[name], name, col, allowed) for name, col, allowed in DOMAINS)


def check_range(t: Tables) -> DataFrame:
    return union_all(out_of_range(t[name], rule, col, ok(F.col(col))) for rule, name, col, ok in RANGES)


def check_self_reference(staff: DataFrame) -> DataFrame:
    """Staff whose supervisor is not a staff member (``cod_mecanico``,
    ``supervisor`` columns)."""
    return self_reference_orphans(staff, "cod_mecanico", "supervisor")


def check_not_null_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_not_null(Tables(spark, source_dir))


def check_capacity_job(spark, source_dir):
    return check_capacity(Tables(spark, source_dir))


def check_primary_key_job(spark, source_dir):
    return check_primary_key(Tables(spark, source_dir))


def check_unique_job(spark, source_dir):
    return check_unique(Tables(spark, source_dir))


def check_foreign_key_job(spark, source_dir):
    return check_foreign_key(Tables(spark, source_dir))


def check_composite_reference_job(spark, source_dir):
    return check_composite_reference(Tables(spark, source_dir))


def check_domain_job(spark, source_dir):
    return check_domain(Tables(spark, source_dir))


def check_range_job(spark, source_dir):
    return check_range(Tables(spark, source_dir))


# -- one run over every rule ----------------------------------------------------------

def _rule_total(df: DataFrame, check: str, rule: str, count_col: str) -> DataFrame:
    return df.agg(
        F.lit(check).alias("check_name"),
        F.lit(rule).alias("rule"),
        F.coalesce(F.sum(count_col), F.lit(0)).cast("bigint").alias("violating_rows"),
    )


def row_rules() -> dict[str, list[tuple[str, str, "F.Column"]]]:
    """Per table, every rule that judges a row on its own (not-null, domain,
    range) as ``(check, rule, failing)``."""
    rules: dict[str, list] = {}
    for name, cols in REQUIRED.items():
        for c in cols:
            rules.setdefault(name, []).append(("check_not_null", f"{name}.{c}", F.col(c).isNull()))
    for name, col, allowed in DOMAINS:
        c = F.col(col)
        rules.setdefault(name, []).append(("check_domain", f"{name}.{col}", c.isNotNull() & ~c.isin(*allowed)))
    for rule, name, col, ok in RANGES:
        c = F.col(col)
        rules.setdefault(name, []).append(("check_range", rule, c.isNotNull() & ~ok(c)))
    return rules


def table_integrity_report(t: Tables) -> DataFrame:
    """Violating rows per rule for every not-null, key, reference, domain
    and range rule, zero counts included.

    All row rules of a table are counted in one scan of it; keys are counted
    with one aggregate per table, references with one per reference."""
    parts = []
    for name, rules in row_rules().items():
        counts = t[name].agg(*[F.count_if(failing).alias(f"r{i}") for i, (_, _, failing) in enumerate(rules)])
        rows = F.array(*[
            F.struct(F.lit(check).alias("check_name"), F.lit(rule).alias("rule"),
                     F.col(f"r{i}").cast("bigint").alias("violating_rows"))
            for i, (check, rule, _) in enumerate(rules)
        ])
        parts.append(counts.select(F.explode(rows).alias("x")).select("x.*"))
    for name, key in PRIMARY_KEYS.items():
        failing = failing_key_rows(t[name], key)
        parts.append(failing.select(F.lit("check_primary_key").alias("check_name"), F.lit(name).alias("rule"),
                                    F.col("failing_rows").alias("violating_rows")))
    for child, col, parent, pcol, lista in REFERENCES:
        ref = f"{child}.{col}"
        found = orphans(t[child], col, _parent_keys(t, parent, pcol, lista), ref)
        parts.append(_rule_total(found, "check_foreign_key", ref, "row_count"))
    return union_all(parts)


def table_integrity_report_job(spark, source_dir, warehouse=None, run_at: datetime | None = None):
    """Run every rule and append the run to the integrity history table."""
    wh = warehouse or Warehouse.for_source(spark, source_dir)
    stamp = run_at or datetime.now(timezone.utc).replace(tzinfo=None)
    load_id = "run" + stamp.strftime("%Y%m%dT%H%M%S%f")
    report = table_integrity_report(Tables(spark, source_dir))
    wh.append_load(report.withColumn("ejecutado", F.lit(stamp.isoformat(sep=" "))), "historial_integridad", load_id)
    return wh.read_load("historial_integridad", load_id).drop("ejecutado")


# -- constraint migration -------------------------------------------------------------

INSTALMENT_CONTRACT_OLD = {"primary_key": ["nro_tarjeta", "nro_cuota"], "references": []}
INSTALMENT_CONTRACT_NEW = {
    "primary_key": ["nro_tarjeta", "nro_transaccion", "nro_cuota"],
    "references": [("nro_transaccion", "transaccion_tarjeta_deudor", "nro_transaccion")],
}


def constraint_migration(cuota_tarjetas: DataFrame, transacciones: DataFrame) -> DataFrame:
    """Check stored instalments against the old and the widened contract."""
    old = failing_key_rows(cuota_tarjetas, INSTALMENT_CONTRACT_OLD["primary_key"])
    new = failing_key_rows(cuota_tarjetas, INSTALMENT_CONTRACT_NEW["primary_key"])
    found = orphans(cuota_tarjetas, "nro_transaccion", transacciones.select("nro_transaccion"), "fk_transaccion")
    fk = found.agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("failing_rows"),
        F.count(F.lit(1)).cast("bigint").alias("failing_keys"),
    )
    return union_all(
        [
            old.select(F.lit("pk_old").alias("constraint_name"), "failing_rows", "failing_keys"),
            new.select(F.lit("pk_new").alias("constraint_name"), "failing_rows", "failing_keys"),
            fk.select(F.lit("fk_transaccion").alias("constraint_name"), "failing_rows", "failing_keys"),
        ]
    )


def contract_rows(table: str, contract: dict, version: int) -> list[tuple]:
    rows = [(table, version, "primary_key", ",".join(contract["primary_key"]), None)]
    for col, parent, pcol in contract["references"]:
        rows.append((table, version, "foreign_key", col, f"{parent}.{pcol}"))
    return rows


def constraint_migration_job(spark, source_dir, warehouse=None):
    """Record the widened instalment contract (the stored rows are left as
    they are) and report how existing rows fare under both contracts."""
    wh = warehouse or Warehouse.for_source(spark, source_dir)
    t = Tables(spark, source_dir)
    contracts = spark.createDataFrame(
        contract_rows("cuota_tarjetas", INSTALMENT_CONTRACT_OLD, 1)
        + contract_rows("cuota_tarjetas", INSTALMENT_CONTRACT_NEW, 2),
        "table_name string, version int, kind string, columns string, reference string",
    )
    wh.overwrite(contracts, "contratos_cuota_tarjetas")
    return constraint_migration(t.cuota_tarjetas, t.transaccion_tarjeta_deudor)


# -- validated voucher load ---------------------------------------------------------

VOUCHER_RULES = ["not_null", "paciente", "medico", "especialidad", "costo", "hora"]


def tag_voucher_rules(bono: DataFrame, paciente: DataFrame, medico: DataFrame, catalogo: DataFrame) -> DataFrame:
    """Every voucher row, repeats kept, with the names of the rules it fails."""
    flagged = membership_flag(bono, "pac_run", paciente.select("pac_run"), "_pac_ok")
    flagged = membership_flag(flagged, "rut_med", medico.select("rut_med"), "_med_ok")
    specialties = catalogo.where(F.col("lista") == "ESPECIALIDAD").select("codigo")
    flagged = membership_flag(flagged, "esp_id", specialties, "_esp_ok")
    c = F.col
    rules = [
        ("not_null", ~(c("id_bono").isNull() | c("pac_run").isNull() | c("rut_med").isNull()
                       | c("costo").isNull() | c("fecha_bono").isNull())),
        ("paciente", c("pac_run").isNull() | c("_pac_ok")),
        ("medico", c("rut_med").isNull() | c("_med_ok")),
        ("especialidad", c("esp_id").isNull() | c("_esp_ok")),
        ("costo", c("costo").isNull() | (c("costo") >= 0)),
        ("hora", c("hr_consulta").isNull() | is_clock("hr_consulta")),
    ]
    return flagged.select(*bono.columns, failed_rules(rules).alias("reglas_fallidas"))


def validated_load_job(spark, source_dir, warehouse=None, load_id: str | None = None):
    """Append clean voucher rows to the voucher table, write the rejects
    with their failed rules, and return every row tagged. Each delivery is a
    load of its own; repeating one replaces its rows."""
    wh = warehouse or Warehouse.for_source(spark, source_dir)
    load_id = load_id or wh.fingerprint(table_path(source_dir, "bono_consulta"))
    t = Tables(spark, source_dir)
    tagged = tag_voucher_rules(t.bono_consulta, t.paciente, t.medico, t.catalogo)
    clean = tagged.where(F.size("reglas_fallidas") == 0).drop("reglas_fallidas")
    admitted = wh.append_load(clean, "bono_validado", load_id)
    rejected = wh.append_load(tagged.where(F.size("reglas_fallidas") > 0), "bono_rechazado", load_id)
    no_rules = F.array().cast("array<string>").alias("reglas_fallidas")
    return admitted.select("*", no_rules).unionByName(rejected)
