"""The prescriptions schema: fourteen tables with keys, references and
checks, built as typed Parquet tables, then migrated.

Table contracts are data. Building the schema writes each table empty with
its declared types and records its constraints; each column migration
rewrites the affected table with its new shape (a new snapshot), and each
constraint migration updates the recorded constraints. Rows that the
clinic tables already hold (specialties, patients, doctors) are then offered
to the final contract, and each table reports how many it admitted.
"""

from __future__ import annotations

import copy
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from cuadra.operators.integrity import any_null, failed_rules, membership_flag
from cuadra.sources.lifecycle import add_columns
from cuadra.sources.tables import Tables
from cuadra.sources.warehouse import Warehouse

RUN_CHECK = "IN ('0','1','2','3','4','5','6','7','8','9','K')"


@dataclass
class TableContract:
    """Columns as ``(name, spark type, required)``; keys and references by
    column name; checks as SQL predicates that must not be false."""

    columns: list[tuple[str, str, bool]]
    key: list[str]
    references: list[tuple[str, str, str]] = field(default_factory=list)
    checks: dict[str, str] = field(default_factory=dict)
    unique: list[str] = field(default_factory=list)

    def schema(self) -> StructType:
        return StructType([StructField(n, _parse_datatype_string(t), True) for n, t, _ in self.columns])


def _c(name, kind, required=False):
    return (name, kind, required)


SCHEMA = {
    "region": TableContract([_c("id_region", "int", True), _c("nombre", "string", True)], ["id_region"]),
    "especialidad": TableContract([_c("id_especialidad", "bigint", True), _c("nombre", "string", True)],
                                  ["id_especialidad"]),
    "tipo_receta": TableContract([_c("id_tipo_receta", "int", True), _c("descripcion", "string", True)],
                                 ["id_tipo_receta"], checks={"tipo_receta_chk": "id_tipo_receta IN (1, 2, 3)"}),
    "diagnostico": TableContract([_c("id_diagnostico", "int", True), _c("nombre", "string", True)], ["id_diagnostico"]),
    "banco": TableContract([_c("id_banco", "int", True), _c("nombre", "string", True)], ["id_banco"]),
    "digitador": TableContract(
        [_c("rut_digitador", "int", True), _c("dv_digitador", "string", True), _c("pnombre", "string", True),
         _c("papellido", "string", True), _c("telefono", "bigint")],
        ["rut_digitador"], checks={"dv_digitador_chk": f"dv_digitador {RUN_CHECK}"}),
    "medicamento": TableContract(
        [_c("id_medicamento", "int", True), _c("nombre", "string", True), _c("dosis_recomendada", "string"),
         _c("stock", "int", True), _c("id_tipo_med", "int", True), _c("precio_unitario", "decimal(10,2)")],
        ["id_medicamento"], checks={"medicamento_tipo_chk": "id_tipo_med IN (1, 2)"}),
    "comuna": TableContract([_c("id_comuna", "bigint", True), _c("nombre", "string", True), _c("id_region", "int", True)],
                            ["id_comuna"], [("id_region", "region", "id_region")]),
    "ciudad": TableContract([_c("id_ciudad", "bigint", True), _c("nombre", "string", True), _c("id_region", "int", True)],
                            ["id_ciudad"], [("id_region", "region", "id_region")]),
    "paciente": TableContract(
        [_c("rut_pac", "int", True), _c("dv_pac", "string", True), _c("pnombre", "string", True), _c("snombre", "string"),
         _c("ap_paterno", "string", True), _c("ap_materno", "string"), _c("calle", "string"), _c("numero", "int"),
         _c("id_comuna", "bigint", True)],
        ["rut_pac"], [("id_comuna", "comuna", "id_comuna")], {"paciente_dv_chk": f"dv_pac {RUN_CHECK}"}),
    "medico": TableContract(
        [_c("rut_med", "int", True), _c("dv_med", "string", True), _c("pnombre", "string", True),
         _c("ap_paterno", "string", True), _c("telefono", "bigint", True), _c("id_especialidad", "bigint", True)],
        ["rut_med"], [("id_especialidad", "especialidad", "id_especialidad")], {"medico_dv_chk": f"dv_med {RUN_CHECK}"},
        unique=["telefono"]),
    "receta": TableContract(
        [_c("id_receta", "int", True), _c("fecha_emision", "timestamp_ntz", True), _c("fecha_vencimiento", "timestamp_ntz"),
         _c("observaciones", "string"), _c("rut_pac", "int", True), _c("rut_med", "int", True),
         _c("rut_digitador", "int", True), _c("id_diagnostico", "int", True), _c("id_tipo_receta", "int", True)],
        ["id_receta"],
        [("rut_pac", "paciente", "rut_pac"), ("rut_med", "medico", "rut_med"), ("rut_digitador", "digitador", "rut_digitador"),
         ("id_diagnostico", "diagnostico", "id_diagnostico"), ("id_tipo_receta", "tipo_receta", "id_tipo_receta")]),
    "dosis": TableContract(
        [_c("id_receta", "int", True), _c("id_medicamento", "int", True), _c("descripcion", "string")],
        ["id_receta", "id_medicamento"],
        [("id_receta", "receta", "id_receta"), ("id_medicamento", "medicamento", "id_medicamento")]),
    "pago": TableContract(
        [_c("id_pago", "int", True), _c("id_receta", "int", True), _c("fecha_pago", "timestamp_ntz", True),
         _c("monto", "decimal(10,2)", True), _c("metodo_pago", "string"), _c("id_banco", "int")],
        ["id_pago"], [("id_receta", "receta", "id_receta"), ("id_banco", "banco", "id_banco")]),
}

# Schema changes in the order they are applied.
MIGRATIONS = [
    ("dosis", "drop_columns", ["descripcion"]),
    ("dosis", "add_columns", [("unidades_medicamento", "int", True), ("frecuencia_dosis", "string", True),
                              ("dias_tratamiento", "int", True)]),
    ("pago", "add_check", ("pago_monto_chk", "monto > 0")),
    ("medicamento", "add_check", ("medicamento_precio_chk", "precio_unitario BETWEEN 1000 AND 2000000")),
    ("pago", "add_check", ("pago_metodo_chk", "metodo_pago IN ('EFECTIVO', 'TARJETA', 'TRANSFERENCIA')")),
    ("pago", "drop_check", "pago_metodo_chk"),
    ("pago", "drop_columns", ["metodo_pago"]),
    ("pago", "add_columns", [("id_metodo_pago", "int", True)]),
    ("pago", "add_check", ("pago_metodo_chk", "id_metodo_pago IN (1, 2, 3)")),
    ("paciente", "add_columns", [("fecha_nacimiento", "timestamp_ntz", False)]),
]


def migrate(contracts: dict[str, TableContract], step) -> DataFrame | None:
    """Apply one migration to the contracts (in place)."""
    table, kind, arg = step
    contract = contracts[table]
    if kind == "drop_columns":
        contract.columns = [c for c in contract.columns if c[0] not in arg]
    elif kind == "add_columns":
        present = {c[0] for c in contract.columns}
        clash = [name for name, _, _ in arg if name in present]
        if clash:
            raise ValueError(f"{table}: columns already exist: {clash}")
        contract.columns += list(arg)
    elif kind == "add_check":
        contract.checks[arg[0]] = arg[1]
    elif kind == "drop_check":
        contract.checks.pop(arg)


def contract_violations(df: DataFrame, contract: TableContract, parents: dict[str, DataFrame]) -> DataFrame:
    """Every offered row with the names of the constraints it breaks."""
    key_counts = df.groupBy(*contract.key).agg(F.count(F.lit(1)).alias("_key_rows"))
    tagged = df.join(key_counts, contract.key, "left")
    rules = [(f"not_null_{n}", F.col(n).isNotNull()) for n, _, required in contract.columns if required]
    rules.append(("primary_key", ~any_null(contract.key) & (F.col("_key_rows") == 1)))
    for col, parent, pcol in contract.references:
        flag = f"_fk_{col}"
        tagged = membership_flag(tagged, col, parents[parent].select(pcol), flag)
        rules.append((f"fk_{col}", F.col(col).isNull() | F.col(flag)))
    for name, predicate in contract.checks.items():
        rules.append((name, F.coalesce(F.expr(predicate), F.lit(True))))
    for col in contract.unique:
        counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(f"_u_{col}"))
        tagged = tagged.join(counts, col, "left")
        rules.append((f"unique_{col}", F.col(col).isNull() | (F.col(f"_u_{col}") == 1)))
    return tagged.select(*df.columns, failed_rules(rules).alias("reglas"))


def offered_rows(t: Tables, contracts: dict[str, TableContract]) -> dict[str, DataFrame]:
    """Rows the clinic tables already hold, in the prescriptions shapes."""
    especialidad = t.catalogo.where(F.col("lista") == "ESPECIALIDAD").select(
        F.col("codigo").alias("id_especialidad"), "nombre").distinct()
    paciente = t.paciente.select(
        F.col("pac_run").cast("int").alias("rut_pac"), F.col("dv_run").alias("dv_pac"), "pnombre", "snombre",
        F.col("apaterno").alias("ap_paterno"), F.col("amaterno").alias("ap_materno"),
        F.lit(None).cast("string").alias("calle"), F.lit(None).cast("int").alias("numero"),
        F.lit(None).cast("bigint").alias("id_comuna"), "fecha_nacimiento",
    )
    medico = t.medico.select(
        F.col("rut_med").cast("int"), F.col("dv_run").alias("dv_med"), "pnombre",
        F.col("apaterno").alias("ap_paterno"), F.lit(None).cast("bigint").alias("telefono"),
        F.lit(None).cast("bigint").alias("id_especialidad"),
    )
    return {"especialidad": especialidad, "paciente": paciente, "medico": medico}


def prescriptions_schema_build_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None):
    """Create the schema, apply the migrations, load what the clinic tables
    provide, and report per table its final shape and admitted rows."""

    wh = warehouse or Warehouse.for_source(spark, source_dir)
    contracts = copy.deepcopy(SCHEMA)
    tables = {name: spark.createDataFrame([], c.schema()) for name, c in contracts.items()}
    for name, frame in tables.items():
        tables[name] = wh.write_snapshot(frame, f"recetas/{name}")
    for step in MIGRATIONS:
        table, kind, arg = step
        migrate(contracts, step)
        if kind not in ("drop_columns", "add_columns"):
            continue  # a constraint change rewrites no data; rows are checked when offered
        frame = tables[table]
        if kind == "drop_columns":
            frame = frame.drop(*arg)
        else:
            frame = add_columns(frame, [(n, k) for n, k, _ in arg])
        tables[table] = wh.write_snapshot(frame, f"recetas/{table}")

    offered = offered_rows(Tables(spark, source_dir), contracts)
    summary = []
    for name in ["especialidad", "paciente", "medico"]:
        rows = offered[name].select(*[c[0] for c in contracts[name].columns])
        parents = {p: tables[p] for _, p, _ in contracts[name].references}
        tagged = contract_violations(rows, contracts[name], parents)
        clean = tagged.where(F.size("reglas") == 0).drop("reglas")
        tables[name] = wh.write_snapshot(tables[name].unionByName(clean), f"recetas/{name}")
        wh.overwrite(tagged.where(F.size("reglas") > 0), f"recetas_rechazos/{name}")
        summary.append((name, tagged))

    report = []
    for name, contract in contracts.items():
        report.append((name, len(contract.columns), ",".join(contract.key), len(contract.references), len(contract.checks)))
    shape = spark.createDataFrame(report, "table_name string, columns int, primary_key string, references int, checks int")
    loads = None
    for name, tagged in summary:
        counts = tagged.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows_offered"),
            F.count_if(F.size("reglas") == 0).alias("rows_loaded"),
        )
        loads = counts if loads is None else loads.unionByName(counts)
    result = shape.join(loads, "table_name", "left")
    return result.select(
        "table_name", "columns", "primary_key", "references", "checks",
        F.coalesce("rows_offered", F.lit(0)).cast("bigint").alias("rows_offered"),
        F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
    )
