"""Loading the delivered prescription tables into their constrained schema.

Fourteen tables refer to each other: districts to regions, patients to
districts, prescriptions to patients and doctors, payments and doses to
prescriptions. A row is loaded only if it keeps every constraint of its table,
and a reference must find a row that was itself loaded. So a rejected region
takes its districts, their patients and all their prescriptions along. Tables
are loaded in the order of their references; those that don't depend on each
other are loaded at the same time.

Each table is written once, with the loaded and the rejected rows in folders of
their own. The constraints are written beside them as a table.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators.integrity import any_null, union_all
from cuadra.sources.schemas import SCHEMAS
from cuadra.sources.tables import Tables
from cuadra.sources.warehouse import Warehouse

MISSING, KEY, REFERENCE, VALUE = "vacio", "clave", "referencia", "valor"
LOADED, REJECTED = "cargada", "rechazada"


@dataclass(frozen=True)
class TableRules:
    """Constraints of one table: columns that may be NULL, keys, the tables its
    columns refer to, conditions that must not be false, and the most bytes of
    each text."""

    columns: tuple[str, ...]
    optional: tuple[str, ...] = ()
    key: tuple[str, ...] = ("codigo",)
    unique: tuple[str, ...] = ()
    references: dict[str, str] = field(default_factory=dict)
    checks: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)


RUN_CHECK = "dv IN ('0', '1', '2', '3', '4', '5', '6', '7', '8', '9', 'K')"

TABLES = {
    "region": TableRules(("codigo", "nombre"), widths={"nombre": 50}),
    "especialidad": TableRules(("codigo", "nombre"), widths={"nombre": 50}),
    "diagnostico": TableRules(("codigo", "nombre"), widths={"nombre": 100}),
    "banco": TableRules(("codigo", "nombre"), widths={"nombre": 50}),
    "tipo_receta": TableRules(("codigo", "descripcion"), checks=("codigo BETWEEN 1 AND 3",), widths={"descripcion": 30}),
    "comuna": TableRules(("codigo", "nombre", "id_region"), references={"id_region": "region"}, widths={"nombre": 50}),
    "ciudad": TableRules(("codigo", "nombre", "id_region"), references={"id_region": "region"}, widths={"nombre": 50}),
    "medicamento": TableRules(
        ("codigo", "nombre", "dosis_recomendada", "stock", "id_tipo_med", "precio_unitario"),
        optional=("dosis_recomendada", "precio_unitario"),
        checks=("id_tipo_med BETWEEN 1 AND 2", "precio_unitario BETWEEN 1000 AND 2000000"),
        widths={"nombre": 100, "dosis_recomendada": 30},
    ),
    "digitador": TableRules(
        ("codigo", "dv", "pnombre", "ap_paterno", "telefono"), optional=("telefono",),
        checks=(RUN_CHECK,), widths={"pnombre": 30, "ap_paterno": 30},
    ),
    "medico": TableRules(
        ("codigo", "dv", "pnombre", "ap_paterno", "telefono", "id_especialidad"), unique=("telefono",),
        references={"id_especialidad": "especialidad"}, checks=(RUN_CHECK,), widths={"pnombre": 30, "ap_paterno": 30},
    ),
    "paciente": TableRules(
        ("codigo", "dv", "pnombre", "snombre", "ap_paterno", "ap_materno", "calle", "numero", "id_comuna", "fecha_nacimiento"),
        optional=("snombre", "ap_materno", "calle", "numero", "fecha_nacimiento"),
        references={"id_comuna": "comuna"}, checks=(RUN_CHECK,),
        widths={"pnombre": 30, "snombre": 30, "ap_paterno": 30, "ap_materno": 30, "calle": 50},
    ),
    "receta": TableRules(
        tuple(SCHEMAS["rx_receta"].names), optional=("fecha_vencimiento", "observaciones"), key=("id_receta",),
        references={
            "rut_pac": "paciente", "rut_med": "medico", "rut_digitador": "digitador",
            "id_diagnostico": "diagnostico", "id_tipo_receta": "tipo_receta",
        },
        widths={"observaciones": 500},
    ),
    "dosis": TableRules(
        tuple(SCHEMAS["rx_dosis"].names), key=("id_receta", "id_medicamento"),
        references={"id_receta": "receta", "id_medicamento": "medicamento"}, widths={"frecuencia_dosis": 25},
    ),
    "pago": TableRules(
        ("codigo", "id_receta", "fecha_pago", "monto", "id_banco", "id_metodo_pago"), optional=("id_banco",),
        references={"id_receta": "receta", "id_banco": "banco"}, checks=("monto >= 1", "id_metodo_pago BETWEEN 1 AND 3"),
    ),
}


def load_order(tables: dict[str, TableRules]) -> list[list[str]]:
    """The tables in steps: each refers only to tables of earlier steps."""
    steps, done = [], set()
    while len(done) < len(tables):
        ready = [name for name, rules in tables.items() if name not in done and set(rules.references.values()) <= done]
        if not ready:
            raise ValueError(f"references in a circle: {sorted(set(tables) - done)}")
        steps.append(ready)
        done.update(ready)
    return steps


def distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct rows and how often each was stored (``copias``), empty text as NULL."""
    texts = {name for name, kind in df.dtypes if kind == "string"}
    columns = [F.nullif(F.col(c), F.lit("")).alias(c) if c in texts else F.col(c) for c in df.columns]
    return df.select(*columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copias"))


def _shared(rows: DataFrame, columns: tuple[str, ...], flag: str) -> DataFrame:
    """Mark rows whose values in ``columns`` another row has, too; NULLs differ."""
    repeated = rows.where(~any_null(columns)).groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    repeated = repeated.select(*columns, F.lit(True).alias(flag))
    return rows.join(repeated, list(columns), "left")


def tag_broken_rules(rows: DataFrame, rules: TableRules, parents: dict[str, DataFrame]) -> DataFrame:
    """Add ``reglas``: the kinds of constraints that a row breaks. NULL breaks only
    ``vacio``. ``parents`` gives the loaded rows of the tables referred to."""
    tagged, shared, missing = rows, [], []
    for columns in (rules.key, *((c,) for c in rules.unique)):
        flag = f"_comparte_{columns[0]}"
        tagged, shared = _shared(tagged, columns, flag), [*shared, F.col(flag)]
    for column, parent in rules.references.items():
        flag = f"_existe_{column}"
        keys = parents[parent].select(F.col(TABLES[parent].key[0]).alias(column), F.lit(True).alias(flag))
        tagged = tagged.join(keys, column, "left")  # loaded keys are unique
        missing.append(F.col(column).isNotNull() & F.col(flag).isNull())
    values = [~F.expr(check) for check in rules.checks] + [F.octet_length(c) > most for c, most in rules.widths.items()]
    required = [c for c in rules.columns if c not in rules.optional]
    broken = [(MISSING, [any_null(required)]), (KEY, shared), (REFERENCE, missing), (VALUE, values)]
    names = [F.when(_any(conditions), F.lit(name)) for name, conditions in broken]
    return tagged.select(*rows.columns, F.array_compact(F.array(*names)).alias("reglas"))


def _any(conditions: Iterable[Column]) -> Column:
    """Whether some condition holds; NULL counts as false."""
    found = F.lit(False)
    for condition in conditions:
        found = found | F.coalesce(condition, F.lit(False))
    return found


def constraint_rows(tables: dict[str, TableRules]) -> list[tuple[str, str, str, str | None]]:
    """The constraints as rows ``(tabla, tipo, columnas, detalle)``."""
    rows = []
    for name, rules in tables.items():
        rows += [(name, "obligatoria", c, None) for c in rules.columns if c not in rules.optional]
        rows += [(name, "clave", ",".join(rules.key), None), *((name, "unica", c, None) for c in rules.unique)]
        rows += [(name, "referencia", c, f"{parent}.{tables[parent].key[0]}") for c, parent in rules.references.items()]
        rows += [(name, "condicion", check.split()[0], check) for check in rules.checks]
        rows += [(name, "ancho", c, str(most)) for c, most in rules.widths.items()]
    return rows


class PrescriptionStore:
    """The written tables: loaded rows, rejected rows and constraints."""

    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse

    def write(self, name: str, tagged: DataFrame) -> None:
        state = F.when(F.size("reglas") == 0, F.lit(LOADED)).otherwise(F.lit(REJECTED)).alias("estado")
        self.wh.write_snapshot(tagged.select("*", state), f"recetas_medicas/{name}", by="estado")

    def rows(self, name: str) -> DataFrame:
        """All distinct rows with ``copias``, ``reglas`` and ``estado``."""
        schema = [f"{f.name} {f.dataType.simpleString()}" for f in _schema_of(name)]
        schema = ", ".join([*schema, "copias bigint", "reglas array<string>", "estado string"])
        return self.wh.spark.read.schema(schema).parquet(self.wh.snapshot_path(f"recetas_medicas/{name}"))

    def loaded(self, name: str) -> DataFrame:
        return self.rows(name).where(F.col("estado") == LOADED).select(*TABLES[name].columns)

    def rejected(self, name: str) -> DataFrame:
        return self.rows(name).where(F.col("estado") == REJECTED).drop("estado")

    def constraints(self) -> DataFrame:
        return self.wh.read_snapshot("recetas_medicas/restricciones")


def _schema_of(name: str) -> list:
    source = SCHEMAS.get(f"rx_{name}", SCHEMAS["rx_registros"])
    return [source[c] for c in TABLES[name].columns]


def prescriptions_load_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load the fourteen tables, quarantine what breaks a constraint, and count per
    table the stored, distinct and loaded rows and those breaking each kind of rule."""
    t = Tables(spark, source_dir)
    wh = warehouse or Warehouse.for_source(spark, source_dir)
    store = PrescriptionStore(wh)
    constraints = spark.createDataFrame(constraint_rows(TABLES), "tabla string, tipo string, columnas string, detalle string")
    wh.write_snapshot(constraints, "recetas_medicas/restricciones")
    delivered = {"receta": t.rx_receta, "dosis": t.rx_dosis}

    def load(name: str) -> None:
        rows = delivered.get(name)
        if rows is None:
            rows = t.rx_registros.where(F.col("tabla") == name).select(*TABLES[name].columns)
        parents = {parent: store.loaded(parent) for parent in TABLES[name].references.values()}
        store.write(name, tag_broken_rules(distinct_rows(rows), TABLES[name], parents))

    with ThreadPoolExecutor(8) as pool:
        for step in load_order(TABLES):
            list(pool.map(load, step))
    return union_all(_summary(store.rows(name), name) for name in TABLES)


def _summary(rows: DataFrame, name: str) -> DataFrame:
    return rows.agg(
        F.lit(name).alias("tabla"),
        F.coalesce(F.sum("copias"), F.lit(0)).alias("leidas"),
        F.count(F.lit(1)).alias("distintas"),
        F.count_if(F.size("reglas") == 0).alias("cargadas"),
        *(F.count_if(F.array_contains("reglas", rule)).alias(rule) for rule in (MISSING, KEY, REFERENCE, VALUE)),
    )
