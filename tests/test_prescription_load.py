"""The prescriptions load against a direct computation, and on made-up rows."""

from collections import Counter, defaultdict

import pytest

from cuadra.plans import prescription_load as load
from cuadra.sources.warehouse import Warehouse
from tests.conftest import duckdb_rows

OPTIONAL = {"snombre", "ap_materno", "calle", "numero", "fecha_nacimiento", "dosis_recomendada", "precio_unitario",
            "fecha_vencimiento", "observaciones", "id_banco"}
PARENTS = {
    "comuna": {"id_region": "region"}, "ciudad": {"id_region": "region"}, "medico": {"id_especialidad": "especialidad"},
    "paciente": {"id_comuna": "comuna"}, "pago": {"id_receta": "receta", "id_banco": "banco"},
    "receta": {"rut_pac": "paciente", "rut_med": "medico", "rut_digitador": "digitador", "id_diagnostico": "diagnostico",
               "id_tipo_receta": "tipo_receta"},
    "dosis": {"id_receta": "receta", "id_medicamento": "medicamento"},
}
ORDER = ["region", "especialidad", "diagnostico", "banco", "tipo_receta", "digitador", "medicamento", "comuna", "ciudad",
         "medico", "paciente", "receta", "dosis", "pago"]


def width(table, column):
    if column == "nombre":
        return 100 if table in ("diagnostico", "medicamento") else 50
    return {"observaciones": 500, "frecuencia_dosis": 25, "calle": 50}.get(column, 30)


def wrong_value(table, column, value):
    if value is None:
        return False
    limits = {"id_tipo_med": (1, 2), "id_metodo_pago": (1, 3), "precio_unitario": (1000, 2_000_000), "monto": (1, float("inf"))}
    if table == "tipo_receta":
        limits["codigo"] = (1, 3)
    if column == "dv":
        return value not in set("0123456789K")
    if column in limits:
        return not limits[column][0] <= value <= limits[column][1]
    return isinstance(value, str) and len(value.encode()) > width(table, column)


def direct(source):
    loaded, out = {}, {}
    for table in ORDER:
        columns = load.TABLES[table].columns
        origin = f"rx_{table}" if table in ("receta", "dosis") else f"rx_registros WHERE tabla = '{table}'"
        rows = duckdb_rows(f"SELECT {', '.join(columns)} FROM {origin}", source)[1]
        distinct = [dict(zip(columns, r)) for r in {tuple(None if v == "" else v for v in r) for r in rows}]
        key = {"receta": ["id_receta"], "dosis": ["id_receta", "id_medicamento"]}.get(table, ["codigo"])
        keys = Counter(tuple(r[k] for k in key) for r in distinct)
        phones = Counter(r.get("telefono") for r in distinct)
        counts, loaded[table] = defaultdict(int), set()
        for r in distinct:
            broken = {
                "vacio": any(v is None and c not in OPTIONAL and (table, c) != ("digitador", "telefono") for c, v in r.items()),
                "clave": (None not in [r[k] for k in key] and keys[tuple(r[k] for k in key)] > 1)
                or (table == "medico" and r["telefono"] is not None and phones[r["telefono"]] > 1),
                "referencia": any(r[c] is not None and r[c] not in loaded[p] for c, p in PARENTS.get(table, {}).items()),
                "valor": any(wrong_value(table, c, v) for c, v in r.items()),
            }
            for rule, is_broken in broken.items():
                counts[rule] += is_broken
            if not any(broken.values()):
                loaded[table].add(r[key[0]])
                counts["cargadas"] += 1
        out[table] = (len(rows), len(distinct), *(counts[c] for c in ("cargadas", "vacio", "clave", "referencia", "valor")))
    return out


@pytest.mark.parametrize("folder", ["sf_small", "sf_mid", "odd_dir"])
def test_equal_to_direct_computation(spark, request, folder, scratch_dir):
    source = request.getfixturevalue(folder)
    report = load.prescriptions_load_job(spark, source, Warehouse(spark, scratch_dir)).collect()
    assert {r.tabla: tuple(r)[1:] for r in report} == direct(source)


def test_written_tables_keep_their_stored_constraints(spark, sf_mid, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    report = {r.tabla: r for r in load.prescriptions_load_job(spark, sf_mid, wh).collect()}
    store = load.PrescriptionStore(wh)
    for c in store.constraints().collect():
        rows = store.loaded(c.tabla)
        if c.tipo == "obligatoria":
            assert rows.where(f"{c.columnas} IS NULL").count() == 0
        elif c.tipo in ("clave", "unica"):
            assert rows.groupBy(*c.columnas.split(",")).count().where("count > 1").count() == 0
        elif c.tipo == "referencia":
            parent, key = c.detalle.split(".")
            assert rows.where(f"{c.columnas} IS NOT NULL").join(store.loaded(parent).toDF(*["k" if x == key else f"p_{x}" for x in load.TABLES[parent].columns]), rows[c.columnas] == load.F.col("k"), "left_anti").count() == 0
        elif c.tipo == "condicion":
            assert rows.where(f"NOT ({c.detalle})").count() == 0
        else:
            assert rows.where(f"octet_length({c.columnas}) > {c.detalle}").count() == 0
    for name, r in report.items():
        assert store.loaded(name).count() == r.cargadas
        assert store.rejected(name).count() == r.distintas - r.cargadas


def test_rejections_spread_along_references():
    steps = load.load_order(load.TABLES)
    place = {name: k for k, step in enumerate(steps) for name in step}
    assert all(place[parent] < place[name] for name, rules in load.TABLES.items() for parent in rules.references.values())
    with pytest.raises(ValueError):
        load.load_order({"a": load.TableRules(("x",), references={"x": "b"}), "b": load.TableRules(("x",), references={"x": "a"})})
