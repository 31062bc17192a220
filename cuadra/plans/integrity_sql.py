"""Reference SQL (DuckDB) for the integrity checks, written out from the
same table contracts the Spark checks use."""

from __future__ import annotations

from cuadra.plans.duckdb_fragments import clock_minutes
from cuadra.plans.integrity import (
    DECLARED_WIDTHS,
    DOMAINS,
    PRIMARY_KEYS,
    RANGES,
    REFERENCES,
    REQUIRED,
    UNIQUE,
)
from cuadra.sources.schemas import SCHEMAS

_RANGE_SQL = {
    "pagos.monto": "monto > 0",
    "bono_consulta.costo": "costo >= 0",
    "cuota_tarjetas.valor_cuota": "valor_cuota > 0",
    "cuota_tarjetas.nro_cuota": "nro_cuota >= 1",
    "transaccion_tarjeta_deudor.monto_total_transaccion": "monto_total_transaccion > 0",
    "transaccion_tarjeta_deudor.total_cuotas_transaccion": "total_cuotas_transaccion BETWEEN 1 AND 48",
    "tarjeta_deudor.cupo_disp_compra": "cupo_disp_compra >= 0",
}


def _key_text(cols) -> str:
    return "concat_ws('|', " + ", ".join(f"coalesce(CAST({c} AS VARCHAR), 'NULL')" for c in cols) + ")"


def _any_null(cols) -> str:
    return " OR ".join(f"{c} IS NULL" for c in cols)


def _lit(v) -> str:
    return f"'{v}'" if isinstance(v, str) else str(v)


def _not_null(table, col) -> str:
    return f"SELECT '{table}' AS table_name, '{col}' AS column_name, CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) AS null_rows FROM {table}"


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(_not_null(t, c) for t, cols in REQUIRED.items() for c in cols)


def _capacity(table, col, kind, limit) -> str:
    if kind == "digits":
        width = f"length(CAST(abs({col}) AS VARCHAR))"
        wide = f"abs({col}) > {10**limit - 1}"
    else:
        width = f"strlen({col})"
        wide = f"strlen({col}) > {limit}"
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, CAST(count(*) FILTER (WHERE {wide}) AS BIGINT) AS too_wide, "
        f"CAST(max({width}) AS INTEGER) AS max_width FROM {table}"
    )


CHECK_CAPACITY_SQL = "\nUNION ALL\n".join(
    _capacity(t, c, kind, limit) for t, rules in DECLARED_WIDTHS.items() for c, (kind, limit) in rules.items()
)


def _primary_key(table, key) -> str:
    cols = ", ".join(f.name for f in SCHEMAS[table].fields)
    keys = ", ".join(key)
    return (
        f"SELECT '{table}' AS table_name, {_key_text(key)} AS key_value, CAST(sum(copies) AS BIGINT) AS row_count, "
        f"CAST(count(*) AS BIGINT) AS distinct_rows FROM (SELECT {cols}, count(*) AS copies FROM {table} GROUP BY {cols}) "
        f"GROUP BY {keys} HAVING sum(copies) > 1 OR {_any_null(key)}"
    )


CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(_primary_key(t, k) for t, k in PRIMARY_KEYS.items())


def _unique(table, cols) -> str:
    keys = ", ".join(cols)
    return (
        f"SELECT '{table}' AS table_name, '{','.join(cols)}' AS column_name, {_key_text(cols)} AS value, "
        f"CAST(count(*) AS BIGINT) AS row_count FROM {table} WHERE NOT ({_any_null(cols)}) "
        f"GROUP BY {keys} HAVING count(*) > 1"
    )


CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(_unique(t, c) for t, c in UNIQUE)


def _orphans(child, col, parent, pcol, lista) -> str:
    list_filter = f"lista = '{lista}' AND " if lista else ""
    parents = f"SELECT {pcol} FROM {parent} WHERE {list_filter}{pcol} IS NOT NULL"
    return (
        f"SELECT '{child}.{col}' AS reference, CAST({col} AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS row_count "
        f"FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN ({parents}) GROUP BY {col}"
    )


CHECK_FOREIGN_KEY_SQL = "\nUNION ALL\n".join(_orphans(*ref) for ref in REFERENCES)

CHECK_COMPOSITE_REFERENCE_SQL = """
SELECT 'cuota_tarjetas' AS reference, c.nro_tarjeta, c.nro_transaccion, CAST(NULL AS BIGINT) AS nro_cuota, count(*) AS row_count
FROM cuota_tarjetas c
WHERE c.nro_tarjeta IS NOT NULL AND c.nro_transaccion IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM transaccion_tarjeta_deudor t WHERE t.nro_tarjeta = c.nro_tarjeta AND t.nro_transaccion = c.nro_transaccion)
GROUP BY ALL
UNION ALL
SELECT 'pago_cuota', p.nro_tarjeta, p.nro_transaccion, p.nro_cuota, count(*)
FROM pago_cuota p
WHERE p.nro_tarjeta IS NOT NULL AND p.nro_transaccion IS NOT NULL AND p.nro_cuota IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM cuota_tarjetas c
    WHERE c.nro_tarjeta = p.nro_tarjeta AND c.nro_transaccion = p.nro_transaccion AND c.nro_cuota = p.nro_cuota)
GROUP BY ALL
"""


def _domain(table, col, allowed) -> str:
    values = ", ".join(_lit(v) for v in allowed)
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, CAST({col} AS VARCHAR) AS value, "
        f"CAST(count(*) AS BIGINT) AS row_count FROM {table} WHERE {col} IS NOT NULL AND {col} NOT IN ({values}) "
        f"GROUP BY {col}"
    )


CHECK_DOMAIN_SQL = "\nUNION ALL\n".join(_domain(*d) for d in DOMAINS)


def _range(rule, table, col) -> str:
    failing = f"{col} IS NOT NULL AND NOT ({_RANGE_SQL[rule]})"
    return (
        f"SELECT '{rule}' AS rule, CAST(count(*) FILTER (WHERE {failing}) AS BIGINT) AS failing_rows, "
        f"CAST(min({col}) FILTER (WHERE {failing}) AS BIGINT) AS min_value, "
        f"CAST(max({col}) FILTER (WHERE {failing}) AS BIGINT) AS max_value FROM {table}"
    )


CHECK_RANGE_SQL = "\nUNION ALL\n".join(_range(rule, table, col) for rule, table, col, _ in RANGES)


def _total(check: str, rule: str, inner: str, count_col: str) -> str:
    return (
        f"SELECT '{check}' AS check_name, '{rule}' AS rule, CAST(coalesce(sum({count_col}), 0) AS BIGINT) AS violating_rows "
        f"FROM ({inner})"
    )


TABLE_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT 'check_not_null' AS check_name, table_name || '.' || column_name AS rule, null_rows AS violating_rows "
        f"FROM ({_not_null(t, c)})"
        for t, cols in REQUIRED.items()
        for c in cols
    ]
    + [_total("check_primary_key", t, _primary_key(t, k), "row_count") for t, k in PRIMARY_KEYS.items()]
    + [_total("check_foreign_key", f"{r[0]}.{r[1]}", _orphans(*r), "row_count") for r in REFERENCES]
    + [_total("check_domain", f"{d[0]}.{d[1]}", _domain(*d), "row_count") for d in DOMAINS]
    + [
        f"SELECT 'check_range' AS check_name, rule, failing_rows AS violating_rows FROM ({_range(rule, table, col)})"
        for rule, table, col, _ in RANGES
    ]
)

CONSTRAINT_MIGRATION_SQL = """
WITH old AS (SELECT nro_tarjeta, nro_cuota, count(*) AS n FROM cuota_tarjetas GROUP BY 1, 2),
new AS (SELECT nro_tarjeta, nro_transaccion, nro_cuota, count(*) AS n FROM cuota_tarjetas GROUP BY 1, 2, 3),
orphan AS (SELECT nro_transaccion, count(*) AS n FROM cuota_tarjetas
           WHERE nro_transaccion IS NOT NULL AND nro_transaccion NOT IN (
               SELECT nro_transaccion FROM transaccion_tarjeta_deudor WHERE nro_transaccion IS NOT NULL)
           GROUP BY 1)
SELECT 'pk_old' AS constraint_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS failing_rows,
       CAST(count(*) AS BIGINT) AS failing_keys
FROM old WHERE n > 1 OR nro_tarjeta IS NULL OR nro_cuota IS NULL
UNION ALL
SELECT 'pk_new', CAST(coalesce(sum(n), 0) AS BIGINT), CAST(count(*) AS BIGINT)
FROM new WHERE n > 1 OR nro_tarjeta IS NULL OR nro_transaccion IS NULL OR nro_cuota IS NULL
UNION ALL
SELECT 'fk_transaccion', CAST(coalesce(sum(n), 0) AS BIGINT), CAST(count(*) AS BIGINT) FROM orphan
"""

VALIDATED_LOAD_SQL = f"""
SELECT b.*, list_filter([
    CASE WHEN id_bono IS NULL OR pac_run IS NULL OR rut_med IS NULL OR costo IS NULL OR fecha_bono IS NULL
         THEN 'not_null' END,
    CASE WHEN pac_run IS NOT NULL AND pac_run NOT IN (SELECT pac_run FROM paciente WHERE pac_run IS NOT NULL)
         THEN 'paciente' END,
    CASE WHEN rut_med IS NOT NULL AND rut_med NOT IN (SELECT rut_med FROM medico WHERE rut_med IS NOT NULL)
         THEN 'medico' END,
    CASE WHEN esp_id IS NOT NULL AND esp_id NOT IN (
             SELECT codigo FROM catalogo WHERE lista = 'ESPECIALIDAD' AND codigo IS NOT NULL)
         THEN 'especialidad' END,
    CASE WHEN costo IS NOT NULL AND costo < 0 THEN 'costo' END,
    CASE WHEN hr_consulta IS NOT NULL AND {clock_minutes('hr_consulta')} IS NULL THEN 'hora' END
], lambda x: x IS NOT NULL) AS reglas_fallidas
FROM bono_consulta b
"""
