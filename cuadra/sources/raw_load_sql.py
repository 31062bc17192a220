"""Reference SQL (DuckDB) for the raw-load row counts."""

from cuadra.plans.duckdb_fragments import clock_minutes

_RUN = "NOT ({c} BETWEEN 1 AND 99999999)"


def _counts(table: str, failing: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, "
        f"CAST(count(*) FILTER (WHERE NOT coalesce({failing}, false)) AS BIGINT) AS rows_loaded, "
        f"CAST(count(*) FILTER (WHERE coalesce({failing}, false)) AS BIGINT) AS rows_quarantined FROM {table}"
    )


_HOUR = f"(nullif(hr_consulta, '') IS NOT NULL AND {clock_minutes('hr_consulta')} IS NULL)"

RAW_LOAD_CLINIC_SQL = "\nUNION ALL\n".join([
    _counts("bono_consulta", f"(id_bono IS NULL OR {_RUN.format(c='pac_run')} OR {_RUN.format(c='rut_med')} "
                             f"OR costo < 0 OR {_HOUR})"),
    _counts("pagos", "(id_pago IS NULL OR monto < 0)"),
    _counts("paciente", f"(pac_run IS NULL OR {_RUN.format(c='pac_run')})"),
    _counts("medico", f"(rut_med IS NULL OR {_RUN.format(c='rut_med')} OR sueldo_base < 0)"),
    _counts("salud", "(sal_id IS NULL)"),
    _counts("catalogo", "(nullif(lista, '') IS NULL)"),
])

RAW_LOAD_CARDS_SQL = "\nUNION ALL\n".join([
    _counts("deudor", f"(numrun IS NULL OR {_RUN.format(c='numrun')})"),
    _counts("tarjeta_deudor", f"(nro_tarjeta IS NULL OR {_RUN.format(c='numrun')} OR cupo_disp_compra < 0)"),
    _counts("cuota_tarjetas", "(nro_tarjeta IS NULL OR valor_cuota < 0 OR nro_cuota < 1 OR fecha_venc_cuota IS NULL)"),
    _counts("transaccion_tarjeta_deudor",
            "(nro_transaccion IS NULL OR monto_total_transaccion < 0 OR total_cuotas_transaccion < 1 "
            "OR fecha_transaccion IS NULL)"),
    _counts("sucursal", "(id_sucursal IS NULL)"),
])

_RUT = "^([0-9]{1,8})-?([0-9Kk])$"
RAW_LOAD_INVOICES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM factura),
bad AS (SELECT count(*) AS n FROM d WHERE numfactura IS NULL OR fecha IS NULL
        OR (rutcliente IS NOT NULL AND NOT regexp_matches(regexp_replace(rutcliente, '[\\s.]', '', 'g'), '{_RUT}')))
SELECT (SELECT CAST(count(*) AS BIGINT) FROM factura) AS rows_read,
       (SELECT CAST(count(*) AS BIGINT) FROM d) AS rows_distinct,
       (SELECT CAST(count(*) AS BIGINT) FROM d) - (SELECT CAST(n AS BIGINT) FROM bad) AS rows_loaded,
       (SELECT CAST(n AS BIGINT) FROM bad) AS rows_quarantined
"""
