"""Reference SQL (DuckDB) for the voucher history."""

VOUCHER_HISTORY_SQL = """
WITH versions AS (
    SELECT * FROM bono_consulta
    QUALIFY row_number() OVER (
        PARTITION BY id_bono, fecha_registro
        ORDER BY costo DESC NULLS LAST, pac_run DESC NULLS LAST, rut_med DESC NULLS LAST, esp_id DESC NULLS LAST,
                 fecha_bono DESC NULLS LAST, hr_consulta DESC NULLS LAST) = 1)
SELECT id_bono, pac_run, rut_med, esp_id, costo, fecha_bono, hr_consulta, fecha_registro,
       row_number() OVER (PARTITION BY id_bono ORDER BY fecha_registro) AS version,
       lead(fecha_registro) OVER (PARTITION BY id_bono ORDER BY fecha_registro) AS vigente_hasta
FROM versions
"""
