"""Reference SQL (DuckDB) for the final results of the streaming jobs."""

from cuadra.plans.cards_sql import TRANSACTION_DEDUP_SQL
from cuadra.plans.clinic_sql import CURRENT_VOUCHERS_SQL
from cuadra.plans.duckdb_fragments import FIRST_ARRIVAL_TRANSACTIONS

VOUCHER_STREAM_INGEST_SQL = CURRENT_VOUCHERS_SQL
TRANSACTION_STREAM_INGEST_SQL = TRANSACTION_DEDUP_SQL
PAYMENT_STREAM_DEDUP_SQL = "SELECT DISTINCT * FROM pagos"

DAILY_REVENUE_STREAM_SQL = """
WITH first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id_bono
            ORDER BY fecha_registro ASC NULLS LAST, pac_run DESC NULLS LAST, rut_med DESC NULLS LAST,
                     esp_id DESC NULLS LAST, costo DESC NULLS LAST, fecha_bono DESC NULLS LAST,
                     hr_consulta DESC NULLS LAST) AS rn
        FROM bono_consulta WHERE id_bono IS NOT NULL)
    WHERE rn = 1),
on_time AS (SELECT *, CAST(date_trunc('day', fecha_bono) AS TIMESTAMP) AS dia FROM first
            WHERE fecha_registro < CAST(date_trunc('day', fecha_bono) AS TIMESTAMP) + INTERVAL 8 DAY)
SELECT dia, esp_id, CAST(count(*) AS BIGINT) AS bonos, CAST(sum(costo) AS BIGINT) AS total
FROM on_time GROUP BY 1, 2
"""

BRANCH_HOURLY_SPEND_STREAM_SQL = f"""
WITH {FIRST_ARRIVAL_TRANSACTIONS},
on_time AS (SELECT *, CAST(date_trunc('hour', fecha_transaccion) AS TIMESTAMP) AS ventana FROM tx
            WHERE fecha_carga < CAST(date_trunc('hour', fecha_transaccion) AS TIMESTAMP) + INTERVAL 49 HOUR)
SELECT id_sucursal, ventana AS ventana_inicio, CAST(count(*) AS BIGINT) AS transacciones,
       CAST(count(DISTINCT nro_tarjeta) AS BIGINT) AS tarjetas, CAST(sum(monto_total_transaccion) AS BIGINT) AS monto
FROM on_time GROUP BY 1, 2
"""
