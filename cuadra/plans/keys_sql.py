"""Reference SQL (DuckDB) for the generated-key jobs."""

from cuadra.plans.cards_sql import CARD_TRANSACTION_ANALYSIS_SQL

IDENTITY_KEYS_SQL = """
SELECT CAST(460 + 7 * (row_number() OVER (
           ORDER BY fecha_pago ASC NULLS FIRST, id_pago ASC NULLS FIRST, id_bono ASC NULLS FIRST,
                    monto ASC NULLS FIRST, medio_pago ASC NULLS FIRST) - 1) AS BIGINT) AS id_carga,
       id_pago, id_bono, fecha_pago, monto, medio_pago
FROM (SELECT DISTINCT * FROM pagos)
"""

GLOBAL_ROW_NUMBER_SQL = """
SELECT CAST(row_number() OVER (
           ORDER BY nro_tarjeta ASC NULLS FIRST, nro_transaccion ASC NULLS FIRST, nro_cuota ASC NULLS FIRST,
                    fecha_venc_cuota ASC NULLS FIRST, valor_cuota ASC NULLS FIRST) AS BIGINT) AS num,
       nro_tarjeta, nro_transaccion, nro_cuota, valor_cuota, fecha_venc_cuota
FROM (SELECT DISTINCT * FROM cuota_tarjetas)
"""

# Batch 1 (before 2023) is numbered first, then batch 2, each in analysis order.
SEQUENCE_KEYS_SQL = (
    CARD_TRANSACTION_ANALYSIS_SQL.replace(
        "row_number() OVER (ORDER BY nro_tarjeta,",
        "row_number() OVER (ORDER BY (fecha_transaccion >= TIMESTAMP '2023-01-01 00:00:00'), nro_tarjeta,",
    )
)
