"""Reference SQL (DuckDB) for card arrears as of 2025-07-01. The roll rates are
computed month by month here, by the rules of a single time."""

CARD_ARREARS_SQL = """
WITH paid AS (
    SELECT nro_tarjeta, nro_transaccion, nro_cuota, sum(monto) AS pagado
    FROM (SELECT DISTINCT * FROM pago_cuota) WHERE fecha_pago < TIMESTAMP '2025-07-01' GROUP BY ALL),
late AS (
    SELECT c.nro_tarjeta, c.fecha_venc_cuota, c.valor_cuota - coalesce(p.pagado, 0) AS saldo,
           datediff('microsecond', c.fecha_venc_cuota, TIMESTAMP '2025-07-01') // 86400000000 AS dias
    FROM (SELECT DISTINCT * FROM cuota_tarjetas) c LEFT JOIN paid p USING (nro_tarjeta, nro_transaccion, nro_cuota)
    WHERE c.fecha_venc_cuota < TIMESTAMP '2025-07-01' AND c.valor_cuota > coalesce(p.pagado, 0))
SELECT l.nro_tarjeta, any_value(t.numrun) AS numrun, count(*) AS cuotas_vencidas, CAST(sum(saldo) AS BIGINT) AS saldo_vencido,
       CAST(coalesce(sum(saldo) FILTER (dias <= 30), 0) AS BIGINT) AS saldo_30,
       CAST(coalesce(sum(saldo) FILTER (dias BETWEEN 31 AND 60), 0) AS BIGINT) AS saldo_60,
       CAST(coalesce(sum(saldo) FILTER (dias BETWEEN 61 AND 90), 0) AS BIGINT) AS saldo_90,
       CAST(coalesce(sum(saldo) FILTER (dias > 90), 0) AS BIGINT) AS saldo_mas,
       min(fecha_venc_cuota) AS vencimiento_mas_antiguo, max(dias) AS dias_mora
FROM late l LEFT JOIN tarjeta_deudor t ON t.nro_tarjeta = l.nro_tarjeta
GROUP BY l.nro_tarjeta
"""

ARREARS_ROLL_RATES_SQL = """
WITH inst AS (SELECT DISTINCT * FROM cuota_tarjetas),
moments AS (
    SELECT unnest(generate_series(date_trunc('month', (SELECT min(fecha_venc_cuota) FROM inst)), TIMESTAMP '2025-07-01', INTERVAL 1 MONTH)) AS t),
owed AS (
    SELECT m.t, c.nro_tarjeta, c.fecha_venc_cuota, c.valor_cuota - coalesce(sum(p.monto), 0) AS saldo
    FROM moments m JOIN inst c ON c.fecha_venc_cuota < m.t
    LEFT JOIN (SELECT DISTINCT * FROM pago_cuota) p ON p.nro_tarjeta = c.nro_tarjeta
        AND p.nro_transaccion = c.nro_transaccion AND p.nro_cuota = c.nro_cuota AND p.fecha_pago < m.t
    GROUP BY m.t, c.nro_tarjeta, c.nro_transaccion, c.nro_cuota, c.fecha_venc_cuota, c.valor_cuota),
late AS (
    SELECT t, nro_tarjeta, max(CASE WHEN saldo > 0 THEN datediff('microsecond', fecha_venc_cuota, t) // 86400000000 END) AS dias
    FROM owed GROUP BY t, nro_tarjeta),
staged AS (
    SELECT t, nro_tarjeta, CASE WHEN dias IS NULL THEN 'AL DIA' WHEN dias <= 30 THEN '0-30' WHEN dias <= 60 THEN '31-60'
                                WHEN dias <= 90 THEN '61-90' ELSE '90+' END AS etapa
    FROM late)
SELECT a.t AS mes, a.etapa AS desde, b.etapa AS hacia, count(*) AS tarjetas
FROM staged a JOIN staged b ON b.nro_tarjeta = a.nro_tarjeta AND b.t = a.t + INTERVAL 1 MONTH
GROUP BY ALL
"""
