"""Reference SQL (DuckDB) for the days from visit to first payment."""

from cuadra.plans.duckdb_fragments import CURRENT_VOUCHERS

SPECIALTY_PAYMENT_LAG_SQL = f"""
WITH {CURRENT_VOUCHERS},
paid AS (SELECT id_bono, min(fecha_pago) AS first FROM pagos GROUP BY id_bono),
lag AS (
    SELECT cv.esp_id, CAST(year(cv.fecha_bono) AS INTEGER) AS anio,
           datediff('day', cv.fecha_bono, p.first) AS dias
    FROM cv LEFT JOIN paid p ON p.id_bono = cv.id_bono)
SELECT l.esp_id, (SELECT min(nombre) FROM catalogo WHERE lista = 'ESPECIALIDAD' AND codigo = l.esp_id) AS especialidad, anio,
       count(*) AS bonos, count(dias) AS pagados,
       quantile_disc(dias, 0.25) AS dias_p25, quantile_disc(dias, 0.5) AS dias_p50,
       quantile_disc(dias, 0.75) AS dias_p75, quantile_disc(dias, 0.9) AS dias_p90,
       max(dias) AS dias_max, avg(dias) AS dias_media
FROM lag l GROUP BY l.esp_id, anio
"""
