"""Reference SQL (DuckDB) for the reviews over prescribed treatments."""

OVERLAPPING_THERAPIES_SQL = """
WITH lasting AS (
    SELECT id_receta, id_medicamento, max(dias_tratamiento) AS days FROM rx_dosis GROUP BY ALL HAVING max(dias_tratamiento) > 0),
treatment AS (
    SELECT r.id_receta, d.id_medicamento, r.rut_pac, r.rut_med, CAST(r.fecha_emision AS DATE) AS first_day,
           CAST(r.fecha_emision AS DATE) + CAST(d.days - 1 AS INTEGER) AS last_day
    FROM (SELECT DISTINCT * FROM rx_receta) r JOIN lasting d ON d.id_receta = r.id_receta)
SELECT a.rut_pac, a.id_medicamento,
       (SELECT max(nombre) FROM rx_registros WHERE tabla = 'medicamento' AND codigo = a.id_medicamento) AS medicamento,
       a.id_receta AS receta_1, b.id_receta AS receta_2, CAST(greatest(a.first_day, b.first_day) AS TIMESTAMP) AS desde,
       CAST(least(a.last_day, b.last_day) - greatest(a.first_day, b.first_day) + 1 AS BIGINT) AS dias
FROM treatment a JOIN treatment b ON a.rut_pac = b.rut_pac AND a.id_medicamento = b.id_medicamento
    AND a.id_receta < b.id_receta AND a.rut_med <> b.rut_med AND a.first_day <= b.last_day AND b.first_day <= a.last_day
"""
