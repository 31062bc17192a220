"""Reference SQL (DuckDB) for the card reports at their default parameters
(as of 2025-07-01: last year is 2024)."""

from __future__ import annotations

from cuadra.functions.periods import DEFAULT_AS_OF
from cuadra.plans.duckdb_fragments import (
    FIRST_ARRIVAL_TRANSACTIONS,
    age,
    grouped,
    in_year,
    join_words,
    rounded_ratio,
    title,
    ts,
)

_Y = DEFAULT_AS_OF.year

RECENT_CLIENTS_SQL = f"""
WITH m AS (SELECT (2 * sum(year(fecha_inscripcion)) + count(*)) // (2 * count(*)) AS m
           FROM deudor WHERE fecha_inscripcion IS NOT NULL),
occ AS (SELECT DISTINCT codigo, nombre FROM catalogo WHERE lista = 'OCUPACION')
SELECT d.numrun, lpad({grouped('d.numrun')}, 11, ' ') || '-' || coalesce(d.dvrun, '') AS rut_cliente,
       {title(join_words('d.pnombre', 'd.appaterno'))} AS nombre_cliente, upper(o.nombre) AS profesion,
       lpad(strftime(d.fecha_inscripcion, '%d-%m-%Y'), 20, ' ') AS fecha_inscripcion, d.direccion
FROM deudor d JOIN occ o ON o.codigo = d.cod_ocupacion CROSS JOIN m
WHERE d.cod_tipo_cliente = 10 AND d.cod_ocupacion IN (13, 18) AND year(d.fecha_inscripcion) > m.m
"""

CREDIT_LIMIT_INCREASE_SQL = f"""
WITH l AS (SELECT max(cupo_disp_compra) AS l FROM tarjeta_deudor WHERE {in_year('fecha_solic_tarjeta', _Y - 1)}),
tipos AS (SELECT DISTINCT codigo, nombre FROM catalogo WHERE lista = 'TIPO_CLIENTE')
SELECT t.nro_tarjeta, lpad(CAST(t.numrun AS VARCHAR) || '-' || upper(coalesce(d.dvrun, '')), 15, ' ') AS rut_cliente,
       {age('d.fecha_nacimiento', DEFAULT_AS_OF)} AS edad,
       lpad('$' || {grouped('t.cupo_disp_compra')}, 16, ' ') AS cupo_disponible_compra,
       upper(c.nombre) AS tipo_cliente
FROM tarjeta_deudor t JOIN deudor d ON d.numrun = t.numrun JOIN tipos c ON c.codigo = d.cod_tipo_cliente
CROSS JOIN l
WHERE t.cupo_disp_compra >= l.l
"""

DEBTOR_ANALYSIS_SQL = f"""
WITH inst AS (SELECT DISTINCT * FROM cuota_tarjetas),
mx AS (SELECT max(media) AS m FROM (
    SELECT nro_tarjeta, avg(valor_cuota) AS media FROM inst
    WHERE nro_tarjeta IN (SELECT nro_tarjeta FROM tarjeta_deudor) GROUP BY nro_tarjeta)),
occ AS (SELECT DISTINCT codigo, nombre FROM catalogo WHERE lista = 'OCUPACION'),
deb AS (SELECT * FROM deudor d WHERE NOT EXISTS (
    SELECT 1 FROM deudor x WHERE x.numrun = d.numrun AND x.cod_ocupacion IN (3, 8, 9))),
r AS (SELECT d.numrun, d.dvrun, d.pnombre, d.appaterno, d.apmaterno, d.fono_contacto, o.nombre,
             t.cupo_disp_compra, i.nro_cuota, i.valor_cuota, i.fecha_venc_cuota
      FROM deb d JOIN occ o ON o.codigo = d.cod_ocupacion JOIN tarjeta_deudor t ON t.numrun = d.numrun
      JOIN inst i ON i.nro_tarjeta = t.nro_tarjeta
      WHERE {in_year('i.fecha_venc_cuota', _Y - 1)}),
g AS (SELECT numrun, dvrun, pnombre, appaterno, apmaterno, fono_contacto, nombre,
             count(DISTINCT nro_cuota) AS tc, sum(valor_cuota) AS s, count(valor_cuota) AS n,
             min(fecha_venc_cuota) AS f, max(cupo_disp_compra) AS cupo
      FROM r GROUP BY numrun, dvrun, pnombre, appaterno, apmaterno, fono_contacto, nombre),
p AS (SELECT *, {rounded_ratio('s', 'n')} AS promedio FROM g)
SELECT numrun, lpad({grouped('numrun')}, 11, ' ') || '-' || coalesce(dvrun, '') AS rut_deudor,
       {title(join_words('pnombre', 'appaterno', 'apmaterno'))} AS nombre_deudor,
       CAST(tc AS BIGINT) AS total_cuotas, promedio, f AS fecha_mas_antigua,
       coalesce(CAST(fono_contacto AS VARCHAR), 'Sin Información') AS telefono, upper(nombre) AS ocupacion,
       CAST(cupo AS BIGINT) AS cupo
FROM p CROSS JOIN mx WHERE promedio < mx.m
"""

CARD_TRANSACTION_ANALYSIS_SQL = f"""
WITH {FIRST_ARRIVAL_TRANSACTIONS},
suc AS (SELECT DISTINCT * FROM sucursal WHERE upper(direccion) LIKE 'A%'),
r AS (SELECT tx.*, s.direccion,
             CASE WHEN monto_total_transaccion BETWEEN 200000 AND 300000 THEN CAST(round(monto_total_transaccion * 1.05) AS BIGINT)
                  WHEN monto_total_transaccion BETWEEN 300001 AND 500000 THEN CAST(round(monto_total_transaccion * 1.07) AS BIGINT)
                  WHEN monto_total_transaccion > 500000 THEN monto_total_transaccion END AS adj
      FROM tx JOIN suc s ON s.id_sucursal = tx.id_sucursal)
SELECT CAST(row_number() OVER (ORDER BY nro_tarjeta, monto_total_transaccion, nro_transaccion, direccion) AS BIGINT)
           AS num_analisis,
       nro_tarjeta, nro_transaccion, total_cuotas_transaccion AS total_cuotas,
       monto_total_transaccion AS monto_total_transa, strftime(fecha_transaccion, '%d/%m/%Y') AS fecha_transaccion,
       {title('direccion')} AS direccion, adj AS monto_reajustado
FROM r WHERE adj IS NOT NULL
"""

TRANSACTION_DEDUP_SQL = f"WITH {FIRST_ARRIVAL_TRANSACTIONS} SELECT * FROM tx"

INSTALMENT_SCHEDULE_CHECK_SQL = f"""
WITH {FIRST_ARRIVAL_TRANSACTIONS},
pn AS (SELECT nro_transaccion, nro_cuota, min(nro_tarjeta) AS tmin, max(nro_tarjeta) AS tmax
       FROM cuota_tarjetas WHERE nro_cuota IS NOT NULL GROUP BY 1, 2),
j AS (SELECT pn.*, tx.nro_tarjeta AS tt, tx.total_cuotas_transaccion AS tot
      FROM pn JOIN tx ON tx.nro_transaccion = pn.nro_transaccion),
per AS (SELECT nro_transaccion, count(*) AS cd,
               count(*) FILTER (WHERE nro_cuota BETWEEN 1 AND tot) AS enr,
               count(*) FILTER (WHERE NOT (nro_cuota BETWEEN 1 AND tot)) AS sob,
               bool_or(tmin IS DISTINCT FROM tt OR tmax IS DISTINCT FROM tt) AS td
        FROM j GROUP BY nro_transaccion),
res AS (SELECT tx.nro_transaccion, tx.total_cuotas_transaccion AS total_cuotas,
               CAST(coalesce(per.cd, 0) AS BIGINT) AS cuotas_distintas,
               CAST(greatest(coalesce(tx.total_cuotas_transaccion, 0), 0) - coalesce(per.enr, 0) AS BIGINT)
                   AS cuotas_faltantes,
               CAST(coalesce(per.sob, 0) AS BIGINT) AS cuotas_sobrantes, coalesce(per.td, false) AS tarjeta_distinta
        FROM tx LEFT JOIN per ON per.nro_transaccion = tx.nro_transaccion)
SELECT * FROM res WHERE cuotas_faltantes > 0 OR cuotas_sobrantes > 0 OR tarjeta_distinta
"""

OUTSTANDING_CARD_DEBT_SQL = f"""
WITH inst AS (SELECT DISTINCT * FROM cuota_tarjetas WHERE fecha_venc_cuota >= {ts(DEFAULT_AS_OF)}),
per AS (SELECT nro_tarjeta, count(*) AS n, sum(valor_cuota) AS s, max(fecha_venc_cuota) AS u FROM inst GROUP BY 1)
SELECT per.nro_tarjeta, t.numrun, CAST(per.n AS BIGINT) AS cuotas_pendientes, CAST(per.s AS BIGINT) AS deuda_pendiente,
       per.u AS ultimo_vencimiento, t.cupo_disp_compra
FROM per LEFT JOIN tarjeta_deudor t ON t.nro_tarjeta = per.nro_tarjeta
"""

BRANCH_MONTHLY_SUMMARY_SQL = f"""
WITH {FIRST_ARRIVAL_TRANSACTIONS},
names AS (SELECT id_sucursal, min(direccion) AS direccion FROM sucursal GROUP BY 1),
g AS (SELECT id_sucursal, date_trunc('month', fecha_transaccion) AS mes, count(*) AS n,
             count(DISTINCT nro_tarjeta) AS tarjetas, sum(monto_total_transaccion) AS monto FROM tx GROUP BY 1, 2)
SELECT g.id_sucursal, CAST(g.mes AS TIMESTAMP) AS mes, names.direccion, CAST(g.n AS BIGINT) AS transacciones,
       CAST(g.tarjetas AS BIGINT) AS tarjetas, CAST(g.monto AS BIGINT) AS monto
FROM g LEFT JOIN names ON names.id_sucursal = g.id_sucursal
"""

INSTALMENTS_DUE_BY_MONTH_SQL = """
WITH inst AS (SELECT DISTINCT * FROM cuota_tarjetas WHERE fecha_venc_cuota IS NOT NULL)
SELECT CAST(date_trunc('month', fecha_venc_cuota) AS TIMESTAMP) AS mes, CAST(count(*) AS BIGINT) AS cuotas,
       CAST(sum(valor_cuota) AS BIGINT) AS monto, CAST(count(DISTINCT nro_tarjeta) AS BIGINT) AS tarjetas,
       CASE WHEN count(valor_cuota) > 0 THEN CAST(sum(valor_cuota) AS DOUBLE) / count(valor_cuota) END AS promedio
FROM inst GROUP BY 1
"""

DEBTOR_PROFILE_SQL = f"""
WITH {FIRST_ARRIVAL_TRANSACTIONS},
compras AS (SELECT nro_tarjeta, count(*) AS n, sum(monto_total_transaccion) AS m FROM tx
            WHERE {in_year('fecha_transaccion', _Y - 1)} GROUP BY 1),
deuda AS (SELECT nro_tarjeta, sum(valor_cuota) AS d FROM (SELECT DISTINCT * FROM cuota_tarjetas)
          WHERE fecha_venc_cuota >= {ts(DEFAULT_AS_OF)} GROUP BY 1),
per AS (SELECT t.numrun, count(*) AS tarjetas, sum(t.cupo_disp_compra) AS cupo, sum(c.n) AS n, sum(c.m) AS m,
               sum(d.d) AS d
        FROM tarjeta_deudor t LEFT JOIN compras c ON c.nro_tarjeta = t.nro_tarjeta
        LEFT JOIN deuda d ON d.nro_tarjeta = t.nro_tarjeta GROUP BY t.numrun)
SELECT x.numrun, CAST(coalesce(per.tarjetas, 0) AS BIGINT) AS tarjetas, CAST(per.cupo AS BIGINT) AS cupo_total,
       CAST(coalesce(per.n, 0) AS BIGINT) AS compras_anio, CAST(coalesce(per.m, 0) AS BIGINT) AS monto_anio,
       CAST(coalesce(per.d, 0) AS BIGINT) AS deuda_por_vencer
FROM deudor x LEFT JOIN per ON per.numrun = x.numrun
"""

HEAVY_HITTER_CARDS_SQL = f"""
WITH {FIRST_ARRIVAL_TRANSACTIONS},
per AS (SELECT nro_tarjeta, count(*) AS n FROM tx GROUP BY 1),
total AS (SELECT count(*) AS n FROM tx)
SELECT per.nro_tarjeta, CAST(per.n AS BIGINT) AS transacciones_aprox FROM per CROSS JOIN total
WHERE per.n >= total.n * 0.001
"""
