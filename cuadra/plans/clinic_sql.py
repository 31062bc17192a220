"""Reference SQL (DuckDB) for the clinic reports at their default
parameters (as of 2025-07-01: last year is 2024)."""

from __future__ import annotations

from cuadra.functions.periods import DEFAULT_AS_OF
from cuadra.plans.duckdb_fragments import (
    CURRENT_VOUCHERS,
    age,
    clock_minutes,
    in_year,
    join_words,
    title,
    zero_run,
)

_Y = DEFAULT_AS_OF.year
_PAID = """
paid AS (SELECT DISTINCT id_bono FROM pagos WHERE id_bono IS NOT NULL),
flagged AS (SELECT cv.*, paid.id_bono IS NOT NULL AS pagado FROM cv LEFT JOIN paid ON paid.id_bono = cv.id_bono)"""

CURRENT_VOUCHERS_SQL = f"WITH {CURRENT_VOUCHERS} SELECT * FROM cv"

REVENUE_BY_PROVIDER_SQL = f"""
WITH {CURRENT_VOUCHERS},
rev AS (SELECT rut_med, sum(costo) AS total FROM cv WHERE {in_year('fecha_bono', _Y - 1)} GROUP BY rut_med),
units AS (SELECT codigo, min(nombre) AS unidad FROM catalogo WHERE lista = 'UNIDAD' GROUP BY codigo)
SELECT r.rut_med,
       ' ' || {zero_run('r.rut_med')} || '-' || coalesce(m.dv_run, '') AS rut_medico,
       upper({join_words('m.pnombre', 'm.apaterno', 'm.amaterno')}) AS nombre_medico,
       CAST(r.total AS BIGINT) AS total_recaudado,
       lpad({title("coalesce(u.unidad, 'Sin unidad')")}, 35, ' ') AS unidad_medica
FROM rev r JOIN medico m ON m.rut_med = r.rut_med LEFT JOIN units u ON u.codigo = m.uni_id
WHERE m.car_id IS NOT NULL AND m.car_id NOT IN (100, 500, 600)
"""

UNPAID_LOSSES_SQL = f"""
WITH {CURRENT_VOUCHERS},
never_paid AS (SELECT * FROM cv WHERE NOT EXISTS (SELECT 1 FROM pagos p WHERE p.id_bono = cv.id_bono)),
esp AS (SELECT DISTINCT codigo, nombre FROM catalogo WHERE lista = 'ESPECIALIDAD')
SELECT upper(e.nombre) AS especialidad, CAST(count(*) AS BIGINT) AS cantidad_bonos,
       CAST(sum(u.costo) AS BIGINT) AS monto_perdida, min(u.fecha_bono) AS fecha_bono,
       CASE WHEN year(max(u.fecha_bono)) >= {_Y - 1} THEN 'COBRABLE' ELSE 'INCOBRABLE' END AS estado_cobro
FROM never_paid u JOIN esp e ON e.codigo = u.esp_id
GROUP BY e.nombre
"""

BUDGET_PROJECTION_SQL = f"""
WITH {CURRENT_VOUCHERS},
prev AS (SELECT pac_run, count(*) AS n FROM cv WHERE {in_year('fecha_bono', _Y - 1)} GROUP BY pac_run),
threshold AS (SELECT CASE WHEN count(*) > 0 THEN (2 * sum(n) + count(*)) // (2 * count(*)) END AS t FROM prev),
cur AS (SELECT pac_run, count(*) AS n, sum(costo) AS s FROM cv WHERE {in_year('fecha_bono', _Y)} GROUP BY pac_run)
SELECT CAST({_Y} AS INTEGER) AS annio_calculo, p.pac_run, p.dv_run, {age('p.fecha_nacimiento', DEFAULT_AS_OF)} AS edad,
       CAST(coalesce(c.n, 0) AS BIGINT) AS cantidad_bonos, CAST(coalesce(c.s, 0) AS BIGINT) AS monto_total_bonos,
       coalesce(upper(s.sistema_salud), 'Sin Sistema') AS sistema_salud
FROM paciente p JOIN salud s ON s.sal_id = p.sal_id LEFT JOIN cur c ON c.pac_run = p.pac_run CROSS JOIN threshold
WHERE upper(trim(s.tipo_sal_id)) NOT IN ('I', 'CP')
  AND coalesce(c.n, 0) <= threshold.t
"""

COST_RECALCULATION_SQL = f"""
WITH {CURRENT_VOUCHERS},
evening AS (SELECT * FROM cv WHERE {in_year('fecha_bono', _Y - 1)} AND {clock_minutes('hr_consulta')} > 1035)
SELECT v.id_bono, v.pac_run,
       upper({join_words('p.apaterno', 'p.amaterno', 'p.pnombre')}) AS nombre_paciente,
       coalesce({title('s.descripcion')}, 'Sin sistema de salud') AS sistema_salud,
       v.costo, v.hr_consulta, v.fecha_bono,
       CASE WHEN v.costo BETWEEN 15000 AND 25000 THEN CAST(round(v.costo * 1.15) AS BIGINT)
            WHEN v.costo > 25000 THEN CAST(round(v.costo * 1.20) AS BIGINT)
            ELSE v.costo END AS reajuste
FROM evening v JOIN paciente p ON p.pac_run = v.pac_run JOIN salud s ON s.sal_id = p.sal_id
WHERE p.sal_id BETWEEN 10 AND 40 OR p.sal_id BETWEEN 50 AND 100
"""

RAISE_BY_ROLE_SQL = f"""
WITH posts AS (SELECT DISTINCT codigo, nombre FROM catalogo WHERE lista = 'CARGO' AND upper(nombre) LIKE '%ATENCIÓN%')
SELECT m.rut_med, lpad(' ' || {zero_run('m.rut_med')}, 15, ' ') || '-' || coalesce(m.dv_run, '') AS rut_medico,
       c.nombre AS cargo, CAST(coalesce(m.sueldo_base, 0) AS BIGINT) AS sueldo_actual,
       CAST(round(coalesce(m.sueldo_base, 0) * 1.15) AS BIGINT) AS sueldo_aumentado
FROM medico m JOIN posts c ON c.codigo = m.car_id
"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH {CURRENT_VOUCHERS},
per AS (SELECT id_bono, count(*) AS n, sum(monto) AS s FROM (SELECT DISTINCT * FROM pagos) GROUP BY id_bono)
SELECT cv.id_bono, cv.costo, CAST(coalesce(per.n, 0) AS BIGINT) AS n_pagos, CAST(coalesce(per.s, 0) AS BIGINT) AS pagado,
       CAST(cv.costo - coalesce(per.s, 0) AS BIGINT) AS saldo,
       CASE WHEN coalesce(per.n, 0) = 0 THEN 'IMPAGO' WHEN cv.costo IS NULL THEN 'SIN COSTO'
            WHEN coalesce(per.s, 0) = cv.costo THEN 'PAGADO' WHEN coalesce(per.s, 0) < cv.costo THEN 'PARCIAL'
            ELSE 'SOBREPAGO' END AS estado
FROM cv LEFT JOIN per ON per.id_bono = cv.id_bono
"""

MONTHLY_REVENUE_BY_SPECIALTY_SQL = f"""
WITH {CURRENT_VOUCHERS},
names AS (SELECT codigo, min(nombre) AS nombre FROM catalogo WHERE lista = 'ESPECIALIDAD' GROUP BY codigo),
g AS (SELECT date_trunc('month', fecha_bono) AS mes, esp_id, count(*) AS bonos, count(DISTINCT pac_run) AS pacientes,
             sum(costo) AS total, count(costo) AS nc FROM cv GROUP BY ALL)
SELECT CAST(g.mes AS TIMESTAMP) AS mes, g.esp_id, n.nombre AS especialidad, CAST(bonos AS BIGINT) AS bonos,
       CAST(pacientes AS BIGINT) AS pacientes, CAST(total AS BIGINT) AS total,
       CAST(CASE WHEN nc > 0 THEN CAST(total AS DOUBLE) / nc END AS DOUBLE) AS costo_medio
FROM g LEFT JOIN names n ON n.codigo = g.esp_id
"""

LATE_VOUCHER_REPORT_SQL = """
WITH r AS (SELECT *, date_diff('second', fecha_bono, fecha_registro) AS lag FROM bono_consulta
           WHERE fecha_bono IS NOT NULL AND fecha_registro IS NOT NULL)
SELECT CAST(date_trunc('month', fecha_registro) AS TIMESTAMP) AS mes, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE lag > 604800) AS BIGINT) AS tardias,
       CAST(max(lag) AS DOUBLE) / 86400.0 AS max_lag_dias,
       CAST(count(*) FILTER (WHERE lag > 604800 AND year(fecha_bono) < year(fecha_registro)) AS BIGINT)
           AS tardias_fuera_de_anio
FROM r GROUP BY 1
"""

PATIENT_ACCOUNT_SUMMARY_SQL = f"""
WITH {CURRENT_VOUCHERS},{_PAID},
per AS (SELECT pac_run, count(*) AS bonos, sum(costo) AS gasto, count(*) FILTER (WHERE NOT pagado) AS impagos,
               sum(costo) FILTER (WHERE NOT pagado) AS monto_impago, min(fecha_bono) AS primera,
               max(fecha_bono) AS ultima
        FROM flagged GROUP BY pac_run)
SELECT p.pac_run, {age('p.fecha_nacimiento', DEFAULT_AS_OF)} AS edad, s.descripcion AS plan, s.sistema_salud AS sistema,
       CAST(coalesce(per.bonos, 0) AS BIGINT) AS bonos, CAST(coalesce(per.gasto, 0) AS BIGINT) AS gasto,
       CAST(coalesce(per.impagos, 0) AS BIGINT) AS impagos, CAST(coalesce(per.monto_impago, 0) AS BIGINT) AS monto_impago,
       per.primera, per.ultima
FROM paciente p LEFT JOIN salud s ON s.sal_id = p.sal_id LEFT JOIN per ON per.pac_run = p.pac_run
"""

UNPAID_RATE_BY_YEAR_SQL = f"""
WITH {CURRENT_VOUCHERS},{_PAID}
SELECT CAST(year(fecha_bono) AS INTEGER) AS anio, esp_id, CAST(count(*) AS BIGINT) AS bonos,
       CAST(count(*) FILTER (WHERE NOT pagado) AS BIGINT) AS impagos,
       CAST(count(*) FILTER (WHERE NOT pagado) AS DOUBLE) / count(*) AS tasa_impago,
       CAST(coalesce(sum(costo) FILTER (WHERE NOT pagado), 0) AS BIGINT) AS monto_impago
FROM flagged GROUP BY 1, 2
"""

PATIENT_VISIT_FREQUENCY_SQL = f"""
WITH {CURRENT_VOUCHERS},
pp AS (SELECT year(fecha_bono) AS anio, pac_run, count(*) AS c FROM cv GROUP BY 1, 2),
d AS (SELECT anio, c, count(*) AS pacientes FROM pp GROUP BY 1, 2),
y AS (SELECT anio, CAST(sum(c) AS DOUBLE) / count(*) AS media FROM pp GROUP BY 1)
SELECT CAST(d.anio AS INTEGER) AS anio, CAST(d.c AS BIGINT) AS bonos_por_paciente, CAST(d.pacientes AS BIGINT) AS pacientes,
       y.media AS media_anual
FROM d JOIN y ON y.anio = d.anio
"""

VISITS_BY_HOUR_SQL = f"""
WITH {CURRENT_VOUCHERS},
x AS (SELECT esp_id, {clock_minutes('hr_consulta')} AS minutos FROM cv)
SELECT esp_id, CAST(minutos // 60 AS INTEGER) AS hora, CAST(count(*) AS BIGINT) AS bonos,
       CAST(count(*) FILTER (WHERE minutos > 1035) AS BIGINT) AS despues_1715
FROM x GROUP BY 1, 2
"""

TOP_DOCTORS_BY_REVENUE_SQL = f"""
WITH {CURRENT_VOUCHERS},
r AS (SELECT rut_med, sum(costo) AS total, count(*) AS bonos FROM cv
      WHERE {in_year('fecha_bono', _Y - 1)} AND costo IS NOT NULL GROUP BY rut_med),
g AS (SELECT sum(total) AS gt FROM r),
k AS (SELECT *, row_number() OVER (ORDER BY total DESC, rut_med ASC NULLS FIRST) AS puesto FROM r)
SELECT CAST(k.puesto AS INTEGER) AS puesto, k.rut_med, m.apaterno, CAST(k.total AS BIGINT) AS total,
       CAST(k.bonos AS BIGINT) AS bonos, CAST(k.total AS DOUBLE) / CAST(g.gt AS DOUBLE) AS participacion
FROM k CROSS JOIN g LEFT JOIN medico m ON m.rut_med = k.rut_med
WHERE k.puesto <= 10
"""

_METHOD = ("translate(upper(trim(p.medio_pago)), 'ÁÉÍÓÚÀÈÌÒÙÄËÏÖÜÂÊÎÔÛ', 'AEIOUAEIOUAEIOUAEIOU')")

PAYMENT_DELAY_BY_METHOD_SQL = f"""
WITH {CURRENT_VOUCHERS},
first AS (SELECT * FROM (
    SELECT p.*, row_number() OVER (PARTITION BY id_bono ORDER BY fecha_pago ASC NULLS LAST, id_pago ASC NULLS LAST,
                                   medio_pago ASC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM pagos WHERE id_bono IS NOT NULL) p) WHERE rn = 1),
r AS (SELECT cv.fecha_bono,
             CAST(CASE {_METHOD.replace('p.', 'f.')} WHEN 'EFECTIVO' THEN 1 WHEN 'DEBITO' THEN 2
                  WHEN 'TARJETA CREDITO' THEN 3 END AS INTEGER) AS id_metodo_pago,
             (epoch(f.fecha_pago) - epoch(cv.fecha_bono)) / 86400.0 AS dias
      FROM cv JOIN first f ON f.id_bono = cv.id_bono)
SELECT CAST(date_trunc('month', fecha_bono) AS TIMESTAMP) AS mes, id_metodo_pago,
       CAST(count(*) AS BIGINT) AS bonos_pagados, avg(dias) AS dias_promedio, max(dias) AS dias_max,
       CAST(count(*) FILTER (WHERE dias <= 30) AS BIGINT) AS pagados_30_dias
FROM r GROUP BY 1, 2
"""

DOCTOR_WORKLOAD_BY_UNIT_SQL = f"""
WITH {CURRENT_VOUCHERS},
units AS (SELECT codigo, min(nombre) AS unidad FROM catalogo WHERE lista = 'UNIDAD' GROUP BY codigo),
r AS (SELECT cv.*, m.uni_id FROM cv LEFT JOIN medico m ON m.rut_med = cv.rut_med),
g AS (SELECT uni_id, date_trunc('month', fecha_bono) AS mes, count(DISTINCT rut_med) AS medicos, count(*) AS bonos,
             count(DISTINCT pac_run) AS pacientes, sum(costo) AS total FROM r GROUP BY 1, 2)
SELECT g.uni_id, u.unidad, CAST(g.mes AS TIMESTAMP) AS mes, CAST(medicos AS BIGINT) AS medicos,
       CAST(bonos AS BIGINT) AS bonos, CAST(pacientes AS BIGINT) AS pacientes, CAST(total AS BIGINT) AS total
FROM g LEFT JOIN units u ON u.codigo = g.uni_id
"""

VOUCHER_CORRECTION_REPORT_SQL = """
WITH v AS (SELECT DISTINCT * FROM bono_consulta WHERE id_bono IS NOT NULL AND fecha_registro IS NOT NULL),
r AS (SELECT fecha_registro, costo, esp_id,
             row_number() OVER w AS version, lag(costo) OVER w AS costo_previo, lag(esp_id) OVER w AS esp_previa
      FROM v
      WINDOW w AS (PARTITION BY id_bono ORDER BY fecha_registro ASC, costo ASC NULLS FIRST, pac_run ASC NULLS FIRST,
                   rut_med ASC NULLS FIRST, esp_id ASC NULLS FIRST, fecha_bono ASC NULLS FIRST,
                   hr_consulta ASC NULLS FIRST))
SELECT CAST(date_trunc('month', fecha_registro) AS TIMESTAMP) AS mes, CAST(count(*) AS BIGINT) AS versiones_posteriores,
       CAST(count(*) FILTER (WHERE costo IS DISTINCT FROM costo_previo OR esp_id IS DISTINCT FROM esp_previa) AS BIGINT)
           AS correcciones,
       CAST(count(*) FILTER (WHERE costo IS DISTINCT FROM costo_previo) AS BIGINT) AS cambios_costo,
       CAST(count(*) FILTER (WHERE esp_id IS DISTINCT FROM esp_previa) AS BIGINT) AS cambios_especialidad,
       CAST(coalesce(sum(costo - costo_previo), 0) AS BIGINT) AS delta_costo
FROM r WHERE version > 1 GROUP BY 1
"""
