"""Reference SQL (DuckDB) for the published names."""

PUBLISHED_NAMES_SQL = """
SELECT 'syn_bc' AS nombre, 'bono_consulta' AS tabla, count(*) AS filas FROM bono_consulta
UNION ALL SELECT 'syn_pgs', 'pagos', count(*) FROM pagos
UNION ALL SELECT 'syn_pac', 'paciente', count(*) FROM paciente
UNION ALL SELECT 'syn_med', 'medico', count(*) FROM medico
UNION ALL SELECT 'syn_sld', 'salud', count(*) FROM salud
UNION ALL SELECT 'trans_tarj_d', 'transaccion_tarjeta_deudor', count(*) FROM transaccion_tarjeta_deudor
UNION ALL SELECT n.nombre, 'catalogo', count(c.lista) FROM
    (VALUES ('syn_em', 'ESPECIALIDAD'), ('syn_uc', 'UNIDAD'), ('syn_crg', 'CARGO'), ('ocupacion', 'OCUPACION')) n(nombre, lista)
    LEFT JOIN (SELECT DISTINCT lista, codigo, nombre FROM catalogo) c ON c.lista = n.lista
    GROUP BY n.nombre
"""
