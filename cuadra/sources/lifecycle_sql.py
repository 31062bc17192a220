"""Reference SQL (DuckDB) for the table lifecycle jobs."""

SEED_CATALOG_ROWS_SQL = """
SELECT lista, codigo, nombre FROM catalogo
UNION ALL
SELECT * FROM (VALUES ('ESPECIALIDAD', 19::BIGINT, 'Geriatría'), ('ESPECIALIDAD', 20::BIGINT, 'Infectología'),
                      ('CARGO', 220::BIGINT, NULL)) AS seed(lista, codigo, nombre)
"""

ADD_COLUMNS_SQL = """
SELECT *, CAST(NULL AS VARCHAR) AS calle, CAST(NULL AS INTEGER) AS numero, CAST(NULL AS BIGINT) AS id_comuna
FROM paciente
"""

_KEY = "translate(upper(trim(medio_pago)), 'ÁÉÍÓÚÀÈÌÒÙÄËÏÖÜÂÊÎÔÛ', 'AEIOUAEIOUAEIOUAEIOU')"

DROP_COLUMNS_SQL = f"""
SELECT id_pago, id_bono, fecha_pago, monto,
       CAST(CASE {_KEY} WHEN 'EFECTIVO' THEN 1 WHEN 'DEBITO' THEN 2 WHEN 'TARJETA CREDITO' THEN 3 END AS INTEGER)
           AS id_metodo_pago
FROM pagos
"""

CLUSTERED_LAYOUT_SQL = """
SELECT t.*, upper(s.direccion) AS direccion_mayus
FROM transaccion_tarjeta_deudor t
LEFT JOIN (SELECT id_sucursal, min(direccion) AS direccion FROM sucursal GROUP BY 1) s ON s.id_sucursal = t.id_sucursal
"""
