"""Reference SQL (DuckDB) for the invoice reports (as of 2025-07-01)."""

from __future__ import annotations

from cuadra.functions.formats import SPANISH_MONTHS
from cuadra.functions.periods import DEFAULT_AS_OF
from cuadra.plans.duckdb_fragments import in_year, money

_Y = DEFAULT_AS_OF.year
_MONTH_NAME = "CASE month(fecha) " + " ".join(
    f"WHEN {i} THEN '{name}'" for i, name in enumerate(SPANISH_MONTHS, start=1)
) + " END"
_BAND = ("CASE WHEN neto BETWEEN 0 AND 50000 THEN 'BAJO' WHEN neto BETWEEN 50001 AND 100000 THEN 'MEDIO' "
         "ELSE 'ALTO' END")
_FORM = ("CASE codpago WHEN 1 THEN 'EFECTIVO' WHEN 2 THEN 'TARJETA DEBITO' WHEN 3 THEN 'TARJETA CREDITO' "
         "ELSE 'CHEQUE' END")
_RUT = "^([0-9]{1,8})-?([0-9Kk])$"

INVOICE_ANALYSIS_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM factura WHERE {in_year('fecha', _Y - 1)})
SELECT numfactura, fecha,
       strftime(fecha, '%d') || ' DE ' || rpad({_MONTH_NAME}, 10, ' ') || ' ' || strftime(fecha, '%Y') AS fecha_emision,
       lpad(rutcliente, 10, '0') AS rut_cliente,
       {money('neto')} AS monto_neto, {money('iva')} AS monto_iva, {money('total')} AS total_factura,
       {_BAND} AS categoria, {_FORM} AS forma_pago
FROM f
"""

INVOICE_RUT_PARSE_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM factura),
c AS (SELECT *, regexp_replace(rutcliente, '[\\s.]', '', 'g') AS x FROM f)
SELECT numfactura, rutcliente,
       CASE WHEN regexp_matches(x, '{_RUT}') THEN CAST(regexp_extract(x, '{_RUT}', 1) AS BIGINT) END AS rut_num,
       CASE WHEN regexp_matches(x, '{_RUT}') THEN upper(regexp_extract(x, '{_RUT}', 2)) END AS rut_dv
FROM c
"""

INVOICE_TOTAL_CHECK_SQL = """
SELECT numfactura, neto, iva, total, total - (neto + iva) AS diferencia,
       CASE WHEN neto IS NULL OR iva IS NULL OR total IS NULL THEN 'MONTO_NULO' ELSE 'TOTAL_DISTINTO' END AS regla
FROM (SELECT DISTINCT * FROM factura)
WHERE neto IS NULL OR iva IS NULL OR total IS NULL OR total <> neto + iva
"""

INVOICE_MONTHLY_SUMMARY_SQL = f"""
SELECT CAST(date_trunc('month', fecha) AS TIMESTAMP) AS mes, {_BAND} AS categoria, {_FORM} AS forma_pago,
       CAST(count(*) AS BIGINT) AS facturas, CAST(sum(neto) AS BIGINT) AS neto, CAST(sum(iva) AS BIGINT) AS iva,
       CAST(sum(total) AS BIGINT) AS total
FROM (SELECT DISTINCT * FROM factura WHERE fecha IS NOT NULL)
GROUP BY 1, 2, 3
"""
