"""SQL text fragments (DuckDB dialect) shared by the reference SQL of the
reports. The reference SQL states each report's result independently of
the Spark plan; tests compare the two."""

from __future__ import annotations

from datetime import datetime

WORD_OR_GAP = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"


def title(expr: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({expr}, '{WORD_OR_GAP}'), "
        f"lambda t: upper(t[1]) || lower(t[2:])), '')"
    )


def grouped(expr: str) -> str:
    return f"replace(format('{{:,}}', {expr}), ',', '.')"


def zero_run(expr: str) -> str:
    padded = f"lpad(CAST({expr} AS VARCHAR), 8, '0')"
    return (
        f"(CASE WHEN {expr} BETWEEN 0 AND 99999999 THEN substr({padded}, 1, 2) || '.' || substr({padded}, 3, 3) "
        f"|| '.' || substr({padded}, 6, 3) ELSE {grouped(expr)} END)"
    )


def money(expr: str, width: int = 11, max_abs: int = 9_999_999) -> str:
    body = f"(CASE WHEN {expr} < 0 THEN '-' ELSE '' END) || '$' || {grouped(f'abs({expr})')}"
    return (
        f"(CASE WHEN {expr} IS NULL THEN NULL WHEN abs({expr}) > {max_abs} THEN '{'#' * width}' "
        f"ELSE lpad({body}, {width}, ' ') END)"
    )


def ts(value: datetime) -> str:
    return f"TIMESTAMP '{value:%Y-%m-%d %H:%M:%S}'"


def in_year(expr: str, year: int) -> str:
    return f"({expr} >= TIMESTAMP '{year}-01-01 00:00:00' AND {expr} < TIMESTAMP '{year + 1}-01-01 00:00:00')"


def months_between(earlier: str, later: str) -> str:
    """Months from ``earlier`` to ``later``, counted by the
    reports' month rule: whole when the days match or both are month ends, otherwise with
    the day-and-time remainder over 31-day months."""
    a, b = earlier, later
    whole = f"((year({b}) - year({a})) * 12 + (month({b}) - month({a})))"
    seconds_a = f"(epoch({a}) - epoch(date_trunc('day', {a})))"
    seconds_b = f"(epoch({b}) - epoch(date_trunc('day', {b})))"
    return (
        f"(CASE WHEN day({a}) = day({b}) OR (CAST({a} AS DATE) = last_day(CAST({a} AS DATE)) "
        f"AND CAST({b} AS DATE) = last_day(CAST({b} AS DATE))) THEN {whole} "
        f"ELSE {whole} + ((day({b}) - day({a})) * 86400 + {seconds_b} - {seconds_a}) / (31.0 * 86400) END)"
    )


def age(born: str, as_of: datetime) -> str:
    return f"CAST(ceil({months_between(born, ts(as_of))} / 12) AS INTEGER)"


def rounded_ratio(total: str, count: str) -> str:
    """``total / count`` rounded half away from zero, in integers."""
    return (
        f"(CASE WHEN {count} > 0 THEN CAST(sign({total}) * ((2 * abs({total}) + {count}) // (2 * {count})) AS BIGINT) END)"
    )


def clock_minutes(expr: str) -> str:
    text = f"trim({expr})"
    hour = f"TRY_CAST(split_part({text}, ':', 1) AS INTEGER)"
    minute = f"TRY_CAST(split_part({text}, ':', 2) AS INTEGER)"
    return (
        f"(CASE WHEN regexp_full_match({text}, '[0-9]{{1,2}}:[0-9]{{2}}') AND {hour} <= 23 AND {minute} <= 59 "
        f"THEN {hour} * 60 + {minute} END)"
    )


def join_words(*exprs: str) -> str:
    return " || ' ' || ".join(f"coalesce({e}, '')" for e in exprs)


CURRENT_VOUCHERS = """
cv AS (
    SELECT id_bono, pac_run, rut_med, esp_id, costo, fecha_bono, hr_consulta, fecha_registro FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id_bono
            ORDER BY fecha_registro DESC, costo DESC NULLS LAST, pac_run DESC NULLS LAST, rut_med DESC NULLS LAST,
                     esp_id DESC NULLS LAST, fecha_bono DESC NULLS LAST, hr_consulta DESC NULLS LAST) AS rn
        FROM bono_consulta WHERE id_bono IS NOT NULL AND fecha_registro IS NOT NULL)
    WHERE rn = 1)"""

FIRST_ARRIVAL_TRANSACTIONS = """
tx AS (
    SELECT nro_transaccion, nro_tarjeta, fecha_transaccion, id_sucursal, monto_total_transaccion,
           total_cuotas_transaccion, fecha_carga FROM (
        SELECT *, row_number() OVER (
            PARTITION BY nro_transaccion
            ORDER BY fecha_carga ASC NULLS LAST, nro_tarjeta DESC NULLS LAST, fecha_transaccion DESC NULLS LAST,
                     id_sucursal DESC NULLS LAST, monto_total_transaccion DESC NULLS LAST,
                     total_cuotas_transaccion DESC NULLS LAST) AS rn
        FROM transaccion_tarjeta_deudor WHERE nro_transaccion IS NOT NULL)
    WHERE rn = 1)"""
