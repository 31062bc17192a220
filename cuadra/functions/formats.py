"""Display formats of the reports: amounts, national ids (RUT) and dates.

The reports print fixed-width text the way classic number and date masks
do. Spark's ``to_char`` differs (it blanks zero, drops the
sign and prints ``#`` instead of rounding), so each mask is assembled from
``round``, ``format_number``, ``translate`` and ``lpad``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadra.functions.text import col_

# Spanish month names, January to December, as printed in long dates.
SPANISH_MONTHS = [
    "ENERO", "FEBRERO", "MARZO", "ABRIL", "MAYO", "JUNIO",
    "JULIO", "AGOSTO", "SEPTIEMBRE", "OCTUBRE", "NOVIEMBRE", "DICIEMBRE",
]


# Spanish month abbreviations, January to December, as printed in short dates.
SPANISH_MONTH_ABBREVIATIONS = ["ene", "feb", "mar", "abr", "may", "jun", "jul", "ago", "sep", "oct", "nov", "dic"]


def grouped(n: Column | str, sep: str = ".") -> Column:
    """Integer digits grouped in threes: ``1234000`` gives ``1.234.000``."""
    text = F.format_number(col_(n), 0)
    return F.translate(text, ",", sep) if sep != "," else text


def zero_filled_run(n: Column | str) -> Column:
    """A run number as at least 8 digits with leading zeros, grouped by dots:
    ``7654321`` gives ``07.654.321``."""
    text = F.call_function("format_number", col_(n), F.lit("00,000,000"))
    return F.translate(text, ",", ".")


def run_with_dv(n: Column | str, dv: Column | str, width: int | None = None) -> Column:
    """``12.345.678-9``: grouped run, optionally blank-padded to ``width``,
    then ``-`` and the check character."""
    body = grouped(n)
    if width:
        body = F.lpad(body, width, " ")
    return F.concat(body, F.lit("-"), col_(dv))


def round_half_away(x: Column | str, scale: int = 0) -> Column:
    """Round half away from zero (Spark's ``round`` on decimals)."""
    return F.round(col_(x), scale)


def money(
    x: Column | str,
    width: int = 11,
    max_abs: int = 9_999_999,
    sep: str = ".",
    symbol: str = "$",
) -> Column:
    """Right-aligned amount: sign, ``$``, grouped digits, rounded half away
    from zero. ``4321.5`` gives ``     $4.322``, ``-12.5`` gives ``       -$13``.
    An absolute value above ``max_abs`` fills the width with ``#``; NULL
    stays NULL."""
    x = col_(x)
    whole = F.round(x.cast("decimal(38,6)"), 0).cast("decimal(38,0)")
    text = F.concat(
        F.when(whole < 0, F.lit("-")).otherwise(F.lit("")),
        F.lit(symbol),
        grouped(F.abs(whole), sep),
    )
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.abs(whole) > max_abs, F.lit("#" * width))
        .otherwise(F.lpad(text, width, " "))
    )


def number(x: Column | str, digits: int, sep: str = ".") -> Column:
    """Right-aligned grouped integer (mask ``9,999`` for ``digits=4``):
    rounded half away from zero, a sign position, ``#`` fill on overflow."""
    x = col_(x)
    whole = F.round(x.cast("decimal(38,6)"), 0).cast("decimal(38,0)")
    width = digits + (digits - 1) // 3 + 1
    text = F.concat(F.when(whole < 0, F.lit("-")).otherwise(F.lit("")), grouped(F.abs(whole), sep))
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.abs(whole) > 10**digits - 1, F.lit("#" * width))
        .otherwise(F.lpad(text, width, " "))
    )


def fixed_decimal(x: Column | str, int_digits: int = 4, scale: int = 2, point: str = ",") -> Column:
    """Right-aligned fixed-point number (mask ``9990.00``): at least one
    integer digit, ``scale`` decimals rounded half away from zero, a sign
    position, ``#`` fill on overflow. ``0.5`` gives ``    0,50``."""
    x = col_(x)
    rounded = F.round(x.cast("decimal(38,10)"), scale)
    width = int_digits + scale + 2
    digits = F.abs(rounded).cast(f"decimal(38,{scale})").cast("string")
    text = F.concat(F.when(rounded < 0, F.lit("-")).otherwise(F.lit("")), F.translate(digits, ".", point))
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.abs(rounded) >= 10**int_digits, F.lit("#" * width))
        .otherwise(F.lpad(text, width, " "))
    )


def spanish_short_date(d: Column | str) -> Column:
    """``03.may.2024``: day, lower-case Spanish month abbreviation, year."""
    d = col_(d)
    months = F.array(*[F.lit(m) for m in SPANISH_MONTH_ABBREVIATIONS])
    return F.concat_ws(".", F.date_format(d, "dd"), F.element_at(months, F.month(d)), F.date_format(d, "yyyy"))


def day_month_year(d: Column | str, sep: str = "-", year_digits: int = 4) -> Column:
    """``DD-MM-YYYY`` (or another separator, or a two-digit year)."""
    year = "yyyy" if year_digits == 4 else "yy"
    return F.date_format(col_(d), f"dd{sep}MM{sep}{year}")


def spanish_long_date(d: Column | str) -> Column:
    """``03 DE MAYO       2024``: day, ``DE``, month name padded to 10, year."""
    d = col_(d)
    months = F.array(*[F.lit(m) for m in SPANISH_MONTHS])
    return F.concat(
        F.date_format(d, "dd"),
        F.lit(" DE "),
        F.rpad(F.element_at(months, F.month(d)), 10, " "),
        F.lit(" "),
        F.date_format(d, "yyyy"),
    )


def month_start(d: Column | str) -> Column:
    """First instant of the calendar month, keeping the zone-less type."""
    return F.trunc(F.to_date(col_(d)), "month").cast("timestamp_ntz")


def day_start(d: Column | str) -> Column:
    """The day's first instant (through a date, so no time zone applies)."""
    return F.to_date(col_(d)).cast("timestamp_ntz")


def hour_start(d: Column | str) -> Column:
    """The first instant of the hour."""
    return day_start(d) + F.make_dt_interval(hours=F.hour(col_(d)))


def parse_day_month_year(text: Column | str, sep: str = "-") -> Column:
    """Text ``D-M-YYYY`` (one or two digits for day and month) to a
    zone-less timestamp at midnight; NULL when it does not parse."""
    return F.try_to_date(col_(text), f"d{sep}M{sep}yyyy").cast("timestamp_ntz")
