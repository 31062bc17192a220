"""Reporting periods, elapsed time and clock times.

Period filters are always emitted as half-open ranges of literal timestamps
(``start <= d < end``): Parquet can push those into the scan, while
``year(d) = y`` only pushes ``IsNotNull``.

All timestamps are zone-less, and every expression here stays zone-less:
differences and truncation are computed from date and clock fields, never
through the session's time zone (where a daylight-saving change would
shorten a day or move a midnight).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadra.functions.text import col_

DEFAULT_AS_OF = datetime(2025, 7, 1)
EPOCH = datetime(1970, 1, 1)

_CLOCK = r"^([0-9]{1,2}):([0-9]{2})$"


def as_datetime(value: datetime | str | None) -> datetime:
    """Accept a datetime or an ISO text; ``None`` means the default date."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, datetime):
        return value
    return datetime.fromisoformat(str(value))


def ts_lit(value: datetime) -> Column:
    """A zone-less timestamp literal (folds to a constant, so it pushes down)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def year_range(year: int) -> tuple[datetime, datetime]:
    return datetime(year, 1, 1), datetime(year + 1, 1, 1)


def in_year(c: Column | str, year: int) -> Column:
    """``c`` falls in calendar ``year`` (a half-open literal range)."""
    start, end = year_range(year)
    c = col_(c)
    return (c >= ts_lit(start)) & (c < ts_lit(end))


def months_between(later: Column | str, earlier: Column | str) -> Column:
    """Months from ``earlier`` to ``later``: whole when the days of month
    match or both are month ends, otherwise the day-and-time remainder
    counts over 31-day months. Unrounded."""
    return F.months_between(col_(later), col_(earlier), False)


def age_years(as_of: Column, born: Column | str) -> Column:
    """Age as the ceiling of months between over 12 (the age at the next
    birthday unless today is the birthday)."""
    return F.ceil(months_between(as_of, born) / 12).cast("int")


def whole_years(later: Column | str, earlier: Column | str) -> Column:
    """Completed years: floor of months between over 12."""
    return F.floor(months_between(later, earlier) / 12).cast("int")


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp, from its
    date and clock fields (``timestamp_diff`` would pass through the session
    zone and lose an hour at a daylight-saving gap)."""
    c = col_(c)
    days = F.datediff(F.to_date(c), F.lit(EPOCH.date()))
    seconds = F.date_part(F.lit("SECOND"), c)
    return (
        days.cast("bigint") * F.lit(86_400_000_000)
        + F.hour(c).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(c).cast("bigint") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )


def micros_between(earlier: Column | str, later: Column | str) -> Column:
    return epoch_micros(later) - epoch_micros(earlier)


def epoch_seconds(c: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00 (floor)."""
    return F.floor(epoch_micros(c) / F.lit(1_000_000))


def elapsed_days(later: Column | str, earlier: Column | str) -> Column:
    """Fractional days between two timestamps, as a double."""
    return micros_between(earlier, later) / F.lit(86_400_000_000.0)


def clock_minutes(text: Column | str) -> Column:
    """Minutes after midnight of a clock time typed as ``H:MM`` or ``HH:MM``
    (surrounding blanks ignored; hour 0-23, minute 0-59); NULL otherwise.
    ``'9:05'``, ``'09:05'`` and ``' 09:05 '`` all read as 545."""
    t = F.trim(col_(text))
    ok = t.rlike(_CLOCK)
    hour = F.regexp_extract(t, _CLOCK, 1).cast("int")
    minute = F.regexp_extract(t, _CLOCK, 2).cast("int")
    valid = ok & (hour <= 23) & (minute <= 59)
    return F.when(valid, hour * 60 + minute)


def clock_hour(text: Column | str) -> Column:
    minutes = clock_minutes(text)
    return F.floor(minutes / 60).cast("int")


def is_clock(text: Column | str) -> Column:
    return clock_minutes(text).isNotNull()


def rounded_ratio(total: Column, count: Column) -> Column:
    """``total / count`` rounded half away from zero, in exact integer
    arithmetic (no floating point at the .5 boundary)."""
    t = total.cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    magnitude = F.floor((F.abs(t) * 2 + n) / (n * 2))
    return F.when(n > 0, (F.signum(t) * magnitude).cast("bigint"))
