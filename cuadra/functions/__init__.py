"""Column expressions shared by the reports (text, formats, periods)."""

from cuadra.functions.formats import (
    SPANISH_MONTH_ABBREVIATIONS,
    SPANISH_MONTHS,
    day_month_year,
    day_start,
    fixed_decimal,
    grouped,
    hour_start,
    money,
    month_start,
    number,
    parse_day_month_year,
    round_half_away,
    run_with_dv,
    spanish_long_date,
    spanish_short_date,
    zero_filled_run,
)
from cuadra.functions.periods import (
    DEFAULT_AS_OF,
    age_years,
    as_datetime,
    clock_hour,
    clock_minutes,
    elapsed_days,
    epoch_micros,
    epoch_seconds,
    in_year,
    is_clock,
    months_between,
    rounded_ratio,
    ts_lit,
    whole_years,
    year_range,
)
from cuadra.functions.text import after_first, empty_as_null, join_words, title_case

__all__ = [
    "SPANISH_MONTHS", "SPANISH_MONTH_ABBREVIATIONS", "fixed_decimal", "number", "spanish_short_date", "DEFAULT_AS_OF", "after_first", "age_years", "as_datetime", "clock_hour",
    "clock_minutes", "day_month_year", "day_start", "elapsed_days", "epoch_micros", "epoch_seconds", "hour_start", "empty_as_null", "grouped",
    "in_year", "is_clock", "join_words", "money", "month_start", "months_between", "parse_day_month_year",
    "round_half_away", "rounded_ratio", "run_with_dv", "spanish_long_date", "title_case",
    "ts_lit", "whole_years", "year_range", "zero_filled_run",
]
