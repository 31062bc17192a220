"""Column functions on small literal inputs, including the edge cases of the
display formats."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cuadra.functions import (
    after_first,
    age_years,
    clock_minutes,
    grouped,
    join_words,
    money,
    rounded_ratio,
    spanish_long_date,
    title_case,
    ts_lit,
    zero_filled_run,
)


def one_column(spark, values, kind):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


def evaluate(spark, values, kind, expr):
    return [r[0] for r in one_column(spark, values, kind).select(expr(F.col("x"))).collect()]


def test_money_mask(spark):
    got = evaluate(spark, [Decimal("4321.5"), Decimal("0"), Decimal("-12.5"), Decimal("9999999.5"), None],
                   "decimal(12,1)", money)
    assert got == ["     $4.322", "         $0", "       -$13", "#" * 11, None]


def test_run_formats(spark):
    assert evaluate(spark, [7654321], "bigint", lambda c: F.concat(F.lit(" "), zero_filled_run(c))) == [" 07.654.321"]
    assert evaluate(spark, [7654321], "bigint", lambda c: F.lpad(grouped(c), 11, " ")) == ["  7.654.321"]


def test_concatenation_keeps_separators(spark):
    # Made-up name parts.
    df = spark.createDataFrame([("Ana", None, "Paz")], "a string, b string, c string")
    assert df.select(join_words("a", "b", "c")).first()[0] == "Ana  Paz"


def test_title_case_breaks_at_any_non_alphanumeric(spark):
    # Made-up names.
    got = evaluate(spark, ["ana-maría o'neil", "JOSÉ  ñuñoa", "", None], "string", title_case)
    assert got == ["Ana-María O'Neil", "José  Ñuñoa", "", None]


def test_email_domain(spark):
    # Made-up e-mail addresses.
    got = evaluate(spark, ["a@b.cl", "abc", "a@", None], "string",
                   lambda c: F.when(c.isNull(), F.lit("Correo no registrado")).otherwise(after_first(c, "@")))
    assert got == ["b.cl", "abc", None, "Correo no registrado"]


def test_spanish_long_date(spark):
    assert evaluate(spark, [datetime(2024, 5, 3)], "timestamp_ntz", spanish_long_date) == ["03 DE MAYO       2024"]


@pytest.mark.parametrize("as_of,age", [(datetime(2020, 6, 30), 20), (datetime(2020, 7, 1), 21)])
def test_age_is_ceiling_of_years(spark, as_of, age):
    assert evaluate(spark, [datetime(2000, 6, 30)], "timestamp_ntz", lambda c: age_years(ts_lit(as_of), c)) == [age]


def test_clock_times(spark):
    got = evaluate(spark, ["9:05", "09:05", " 09:05 ", "17:15", "17:16", "24:10", "7.45", "", None], "string",
                   clock_minutes)
    assert got == [545, 545, 545, 1035, 1036, None, None, None, None]


def test_rounded_ratio_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (7, 3), (1, 0)], "s bigint, n bigint")
    assert [r[0] for r in df.select(rounded_ratio(F.col("s"), F.col("n"))).collect()] == [3, -3, 2, None]


def test_periods_ignore_daylight_saving(spark):
    from cuadra.functions import day_start, elapsed_days, hour_start, month_start

    # 2020-09-06 00:00 does not exist in the test session's zone (clocks jump
    # to 01:00); zone-less values must still behave as plain calendar values.
    df = spark.createDataFrame([(datetime(2020, 9, 6, 0, 30), datetime(2020, 9, 7, 0, 30))], "a timestamp_ntz, b timestamp_ntz")
    row = df.select(elapsed_days("b", "a"), day_start("a"), hour_start("a"), month_start("a")).first()
    assert row[0] == 1.0
    assert row[1] == datetime(2020, 9, 6) and row[2] == datetime(2020, 9, 6) and row[3] == datetime(2020, 9, 1)


def test_plain_and_fixed_point_masks(spark):
    from cuadra.functions import fixed_decimal, number

    got = evaluate(spark, [Decimal("4321.5"), Decimal("-7"), Decimal("10000"), None], "decimal(12,1)", lambda c: number(c, 4))
    assert got == [" 4.322", "    -7", "######", None]
    got = evaluate(spark, [Decimal("0.5"), Decimal("12.345"), Decimal("-1.005"), Decimal("10000")], "decimal(12,4)",
                   fixed_decimal)
    assert got == ["    0,50", "   12,35", "   -1,01", "########"]


def test_spanish_short_date(spark):
    from cuadra.functions import spanish_short_date

    assert evaluate(spark, [datetime(2024, 5, 3), datetime(2024, 12, 31)], "timestamp_ntz", spanish_short_date) == [
        "03.may.2024", "31.dic.2024"]
