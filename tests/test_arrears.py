"""Card arrears and their moves against reference SQL and the laws between them."""

import pytest
from pyspark.sql import functions as F

from cuadra.plans import arrears, arrears_sql
from tests.conftest import assert_matches_sql

CASES = [
    (arrears.card_arrears_job, arrears_sql.CARD_ARREARS_SQL),
    (arrears.arrears_roll_rates_job, arrears_sql.ARREARS_ROLL_RATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, source), sql, source)


@pytest.mark.parametrize("as_of", ["2024-03-01", "2023-11-17 13:30:00"])
def test_last_stages_are_those_of_the_card_report(spark, sf_mid, as_of):
    """Both reports agree on how many cards are in each stage at a month start."""
    moves = arrears.arrears_roll_rates_job(spark, sf_mid, as_of)
    last = moves.where(F.col("mes") == moves.agg(F.max("mes")).scalar()).groupBy("hacia").agg(F.sum("tarjetas")).collect()
    start = as_of[:8] + "01"
    now = arrears.card_arrears_job(spark, sf_mid, start)
    stages = dict(now.groupBy(arrears.stage(F.col("dias_mora"))).count().collect())
    new = dict(last)
    new.pop(arrears.UP_TO_DATE)
    # Cards whose first instalment fell due in the last month are in the report only.
    assert set(new) == set(stages) and all(new[s] <= stages[s] for s in new) and all(new[s] == stages[s] for s in new if s != "0-30")
    assert now.where("saldo_30 + saldo_60 + saldo_90 + saldo_mas <> saldo_vencido").count() == 0


def test_partial_late_and_reversed_payments(spark):
    """A made-up instalment of 100 due on 10 January: 60 paid in February, 50 in March, 30 taken back in May."""
    due = spark.createDataFrame([(1, 1, 1, 100, "2024-01-10")], "nro_tarjeta long, nro_transaccion long, nro_cuota long, valor_cuota long, v string")
    due = due.withColumn("fecha_venc_cuota", F.col("v").cast("timestamp_ntz")).drop("v")
    paid = spark.createDataFrame([(1, 60, "2024-02-02"), (2, 50, "2024-03-01"), (3, -30, "2024-05-31")], "id_pago_cuota long, monto long, p string").select(
        "id_pago_cuota", *(F.lit(1).cast("bigint").alias(c) for c in arrears.INSTALMENT), F.col("p").cast("timestamp_ntz").alias("fecha_pago"), "monto")
    found = arrears.arrears_roll_rates(due, paid, arrears.as_datetime("2024-07-15")).orderBy("mes").collect()
    assert [(r.mes.month, r.desde, r.hacia) for r in found] == [
        (2, "0-30", "31-60"), (3, "31-60", "AL DIA"), (4, "AL DIA", "AL DIA"), (5, "AL DIA", "90+"), (6, "90+", "90+")]
