"""Payment lag against reference SQL; the forecast against what happened."""

import pytest
from pyspark.sql import functions as F

from cuadra.operators.dedup import current_vouchers
from cuadra.plans import forecast, payment_lag, payment_lag_sql
from cuadra.sources.warehouse import Warehouse
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_payment_lag(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_matches_sql(payment_lag.specialty_payment_lag_job(spark, source), payment_lag_sql.SPECIALTY_PAYMENT_LAG_SQL, source)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_year(spark, data_root, scale, scratch_dir):
    source, wh = f"{data_root}/{scale}", Warehouse(spark, scratch_dir)
    found = forecast.revenue_forecast_job(spark, source, warehouse=wh)
    rows = spark.read.parquet(f"{source}/bono_consulta.parquet")
    month = F.date_trunc("month", "fecha_bono").cast("date").alias("m")
    actual = current_vouchers(rows).groupBy("esp_id", month).agg(F.sum("costo").alias("real"))
    known = current_vouchers(rows.where("fecha_bono < '2025-01-01' AND fecha_registro < '2025-01-01'"))
    before = known.groupBy("esp_id", F.add_months(month, 12).alias("m")).agg(F.sum("costo").alias("antes"))

    def at(df, name):
        other = df.withColumnRenamed("esp_id", "e").withColumnRenamed("m", f"m_{name}")
        return other, F.col("esp_id").eqNullSafe(F.col("e")) & (F.col("mes").cast("date") == F.col(f"m_{name}"))

    joined = found.join(*at(actual, "real"), "left").drop("e").join(*at(before, "antes"), "left").fillna(0)
    error, naive = joined.agg(F.sum(F.abs(F.col("pronostico") - F.col("real"))), F.sum(F.abs(F.col("antes") - F.col("real")))).first()
    assert found.count() == 6 * known.select("esp_id").distinct().count()
    assert found.where("pronostico < 0 OR pronostico IS NULL").count() == 0
    assert error < naive, (error, naive)
    assert wh.read_snapshot(forecast.MODEL_TABLE).count() == 2 * found.count()


def test_forecast_knows_nothing_of_later_rows(spark, sf_mid):
    rows = spark.read.parquet(f"{sf_mid}/bono_consulta.parquet")
    moment = forecast.as_datetime("2024-03-01")
    early = rows.where("fecha_registro < '2024-03-01'")
    models = [forecast.train_forecast(forecast.monthly_revenue(r, moment), moment).orderBy("esp_id", "mes_del_anio").collect() for r in (rows, early)]
    assert len(models[0]) == len(models[1])
    for one, other in zip(*models):
        assert one[:2] == other[:2] and one[2:] == pytest.approx(other[2:])
