"""Approximate profiles against brute-force exact answers, on whole tables."""

import pytest
from pyspark.sql import functions as F

from cuadra.operators.dedup import current_vouchers
from cuadra.plans import clinic


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_distinct_patients_within_ten_percent(spark, request, folder):
    source = request.getfixturevalue(folder)
    raw = spark.read.parquet(f"{source}/bono_consulta.parquet")
    exact = raw.groupBy("rut_med").agg(F.count_distinct("pac_run").alias("exacto"), F.count(F.lit(1)).alias("n"))
    approx = clinic.approx_distinct_patients_by_doctor(raw)
    rows = approx.join(exact, approx["rut_med"].eqNullSafe(exact["rut_med"])).collect()
    assert len(rows) == exact.count() == approx.count()
    for r in rows:
        assert r.filas == r.n
        if r.exacto == 0:
            assert r.pacientes_aprox == 0
        else:
            assert abs(r.pacientes_aprox - r.exacto) <= 0.1 * r.exacto


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_cost_quantiles_within_rank_error(spark, request, folder):
    source = request.getfixturevalue(folder)
    vouchers = current_vouchers(spark.read.parquet(f"{source}/bono_consulta.parquet")).where(F.col("costo").isNotNull())
    result = clinic.approx_cost_quantiles_by_specialty(vouchers)
    joined = vouchers.join(result, vouchers["esp_id"].eqNullSafe(result["esp_id"])).drop(result["esp_id"])
    ranks = joined.groupBy("esp_id", "n", "mediana", "p90").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("costo") < F.col("mediana")).alias("below_med"),
        F.count_if(F.col("costo") <= F.col("mediana")).alias("upto_med"),
        F.count_if(F.col("costo") < F.col("p90")).alias("below_p90"),
        F.count_if(F.col("costo") <= F.col("p90")).alias("upto_p90"),
    ).collect()
    assert len(ranks) == result.count()
    for r in ranks:
        assert r.n == r.total
        for q, below, upto in ((0.5, r.below_med, r.upto_med), (0.9, r.below_p90, r.upto_p90)):
            assert below <= (q + 0.01) * r.n
            assert upto >= (q - 0.01) * r.n
