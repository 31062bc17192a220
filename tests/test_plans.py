"""Physical plans: period filters reach the Parquet scan, no Python
evaluation, no single-task window over facts; and plan-level equivalences."""

from datetime import datetime

from pyspark.sql import functions as F

from cuadra.functions import day_month_year, in_year, parse_day_month_year
from cuadra.operators.dedup import first_arrival_transactions
from cuadra.operators.numbering import ascending_nulls_first, number_rows
from cuadra.plans import cards, clinic
from cuadra.sources.tables import Tables
from cuadra.sources.warehouse import Warehouse


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filter_reaches_the_scan(spark, sf_mid, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    current = clinic.voucher_upsert_job(spark, sf_mid, warehouse=wh)
    report = clinic.revenue_by_provider(current, Tables(spark, sf_mid).medico, Tables(spark, sf_mid).catalogo,
                                        datetime(2025, 7, 1))
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = report._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<rut_med:bigint,costo:bigint,fecha_bono:timestamp_ntz>" in plan
    assert "GreaterThanOrEqual(fecha_bono,2024-01-01T00:00)" in plan
    assert "LessThan(fecha_bono,2025-01-01T00:00)" in plan


def test_no_python_evaluation_in_report_plans(spark, sf_mid):
    frames = [
        clinic.cost_recalculation_job(spark, sf_mid),
        clinic.visits_by_hour_job(spark, sf_mid),
        cards.debtor_analysis_job(spark, sf_mid),
        cards.recent_clients_job(spark, sf_mid),
    ]
    for df in frames:
        plan = executed(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_numbering_has_no_single_task_pass_over_rows(spark, sf_mid):
    rows = spark.read.parquet(f"{sf_mid}/cuota_tarjetas.parquet").distinct()
    numbered = number_rows(rows, ascending_nulls_first(["nro_tarjeta", "nro_transaccion", "nro_cuota"]))
    plan = executed(numbered)
    # The only single-partition exchange carries one count per partition.
    for part in plan.split("Exchange SinglePartition")[1:]:
        assert "HashAggregate(keys=[_part" in part.split("Exchange")[0] + part.split("Exchange")[1][:400]


def test_card_analysis_in_one_pass_equals_the_three_band_union(spark, sf_mid):
    t = Tables(spark, sf_mid)
    txs = first_arrival_transactions(t.transaccion_tarjeta_deudor)
    one_pass = cards.analysis_rows(txs, t.sucursal).drop("monto_reajustado")
    branches = t.sucursal.distinct().where(F.upper("direccion").startswith("A"))
    m = F.col("monto_total_transaccion")
    bands = [m.between(200_000, 300_000), m.between(300_001, 500_000), m > 500_000]
    union = None
    for band in bands:
        part = txs.join(branches, "id_sucursal").where(band)
        union = part if union is None else union.union(part)
    assert one_pass.exceptAll(union).count() == 0 and union.exceptAll(one_pass).count() == 0


def test_no_rows_last_year_gives_empty_reports(spark, sf_mid, scratch_dir):
    later = datetime(2031, 7, 1)
    wh = Warehouse(spark, scratch_dir)
    assert clinic.budget_projection_job(spark, sf_mid, as_of=later, warehouse=wh).count() == 0
    assert cards.credit_limit_increase_job(spark, sf_mid, as_of=later, warehouse=wh).count() == 0


def test_dates_round_trip_through_text(spark, sf_mid):
    orders = spark.read.parquet(f"{sf_mid}/orders.parquet").select(F.to_date("o_orderdate").cast("timestamp_ntz").alias("d"))
    back = orders.select("d", parse_day_month_year(day_month_year("d")).alias("e"))
    assert back.where(~F.col("d").eqNullSafe(F.col("e"))).count() == 0
    assert spark.range(1).select(parse_day_month_year(F.lit("5-3-2024"))).first()[0] == datetime(2024, 3, 5)


def test_year_filter_is_a_literal_range(spark, sf_mid):
    df = spark.read.parquet(f"{sf_mid}/orders.parquet").where(in_year(F.col("o_orderdate").cast("timestamp_ntz"), 2000))
    assert df.count() == spark.read.parquet(f"{sf_mid}/orders.parquet").where(F.year("o_orderdate") == 2000).count()
