"""Outputs over several deliveries, and loads without rows."""

import os
import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cuadra.operators.dedup import current_vouchers
from cuadra.plans import cards, clinic, integrity, voucher_history
from cuadra.plans.names import PublishedNames
from cuadra.sources.warehouse import Warehouse


def deliver(source, table, rows):
    """Replace the delivered table of a source folder."""
    target = f"{source}/{table}.parquet"
    pq.write_table(rows.toArrow(), f"{target}.new", coerce_timestamps="us")
    os.replace(f"{target}.new", target)


@pytest.fixture()
def source(sf_small, scratch_dir):
    folder = f"{scratch_dir}/source"
    os.mkdir(folder)  # with permissions of its own: the data folder may be read-only
    for name in os.listdir(sf_small):
        shutil.copyfile(f"{sf_small}/{name}", f"{folder}/{name}")
    return folder


def test_empty_load_keeps_schema_and_replaces_rows(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    rows = spark.range(3).withColumn("name", F.lit("a"))
    assert wh.append_load(rows.limit(0), "t", "one").count() == 0
    assert wh.append_load(rows, "t", "two").count() == 3
    assert wh.append_load(rows.where("id > 5"), "t", "two").count() == 0
    assert wh.read_loads("t").columns == ["id", "name", "carga"]
    assert wh.read_loads("t").count() == 0


def test_reports_start_together_and_survive_a_delivery(spark, source):
    wh = Warehouse.for_source(spark, source)
    with ThreadPoolExecutor(3) as pool:
        frames = list(pool.map(lambda _: cards.instalments_of(spark, source, wh), range(3)))
    rows = {f.count() for f in frames}
    assert len(rows) == 1
    deliver(source, "cuota_tarjetas", spark.read.parquet(f"{source}/cuota_tarjetas.parquet").limit(5))
    assert cards.instalments_of(spark, source, wh).count() <= 5
    assert {f.count() for f in frames} == rows


def test_voucher_reports_ignore_job_order(spark, source):
    clinic.voucher_upsert_job(spark, source)
    before = clinic.visits_by_hour_job(spark, source).count()
    few = spark.read.parquet(f"{source}/bono_consulta.parquet").limit(3)
    deliver(source, "bono_consulta", few)
    early = sorted(map(tuple, clinic.visits_by_hour_job(spark, source).collect()), key=str)
    clinic.voucher_upsert_job(spark, source)
    late = sorted(map(tuple, clinic.visits_by_hour_job(spark, source).collect()), key=str)
    assert early == late and len(early) == before


def test_validated_load_of_clean_rows(spark, source):
    tagged = integrity.validated_load_job(spark, source)
    clean = tagged.where(F.size("reglas_fallidas") == 0).select("id_bono").limit(20)
    rows = spark.read.parquet(f"{source}/bono_consulta.parquet").join(clean, "id_bono").dropDuplicates(["id_bono"])
    deliver(source, "bono_consulta", rows.select(*spark.read.parquet(f"{source}/bono_consulta.parquet").columns))
    assert integrity.validated_load_job(spark, source).where(F.size("reglas_fallidas") > 0).count() == 0


def test_validated_deliveries_add_up(spark, source):
    columns = spark.read.parquet(f"{source}/bono_consulta.parquet").columns
    rows = spark.read.parquet(f"{source}/bono_consulta.parquet")
    wh = Warehouse.for_source(spark, source)

    def clean():
        return integrity.validated_load_job(spark, source).where(F.size("reglas_fallidas") == 0).count()

    first = clean()
    assert clean() == first == wh.read_loads("bono_validado").count()
    deliver(source, "bono_consulta", rows.limit(30).select(*columns))
    second = clean()
    assert wh.read_loads("bono_validado").count() == first + second


def test_names_follow_deliveries(spark, source):
    names = PublishedNames(spark, source).publish()
    before = names["syn_med"].count()
    rows = spark.read.parquet(f"{source}/medico.parquet")
    deliver(source, "medico", rows.limit(2))
    assert before > 2
    assert names["syn_med"].count() == 2
    assert spark.sql(f"SELECT count(*) FROM {names.database}.syn_med m LEFT JOIN {names.database}.syn_crg c ON m.car_id = c.codigo").first()[0] >= 2
    salaries = {r.rut_med for r in clinic.raise_by_role_job(spark, source).collect()}
    assert salaries <= {r.rut_med for r in rows.limit(2).collect()}


def test_history_splits_for_late_rows(spark, source):
    """Deliveries in any order give the history of all rows, and its state at any time."""
    rows = spark.read.parquet(f"{source}/bono_consulta.parquet")
    whole = voucher_history.voucher_history(rows)
    late, early = rows.where("id_bono % 2 = 0 OR month(fecha_registro) > 6"), rows.where("id_bono % 2 = 1 AND month(fecha_registro) <= 8")
    wh = Warehouse(spark, f"{source}-history")
    for batch in (late, early, late):
        found = voucher_history.voucher_history_job(spark, source, wh, batch)
    assert found.exceptAll(whole).count() == 0 and whole.exceptAll(found).count() == 0
    for at in (datetime(2023, 5, 1), datetime(2024, 12, 31, 12), datetime(2030, 1, 1)):
        then = current_vouchers(rows.where(F.col("fecha_registro") <= F.lit(at).cast("timestamp_ntz")))
        known = voucher_history.vouchers_at(found, at)
        assert known.exceptAll(then).count() == 0 and then.exceptAll(known).count() == 0
