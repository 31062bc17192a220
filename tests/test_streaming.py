"""Streaming jobs: final results equal the batch rule, whatever the
micro-batch sizes, across stops and restarts, and with replayed batches."""

import os

import pytest
from pyspark.sql import functions as F

from cuadra.sources.warehouse import Warehouse
from cuadra.streaming import ingest, streaming_sql, windows
from tests.conftest import assert_matches_sql

JOBS = {
    "bono_consulta": [
        ("fecha_registro", ingest.voucher_stream_ingest_job, streaming_sql.VOUCHER_STREAM_INGEST_SQL),
        ("fecha_registro", windows.daily_revenue_stream_job, streaming_sql.DAILY_REVENUE_STREAM_SQL),
    ],
    "transaccion_tarjeta_deudor": [
        ("fecha_carga", ingest.transaction_stream_ingest_job, streaming_sql.TRANSACTION_STREAM_INGEST_SQL),
        ("fecha_carga", windows.branch_hourly_spend_stream_job, streaming_sql.BRANCH_HOURLY_SPEND_STREAM_SQL),
    ],
    "pagos": [("fecha_pago", ingest.payment_stream_dedup_job, streaming_sql.PAYMENT_STREAM_DEDUP_SQL)],
}
CASES = [(table, order, job, sql) for table, jobs in JOBS.items() for order, job, sql in jobs]


def split_in_arrival_order(spark, source, table, order, target, pieces):
    """Write ``table`` as ``pieces`` files in arrival order, one folder per
    file so a restart can add the later ones."""
    df = spark.read.parquet(f"{source}/{table}.parquet")
    ranked = df.withColumn("_pieza", F.ntile(pieces).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(F.col(order).asc_nulls_first())))
    paths = []
    for i in range(1, pieces + 1):
        path = f"{target}/parts/{i:03d}"
        ranked.where(F.col("_pieza") == i).drop("_pieza").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def link(paths, folder):
    os.makedirs(folder, exist_ok=True)
    for path in paths:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.symlink(f"{path}/{name}", f"{folder}/{os.path.basename(path)}-{name}")


@pytest.mark.parametrize("table,order,job,sql", CASES, ids=[c[2].__name__ for c in CASES])
def test_whole_file_in_one_batch(spark, sf_mid, scratch_dir, table, order, job, sql):
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    result = job(spark, sf_mid, warehouse=wh, checkpoint=f"{scratch_dir}/ck")
    assert_matches_sql(result, sql, sf_mid)


@pytest.mark.parametrize("table,order,job,sql", CASES, ids=[c[2].__name__ for c in CASES])
def test_small_batches_with_restart(spark, odd_dir, scratch_dir, table, order, job, sql):
    paths = split_in_arrival_order(spark, odd_dir, table, order, scratch_dir, 6)
    source = f"{scratch_dir}/src"
    feed = f"{source}/{table}.parquet"
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    ck = f"{scratch_dir}/ck"
    link(paths[:3], feed)
    job(spark, source, warehouse=wh, checkpoint=ck, max_files=1)
    link(paths[3:], feed)
    result = job(spark, source, warehouse=wh, checkpoint=ck, max_files=2)
    assert_matches_sql(result, sql, odd_dir)
    again = job(spark, source, warehouse=wh, checkpoint=ck, max_files=2)
    assert_matches_sql(again, sql, odd_dir)


def test_replayed_batch_changes_nothing(spark, odd_dir, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    batch = spark.read.parquet(f"{odd_dir}/bono_consulta.parquet")
    windows.DAILY_REVENUE.process(wh, batch, 0)
    once = sorted(map(str, windows.DAILY_REVENUE.result(wh).collect()))
    windows.DAILY_REVENUE.process(wh, batch, 0)
    assert sorted(map(str, windows.DAILY_REVENUE.result(wh).collect())) == once


@pytest.mark.parametrize("cut", [1, 2, 3])
def test_tied_copies_in_different_batches(spark, sf_small, scratch_dir, cut):
    """Made-up copies of one transaction that arrive at the same time: the greatest wins, wherever the batches end."""
    like = spark.read.parquet(f"{sf_small}/transaccion_tarjeta_deudor.parquet")
    shape = like.where("monto_total_transaccion IS NOT NULL AND id_sucursal IS NOT NULL").limit(1)
    copies = [(100, 0), (200, 0), (150, 0), (900, 1)]
    rows = [shape.withColumn("monto_total_transaccion", F.lit(m).cast("bigint")).withColumn(
        "fecha_carga", F.col("fecha_transaccion") + F.make_dt_interval(hours=F.lit(h))) for m, h in copies]
    feed = f"{scratch_dir}/src/transaccion_tarjeta_deudor.parquet"
    for name, part in (("a", rows[:cut]), ("b", rows[cut:])):
        frame = part[0]
        for row in part[1:]:
            frame = frame.union(row)
        frame.coalesce(1).write.parquet(f"{scratch_dir}/parts/{name}")
        link([f"{scratch_dir}/parts/{name}"], feed)
        wh = Warehouse(spark, f"{scratch_dir}/wh")
        found = ingest.transaction_stream_ingest_job(spark, f"{scratch_dir}/src", wh, f"{scratch_dir}/ck", 1).collect()
        spent = windows.branch_hourly_spend_stream_job(spark, f"{scratch_dir}/src", wh, f"{scratch_dir}/ck2", 1).collect()
    assert [r.monto_total_transaccion for r in found] == [200]
    assert [(r.transacciones, r.monto) for r in spent] == [(1, 200)]
