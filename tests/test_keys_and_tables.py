"""Generated keys, table lifecycle jobs and raw loads."""

import pytest
from pyspark.sql import functions as F

from cuadra.operators.numbering import ascending_nulls_first, number_rows
from cuadra.plans import keys, keys_sql
from cuadra.sources import raw_load, raw_load_sql
from cuadra.sources.warehouse import Warehouse
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_identity_and_row_numbers_match_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_matches_sql(keys.identity_keys_job(spark, source), keys_sql.IDENTITY_KEYS_SQL, source)
    assert_matches_sql(keys.global_row_number_job(spark, source), keys_sql.GLOBAL_ROW_NUMBER_SQL, source)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_sequence_keys_match_sql(spark, request, folder, scratch_dir):
    source = request.getfixturevalue(folder)
    table = keys.sequence_keys_job(spark, source, warehouse=Warehouse(spark, scratch_dir))
    assert_matches_sql(table, keys_sql.SEQUENCE_KEYS_SQL, source)


def test_numbering_ignores_partitioning_and_hot_keys(spark):
    # Made-up rows: one key holds most of the rows, plus NULLs in the order.
    rows = [(0 if i % 3 else i, i if i % 7 else None, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k bigint, v bigint, id bigint")
    order = ascending_nulls_first(["k", "v", "id"])
    expected = [r.id for r in df.orderBy(*order).collect()]
    for parts in (1, 3, 16):
        shuffled = df.repartition(parts)
        got = number_rows(shuffled, order, partitions=parts).orderBy("num").collect()
        assert [r.num for r in got] == list(range(1, 3001))
        assert [r.id for r in got] == expected


def test_identity_keys_are_stepped(spark):
    # Made-up payment rows, one exact copy.
    rows = [(1, 10, None, 100, "a"), (2, 11, None, 50, None), (2, 11, None, 50, None)]
    pagos = spark.createDataFrame(rows, "id_pago bigint, id_bono bigint, fecha_pago timestamp_ntz, monto bigint, medio_pago string")
    got = keys.payment_identity_keys(pagos, start=460, step=7).orderBy("id_carga").collect()
    assert [r.id_carga for r in got] == [460, 467]


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_raw_loads_match_sql(spark, request, folder, scratch_dir):
    source = request.getfixturevalue(folder)
    wh = Warehouse(spark, scratch_dir)
    assert_matches_sql(raw_load.raw_load_clinic_job(spark, source, wh), raw_load_sql.RAW_LOAD_CLINIC_SQL, source)
    assert_matches_sql(raw_load.raw_load_cards_job(spark, source, wh), raw_load_sql.RAW_LOAD_CARDS_SQL, source)
    assert_matches_sql(raw_load.raw_load_invoices_job(spark, source, wh), raw_load_sql.RAW_LOAD_INVOICES_SQL, source)
    quarantined = wh.read("tipado_cuarentena/bono_consulta")
    assert quarantined.where(F.size("reglas") == 0).count() == 0
