"""Voucher history, published names and overlapping therapies against reference SQL."""

import pytest

from cuadra.plans import names, names_sql, therapies, therapies_sql, voucher_history, voucher_history_sql
from cuadra.sources.schemas import SCHEMAS
from tests.conftest import assert_matches_sql

CASES = [
    (voucher_history.voucher_history_job, voucher_history_sql.VOUCHER_HISTORY_SQL),
    (names.published_names_job, names_sql.PUBLISHED_NAMES_SQL),
    (therapies.overlapping_therapies_job, therapies_sql.OVERLAPPING_THERAPIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, source), sql, source)


def test_each_overlap_once(spark):
    """Made-up prescriptions of one patient: long, short, same-day and touching treatments."""
    days = {1: ("2024-01-01", 200), 2: ("2024-01-01", 10), 3: ("2024-01-10", 1), 4: ("2024-01-11", 400), 5: ("2024-07-18", 3), 6: ("2024-07-19", 1)}
    receta = spark.createDataFrame([(i, d, i) for i, (d, _) in days.items()], "id_receta long, dia string, rut_med long").selectExpr(
        "id_receta", "CAST(dia AS timestamp_ntz) AS fecha_emision", "7L AS rut_pac", "rut_med")
    dosis = spark.createDataFrame([(i, 1, n) for i, (_, n) in days.items()] * 2, "id_receta long, id_medicamento long, dias_tratamiento long")
    registros = spark.createDataFrame([], SCHEMAS["rx_registros"])
    found = therapies.overlapping_therapies(receta, dosis, registros).collect()
    pairs = sorted((r.receta_1, r.receta_2, r.dias) for r in found)
    assert pairs == [(1, 2, 10), (1, 3, 1), (1, 4, 190), (1, 5, 1), (2, 3, 1), (4, 5, 3), (4, 6, 1), (5, 6, 1)]
