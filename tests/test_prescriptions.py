"""The prescriptions schema: migrations give the final shape, and offered
rows are admitted only when they satisfy every constraint."""

import copy

import pytest
from pyspark.sql import functions as F

from cuadra.plans import prescriptions
from cuadra.sources.warehouse import Warehouse


def test_schema_build(spark, sf_mid, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    report = {r.table_name: r for r in prescriptions.prescriptions_schema_build_job(spark, sf_mid, wh).collect()}
    assert len(report) == 14
    assert report["especialidad"].rows_loaded == report["especialidad"].rows_offered > 0
    rejected = wh.read("recetas_rechazos/paciente")
    assert rejected.where(F.array_contains("reglas", "not_null_id_comuna")).count() == report["paciente"].rows_offered
    assert wh.read_snapshot("recetas/pago").columns[-1] == "id_metodo_pago"


def test_contract_violations_on_made_up_rows(spark):
    contract = prescriptions.SCHEMA["digitador"]
    # Made-up data-entry staff: a repeated key, a lower-case check character, a missing name.
    rows = [(1, "K", "Ana", "Paz", None), (1, "K", "Ana", "Paz", None), (2, "k", "Luz", "Rey", None), (3, "5", None, "Sol", 9)]
    df = spark.createDataFrame(rows, contract.schema())
    got = sorted((r.rut_digitador, tuple(r.reglas)) for r in prescriptions.contract_violations(df, contract, {}).collect())
    assert got == [(1, ("primary_key",)), (1, ("primary_key",)), (2, ("dv_digitador_chk",)), (3, ("not_null_pnombre",))]
