"""Clinic reports against their reference SQL, on whole tables."""

import pytest

from cuadra.plans import clinic, clinic_sql
from tests.conftest import assert_matches_sql

CASES = [
    (clinic.revenue_by_provider_job, clinic_sql.REVENUE_BY_PROVIDER_SQL),
    (clinic.unpaid_losses_job, clinic_sql.UNPAID_LOSSES_SQL),
    (clinic.budget_projection_job, clinic_sql.BUDGET_PROJECTION_SQL),
    (clinic.cost_recalculation_job, clinic_sql.COST_RECALCULATION_SQL),
    (clinic.raise_by_role_job, clinic_sql.RAISE_BY_ROLE_SQL),
    (clinic.payment_reconciliation_job, clinic_sql.PAYMENT_RECONCILIATION_SQL),
    (clinic.monthly_revenue_by_specialty_job, clinic_sql.MONTHLY_REVENUE_BY_SPECIALTY_SQL),
    (clinic.late_voucher_report_job, clinic_sql.LATE_VOUCHER_REPORT_SQL),
    (clinic.patient_account_summary_job, clinic_sql.PATIENT_ACCOUNT_SUMMARY_SQL),
    (clinic.unpaid_rate_by_year_job, clinic_sql.UNPAID_RATE_BY_YEAR_SQL),
    (clinic.patient_visit_frequency_job, clinic_sql.PATIENT_VISIT_FREQUENCY_SQL),
    (clinic.visits_by_hour_job, clinic_sql.VISITS_BY_HOUR_SQL),
    (clinic.top_doctors_by_revenue_job, clinic_sql.TOP_DOCTORS_BY_REVENUE_SQL),
    (clinic.payment_delay_by_method_job, clinic_sql.PAYMENT_DELAY_BY_METHOD_SQL),
    (clinic.doctor_workload_by_unit_job, clinic_sql.DOCTOR_WORKLOAD_BY_UNIT_SQL),
    (clinic.voucher_correction_report_job, clinic_sql.VOUCHER_CORRECTION_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, source), sql, source)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_current_vouchers(spark, request, folder, scratch_dir):
    from cuadra.sources.warehouse import Warehouse

    source = request.getfixturevalue(folder)
    wh = Warehouse(spark, scratch_dir)
    assert_matches_sql(clinic.voucher_upsert_job(spark, source, warehouse=wh), clinic_sql.CURRENT_VOUCHERS_SQL, source)


def test_upsert_laws(spark, odd_dir, scratch_dir):
    from pyspark.sql import functions as F

    from cuadra.operators.dedup import current_vouchers
    from cuadra.sources.warehouse import Warehouse

    raw = spark.read.parquet(f"{odd_dir}/bono_consulta.parquet")
    whole = current_vouchers(raw)
    wh = Warehouse(spark, f"{scratch_dir}/a")
    first = clinic.voucher_upsert_job(spark, odd_dir, warehouse=wh)
    path = wh.snapshot_path(clinic.CURRENT_VOUCHERS_TABLE)
    clinic.voucher_upsert_job(spark, odd_dir, warehouse=wh)
    assert wh.snapshot_path(clinic.CURRENT_VOUCHERS_TABLE) == path
    assert first.exceptAll(whole).count() == 0 and whole.exceptAll(first).count() == 0

    batches = [raw.where(F.pmod(F.coalesce("id_bono", F.lit(0)) + F.hour("fecha_registro"), F.lit(3)) == i) for i in range(3)]
    split = Warehouse(spark, f"{scratch_dir}/b")
    for i in (2, 0, 1, 0):
        table = clinic.voucher_upsert_job(spark, odd_dir, warehouse=split, batch=batches[i])
    assert table.exceptAll(whole).count() == 0 and whole.exceptAll(table).count() == 0


def test_reports_read_the_persisted_current_table(spark, sf_mid, scratch_dir):
    from cuadra.sources.warehouse import Warehouse

    wh = Warehouse(spark, f"{scratch_dir}/persisted")
    clinic.voucher_upsert_job(spark, sf_mid, warehouse=wh)
    report = clinic.revenue_by_provider_job(spark, sf_mid, warehouse=wh)
    assert_matches_sql(report, clinic_sql.REVENUE_BY_PROVIDER_SQL, sf_mid)
    assert_matches_sql(clinic.budget_projection_job(spark, sf_mid, warehouse=wh), clinic_sql.BUDGET_PROJECTION_SQL, sf_mid)
    current = clinic.current_vouchers_of(spark, sf_mid, wh)
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and clinic.CURRENT_VOUCHERS_TABLE in plan
