"""Integrity checks against their reference SQL, and the laws between them."""

import pytest
from pyspark.sql import functions as F

from cuadra.operators.integrity import composite_orphans
from cuadra.plans import integrity, integrity_sql
from cuadra.sources.warehouse import Warehouse
from tests.conftest import assert_matches_sql

CASES = [
    (integrity.check_not_null_job, integrity_sql.CHECK_NOT_NULL_SQL),
    (integrity.check_capacity_job, integrity_sql.CHECK_CAPACITY_SQL),
    (integrity.check_primary_key_job, integrity_sql.CHECK_PRIMARY_KEY_SQL),
    (integrity.check_unique_job, integrity_sql.CHECK_UNIQUE_SQL),
    (integrity.check_foreign_key_job, integrity_sql.CHECK_FOREIGN_KEY_SQL),
    (integrity.check_composite_reference_job, integrity_sql.CHECK_COMPOSITE_REFERENCE_SQL),
    (integrity.check_domain_job, integrity_sql.CHECK_DOMAIN_SQL),
    (integrity.check_range_job, integrity_sql.CHECK_RANGE_SQL),
    (integrity.constraint_migration_job, integrity_sql.CONSTRAINT_MIGRATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, source), sql, source)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_integrity_report(spark, request, folder, scratch_dir):
    source = request.getfixturevalue(folder)
    report = integrity.table_integrity_report_job(spark, source, warehouse=Warehouse(spark, scratch_dir))
    assert_matches_sql(report, integrity_sql.TABLE_INTEGRITY_REPORT_SQL, source)


def test_integrity_report_sums_each_check(spark, odd_dir):
    from cuadra.sources.tables import Tables

    t = Tables(spark, odd_dir)
    report = {(r.check_name, r.rule): r.violating_rows for r in integrity.table_integrity_report(t).collect()}
    pk = {r.table_name: r.n for r in integrity.check_primary_key(t).groupBy("table_name").agg(F.sum("row_count").alias("n")).collect()}
    for table in integrity.PRIMARY_KEYS:
        assert report[("check_primary_key", table)] == pk.get(table, 0)
    fk = {r.reference: r.n for r in integrity.check_foreign_key(t).groupBy("reference").agg(F.sum("row_count").alias("n")).collect()}
    for child, col, *_ in integrity.REFERENCES:
        assert report[("check_foreign_key", f"{child}.{col}")] == fk.get(f"{child}.{col}", 0)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_validated_load(spark, request, folder, scratch_dir):
    source = request.getfixturevalue(folder)
    wh = Warehouse(spark, scratch_dir)
    tagged = integrity.validated_load_job(spark, source, warehouse=wh)
    assert_matches_sql(tagged, integrity_sql.VALIDATED_LOAD_SQL, source)
    clean = wh.read_loads("bono_validado").count()
    rejected = wh.read_loads("bono_rechazado").count()
    assert clean + rejected == spark.read.parquet(f"{source}/bono_consulta.parquet").count()


def test_new_key_failures_are_a_subset_of_old(spark, odd_dir):
    from cuadra.operators.integrity import any_null

    cuotas = spark.read.parquet(f"{odd_dir}/cuota_tarjetas.parquet")

    def failing(key):
        counts = cuotas.groupBy(*key).count()
        bad = counts.where((F.col("count") > 1) | any_null(key)).drop("count")
        return cuotas.join(bad, key, "left_semi").select(*cuotas.columns)

    new = failing(["nro_tarjeta", "nro_transaccion", "nro_cuota"])
    old = failing(["nro_tarjeta", "nro_cuota"])
    assert new.exceptAll(old).count() == 0


def test_nulls_pass_unique_reference_and_domain_rules(spark):
    from cuadra.operators.integrity import orphans, outside_domain, repeated_keys, repeated_values

    # Made-up rows: two NULL e-mails, a NULL reference, a NULL status.
    rows = [(1, None, None, None), (2, None, 7, "x"), (3, "a@b.cl", None, "A"), (3, "a@b.cl", 9, "A")]
    df = spark.createDataFrame(rows, "id bigint, email string, ref bigint, estado string")
    parents = spark.createDataFrame([(7,)], "k bigint")
    assert [r.value for r in repeated_values(df, "t", ["email"]).collect()] == ["a@b.cl"]
    assert [(r.value, r.row_count) for r in orphans(df, "ref", parents, "t.ref").collect()] == [(9, 1)]
    assert [r.value for r in outside_domain(df, "t", "estado", ["A"]).collect()] == ["x"]
    keys = {r.key_value: (r.row_count, r.distinct_rows) for r in repeated_keys(df, "t", ["id"]).collect()}
    assert keys == {"3": (2, 2)}


def test_parts_in_different_parent_rows_are_no_match(spark):
    parent = spark.createDataFrame([(1, 10), (2, 20)], "a int, b int")
    child = spark.createDataFrame([(1, 10), (1, 20), (1, 20), (None, 20), (3, None)], "a int, b int")
    assert [tuple(r) for r in composite_orphans(child, ["a", "b"], parent).collect()] == [(1, 20, 2)]
