"""Card and invoice reports against their reference SQL, on whole tables."""

import pytest

from cuadra.plans import cards, cards_sql, retail, retail_sql
from tests.conftest import assert_matches_sql

CASES = [
    (cards.recent_clients_job, cards_sql.RECENT_CLIENTS_SQL),
    (cards.credit_limit_increase_job, cards_sql.CREDIT_LIMIT_INCREASE_SQL),
    (cards.debtor_analysis_job, cards_sql.DEBTOR_ANALYSIS_SQL),
    (cards.card_transaction_analysis_job, cards_sql.CARD_TRANSACTION_ANALYSIS_SQL),
    (cards.transaction_dedup_job, cards_sql.TRANSACTION_DEDUP_SQL),
    (cards.instalment_schedule_check_job, cards_sql.INSTALMENT_SCHEDULE_CHECK_SQL),
    (cards.outstanding_card_debt_job, cards_sql.OUTSTANDING_CARD_DEBT_SQL),
    (cards.branch_monthly_summary_job, cards_sql.BRANCH_MONTHLY_SUMMARY_SQL),
    (cards.instalments_due_by_month_job, cards_sql.INSTALMENTS_DUE_BY_MONTH_SQL),
    (cards.debtor_profile_job, cards_sql.DEBTOR_PROFILE_SQL),
    (cards.heavy_hitter_cards_job, cards_sql.HEAVY_HITTER_CARDS_SQL),
    (retail.invoice_analysis_job, retail_sql.INVOICE_ANALYSIS_SQL),
    (retail.invoice_rut_parse_job, retail_sql.INVOICE_RUT_PARSE_SQL),
    (retail.invoice_total_check_job, retail_sql.INVOICE_TOTAL_CHECK_SQL),
    (retail.invoice_monthly_summary_job, retail_sql.INVOICE_MONTHLY_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, source), sql, source)


def test_reports_read_the_persisted_transactions(spark, sf_mid, scratch_dir):
    from cuadra.sources.warehouse import Warehouse

    wh = Warehouse(spark, f"{scratch_dir}/persisted")
    first = cards.transaction_dedup_job(spark, sf_mid, warehouse=wh)
    again = cards.transaction_dedup_job(spark, sf_mid, warehouse=wh)
    assert first.inputFiles() == again.inputFiles()
    assert_matches_sql(cards.card_transaction_analysis_job(spark, sf_mid, warehouse=wh),
                       cards_sql.CARD_TRANSACTION_ANALYSIS_SQL, sf_mid)
    plan = cards.transactions_of(spark, sf_mid, wh)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and cards.UNIQUE_TRANSACTIONS in plan


def test_instalments_are_made_distinct_once_per_delivery(spark, sf_mid, scratch_dir):
    from cuadra.sources.warehouse import Warehouse

    wh = Warehouse(spark, f"{scratch_dir}/instalments")
    first = cards.instalments_of(spark, sf_mid, wh)
    again = cards.instalments_of(spark, sf_mid, wh)
    assert first.inputFiles() == again.inputFiles()
    plan = again._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" not in plan and cards.DISTINCT_INSTALMENTS in plan
    raw = spark.read.parquet(f"{sf_mid}/cuota_tarjetas.parquet")
    assert again.count() == raw.distinct().count()
    assert_matches_sql(cards.instalments_due_by_month(again), cards_sql.INSTALMENTS_DUE_BY_MONTH_SQL, sf_mid)
