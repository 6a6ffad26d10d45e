"""Physical plans: filters reach the scan, scans read only the columns used, cleaning stays in codegen."""

from __future__ import annotations

from loanlens.operators import periods, reports, revisions
from loanlens.plans import ledger
from loanlens.sources.tables import read_clean
from tests.conftest import tables_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ledger_filters_are_pushed_to_the_scan(spark):
    plan = plan_of(ledger.loans_of_country_job(spark, tables_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,India)]" in plan
    plan = plan_of(ledger.loans_of_countries_job(spark, tables_dir("sf0.01")))
    assert "PushedFilters: [In(country" in plan


def test_reports_read_only_the_columns_they_use(spark):
    loans = read_clean(spark, tables_dir("sf0.01"), "loan_snapshot")
    plan = plan_of(reports.country_scorecard(loans))
    assert "ReadSchema: struct<country:string,loan_status:string>" in plan


def test_cleaning_runs_in_whole_stage_codegen(spark):
    loans = read_clean(spark, tables_dir("sf0.01"), "loan_history")
    df = reports.status_mix_by_period(loans)
    df.collect()
    plan = plan_of(df)
    assert "isFinalPlan=true" in plan
    assert "*(" in plan and "HashAggregate" in plan


def test_terms_history_reads_no_columns_after_its_terms(spark):
    plan = plan_of(periods.terms_history(read_clean(spark, tables_dir("sf0.01"), "loan_history")))
    assert "interest_rate" in plan
    assert "currency_of_commitment" not in plan and "last_disbursement_date" not in plan
