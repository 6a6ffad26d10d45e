"""Properties: results do not depend on input partitioning; de-duplication is idempotent."""

from __future__ import annotations

from loanlens.operators import keys, reports
from loanlens.sources.tables import read_clean
from tests.conftest import tables_dir


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_reports_ignore_input_partitioning(spark):
    loans = read_clean(spark, tables_dir("odd"), "loan_history").cache()
    try:
        one, many = loans.coalesce(1), loans.repartition(7)
        for report in (reports.portfolio_by_period, reports.country_scorecard, reports.status_transitions,
                       reports.principal_stats, reports.signing_lag_stats):
            assert same(report(one), report(many)), report.__name__
        assert same(keys.latest_row_per_key(one, "loan_number", "end_of_period"),
                    keys.latest_row_per_key(many, "loan_number", "end_of_period"))
    finally:
        loans.unpersist()


def test_deduplication_is_idempotent(spark):
    loans = read_clean(spark, tables_dir("odd"), "loan_history")
    once = keys.deduplicate(loans)
    assert same(keys.deduplicate(once), once)
    assert once.count() < loans.count()
