"""The snapshot reports and profiles equal their SQL statements."""

from __future__ import annotations

import pytest

from loanlens.plans import snapshot as P
from tests.conftest import assert_same_rows, tables_dir

CASES = [
    ("loan_relations_job", "LOAN_RELATIONS_SQL"),
    ("zero_principal_loans_job", "ZERO_PRINCIPAL_LOANS_SQL"),
    ("interest_rate_stats_job", "INTEREST_RATE_STATS_SQL"),
    ("signing_lag_stats_job", "SIGNING_LAG_STATS_SQL"),
    ("repayment_span_stats_job", "REPAYMENT_SPAN_STATS_SQL"),
    ("cancellation_share_job", "CANCELLATION_SHARE_SQL"),
    ("country_scorecard_job", "COUNTRY_SCORECARD_SQL"),
    ("principal_stats_job", "PRINCIPAL_STATS_SQL"),
    ("sorted_single_file_export_job", "SORTED_SINGLE_FILE_EXPORT_SQL"),
    ("ibrd_number_range_job", "IBRD_NUMBER_RANGE_SQL"),
    ("zero_principal_by_status_job", "ZERO_PRINCIPAL_BY_STATUS_SQL"),
    ("null_counts_job", "NULL_COUNTS_SQL"),
    ("distinct_periods_job", "DISTINCT_PERIODS_SQL"),
    ("country_guarantors_job", "COUNTRY_GUARANTORS_SQL"),
    ("top_loans_held_per_country_job", "TOP_LOANS_HELD_PER_COUNTRY_SQL"),
    ("top_cancelled_countries_job", "TOP_CANCELLED_COUNTRIES_SQL"),
    ("negative_dues_job", "NEGATIVE_DUES_SQL"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_sql(spark, job, sql, scale):
    folder = tables_dir(scale)
    assert_same_rows(getattr(P, job)(spark, folder), getattr(P, sql), folder)
