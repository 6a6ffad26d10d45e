"""History and snapshot keying, cleaning and layout jobs equal their SQL statements."""

from __future__ import annotations

import pytest

from loanlens.plans import history as P
from tests.conftest import assert_same_rows, tables_dir

CASES = [
    ("clean_statement_job", "CLEAN_STATEMENT_SQL"),
    ("apply_statement_schema_job", "APPLY_STATEMENT_SCHEMA_SQL"),
    ("statement_parse_failures_job", "STATEMENT_PARSE_FAILURES_SQL"),
    ("deduplicate_statement_job", "DEDUPLICATE_STATEMENT_SQL"),
    ("load_keyed_history_job", "LOAD_KEYED_HISTORY_SQL"),
    ("assign_serial_numbers_job", "ASSIGN_SERIAL_NUMBERS_SQL"),
    ("key_violations_job", "KEY_VIOLATIONS_SQL"),
    ("latest_row_per_loan_job", "LATEST_ROW_PER_LOAN_SQL"),
    ("portfolio_by_period_job", "PORTFOLIO_BY_PERIOD_SQL"),
    ("status_mix_by_period_job", "STATUS_MIX_BY_PERIOD_SQL"),
    ("country_scorecard_by_period_job", "COUNTRY_SCORECARD_BY_PERIOD_SQL"),
    ("loan_status_transitions_job", "LOAN_STATUS_TRANSITIONS_SQL"),
    ("arrears_by_country_job", "ARREARS_BY_COUNTRY_SQL"),
    ("disbursement_pace_job", "DISBURSEMENT_PACE_SQL"),
    ("partition_count_guard_job", "PARTITION_COUNT_GUARD_SQL"),
    ("country_partitioned_reload_job", "COUNTRY_PARTITIONED_RELOAD_SQL"),
    ("region_country_partitioned_job", "REGION_COUNTRY_PARTITIONED_SQL"),
    ("save_and_register_job", "SAVE_AND_REGISTER_SQL"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_sql(spark, job, sql, scale):
    folder = tables_dir(scale)
    assert_same_rows(getattr(P, job)(spark, folder), getattr(P, sql), folder)
