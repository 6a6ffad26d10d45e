"""Ledger selections, profiles, changes, exports and layouts equal their SQL statements."""

from __future__ import annotations

import pytest

from loanlens.plans import ledger as P
from tests.conftest import assert_same_rows, tables_dir

CASES = [
    ("loans_of_country_job", "LOANS_OF_COUNTRY_SQL"),
    ("loans_of_countries_job", "LOANS_OF_COUNTRIES_SQL"),
    ("ibrd_loans_job", "IBRD_LOANS_SQL"),
    ("rows_missing_period_job", "ROWS_MISSING_PERIOD_SQL"),
    ("amounts_to_decimal_job", "AMOUNTS_TO_DECIMAL_SQL"),
    ("period_date_parts_job", "PERIOD_DATE_PARTS_SQL"),
    ("preview_first_rows_job", "PREVIEW_FIRST_ROWS_SQL"),
    ("row_count_job", "ROW_COUNT_SQL"),
    ("loans_held_stats_job", "LOANS_HELD_STATS_SQL"),
    ("delete_by_serial_job", "DELETE_BY_SERIAL_SQL"),
    ("delete_missing_borrower_job", "DELETE_MISSING_BORROWER_SQL"),
    ("rename_country_value_job", "RENAME_COUNTRY_VALUE_SQL"),
    ("evolved_schema_append_job", "EVOLVED_SCHEMA_APPEND_SQL"),
    ("export_ledger_text_job", "EXPORT_LEDGER_TEXT_SQL"),
    ("query_catalog_table_job", "QUERY_CATALOG_TABLE_SQL"),
    ("closed_date_partitioned_job", "CLOSED_DATE_PARTITIONED_SQL"),
    ("country_bucketed_ledger_job", "COUNTRY_BUCKETED_LEDGER_SQL"),
    ("region_partitioned_country_bucketed_job", "REGION_PARTITIONED_COUNTRY_BUCKETED_SQL"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_sql(spark, job, sql, scale):
    folder = tables_dir(scale)
    assert_same_rows(getattr(P, job)(spark, folder), getattr(P, sql), folder)


def test_all_closing_dates_of_a_month_are_written_by_one_task(spark):
    tasks = {}
    for file in P.closed_date_partitioned_job(spark, tables_dir()).inputFiles():
        *_, year, month, _, name = file.split("/")
        tasks.setdefault((year, month), set()).add(name.split("-")[1])
    assert len(tasks) > 12 and all(len(t) == 1 for t in tasks.values())
