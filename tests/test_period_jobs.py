"""Jobs over loans' periods equal their SQL statements and follow small histories as expected."""

from __future__ import annotations

from datetime import date

import pytest

from loanlens import schema as S
from loanlens import scratch
from loanlens.operators import keys, periods
from loanlens.plans import periods as P
from tests.conftest import assert_same_rows, norm_rows, tables_dir

JOBS = [
    "statement_gaps", "loan_terms_history", "repayment_progress", "vintage_progress", "statement_rule_check", "ledger_snapshot_load",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, job, scale):
    folder = tables_dir(scale)
    assert_same_rows(getattr(P, f"{job}_job")(spark, folder), getattr(P, f"{job.upper()}_SQL"), folder)


def statements(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(c) for c in S.STATEMENT_COLUMNS) for r in rows], S.CLEAN_STATEMENT)


def test_gaps_and_terms_of_one_loan(spark):
    # Made-up history: April and May are missing, one row has no period, the terms return in June.
    status = {(2020, 1, 31): "A", (2020, 2, 29): "A", (2020, 3, 31): None, (2020, 6, 30): "A"}
    rows = [{"loan_number": "L1", "end_of_period": date(*d), "loan_status": s} for d, s in status.items()]
    loans = statements(spark, rows + rows[:2] + [{"loan_number": "L1"}, {"loan_number": "L1"}, {}])
    assert [tuple(r) for r in periods.statement_gaps(loans).collect()] == [("L1", date(2020, 4, 30), date(2020, 5, 31), 2, 1)]
    runs = periods.terms_history(loans).orderBy("valid_from").select("valid_from", "valid_to", "periods", "is_latest", "loan_status")
    assert [tuple(r) for r in runs.collect()] == [
        (date(2020, 1, 31), date(2020, 2, 29), 2, False, "A"),
        (date(2020, 3, 31), date(2020, 3, 31), 1, False, None),
        (date(2020, 6, 30), date(2020, 6, 30), 1, True, "A"),
    ]


def test_terms_come_from_the_smallest_row_of_a_period(spark):
    # Made-up rows for one period: a value comes before a missing one, and the amount after the terms changes nothing.
    rows = [{"borrower": "b"}, {"borrower": "b", "loan_status": "x", "loans_held": 2.0}, {"borrower": "b", "loan_status": "x"}, {"loan_status": "a"}]
    loans = statements(spark, [r | {"loan_number": "L1", "end_of_period": date(2020, 1, 31)} for r in rows])
    assert [tuple(r) for r in periods.terms_history(loans).select("borrower", "loan_status", "periods").collect()] == [("b", "x", 1)]
    only_keys = loans.select("loan_number", "end_of_period")
    assert keys.one_row_per_key(only_keys, only_keys.columns).collect() == [("L1", date(2020, 1, 31))]


def test_rules_sort_every_row_into_one_table(spark):
    loans = statements(spark, [{"borrower": "B", "due_to_ibrd": -1.0}, {"due_to_ibrd": 2.0}, {"borrower": "B"}, {"borrower": "B"}])
    path = scratch.new_folder(spark, "rules-test")
    counts = P.check_rules(loans, {"named": "borrower IS NOT NULL", "due": "due_to_ibrd >= 0"}, path)
    assert sorted(tuple(r) for r in counts.collect()) == [("due", 1, 1, 2), ("named", 3, 1, 0)]
    assert sorted(r["broken_rules"] for r in spark.read.parquet(f"{path}/outcome=quarantine").collect()) == [["due"], ["named"]]
    assert spark.read.parquet(f"{path}/outcome=accepted").count() == 2


def test_loading_a_snapshot_twice_adds_nothing(spark):
    snapshot = statements(spark, [{"loan_number": n, "end_of_period": date(2020, 1, 31)} for n in ("L2", "L1", "L1", None)])
    first = P.extend_ledger(spark.createDataFrame([], S.LEDGER), snapshot, scratch.new_folder(spark, "ledger-test"))
    assert sorted((r["serial_no"], r["loan_number"]) for r in first.collect()) == [(1, "L1"), (2, "L2"), (3, None)]
    again = P.extend_ledger(first, snapshot, scratch.new_folder(spark, "ledger-test"))
    assert norm_rows(again.collect()) == norm_rows(first.collect())
