"""Keys, ranking, reports and row changes on small rows built here, odd rows included."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from loanlens import schema as S
from loanlens.operators import changes, keys, ranking, reports


def loans(spark, rows):
    """Cleaned statement rows from dicts; missing columns are NULL."""
    full = [tuple(r.get(c) for c in S.STATEMENT_COLUMNS) for r in rows]
    return spark.createDataFrame(full, S.CLEAN_STATEMENT)


def test_rank_ties_and_nulls(spark):
    df = loans(spark, [{"country": "A", "loans_held": v} for v in [9.0, 7.0, 7.0, 5.0, None]])
    got = sorted((r["loans_held"] or -1, r["rank"]) for r in ranking.top_per_group(df, "country", "loans_held", 2).collect())
    assert got == [(7.0, 2), (7.0, 2), (9.0, 1)]
    all_ranks = sorted(r["rank"] for r in ranking.top_per_group(df, "country", "loans_held", 10).collect())
    assert all_ranks == [1, 2, 2, 4, 5]


def test_rank_of_values_that_many_rows_share(spark):
    held = [3.0] * 4 + [2.0] * 3 + [1.0]
    rows = [{"country": c, "loans_held": v} for c in ("A", None) for v in held + [None] * 5] + [{"country": "B"}] * 3
    got = Counter((r["country"], r["loans_held"], r["rank"]) for r in ranking.top_per_group(loans(spark, rows), "country", "loans_held", 8).collect())
    assert got == {**{(c, v, r): n for c in ("A", None) for v, r, n in [(3.0, 1, 4), (2.0, 5, 3), (1.0, 8, 1)]}, ("B", None, 1): 3}


def test_top_k_plan_limits_before_shuffle(spark):
    df = loans(spark, [{"country": "A", "loans_held": 1.0}])
    plan = ranking.top_per_group(df, "country", "loans_held", 20)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_scorecard_country_without_statuses(spark):
    df = loans(spark, [{"country": "A"}, {"country": "A"}, {"country": "B", "loan_status": "Fully Repaid"},
                       {"country": None, "loan_status": "Fully Cancelled"}])
    got = {r["country"]: r for r in reports.country_scorecard(df).collect()}
    assert got["A"]["total_loans"] == 0 and got["A"]["repayment_rate"] is None and got["A"]["cancellation_rate"] is None
    assert got["B"]["repayment_rate"] == 100.0
    assert got[None]["cancellation_rate"] == 100.0


def test_cancellation_share_sums_to_100(spark):
    rows = [{"country": c, "loan_status": s} for c, s in
            [("A", "Fully Cancelled"), ("A", "Fully Cancelled"), ("B", "Fully Cancelled"), (None, "Fully Cancelled"),
             ("C", "FullyCancelled"), ("C", "Repaying")]]
    got = reports.cancellation_share(loans(spark, rows)).collect()
    assert {r["country"] for r in got} == {"A", "B", None}
    assert sum(r["percentage_of_loans_cancelled"] for r in got) == pytest.approx(100.0)


def test_null_predicates(spark):
    df = loans(spark, [{"borrower": "a"}, {"borrower": "b"}, {"borrower": None}])
    def names(d):
        return sorted((r["borrower"] or "~") for r in d.collect())
    assert names(changes.delete_where(df, F.col("borrower") == "a")) == ["b", "~"]
    assert names(changes.delete_where(df, F.col("borrower") == F.lit(None))) == ["a", "b", "~"]
    assert names(changes.delete_missing(df, "borrower")) == ["a", "b"]
    upd = changes.update_where(df, F.col("borrower") == "a", {"borrower": F.lit("z"), "country": F.col("borrower")})
    assert sorted((r["borrower"] or "~", r["country"] or "~") for r in upd.collect()) == [("b", "~"), ("z", "a"), ("~", "~")]


def test_number_rows_gap_free_with_hot_key(spark):
    rows = [{"loan_number": "HOT", "end_of_period": date(2020, 1, 1), "borrower": f"b{i}"} for i in range(300)]
    rows += [{"loan_number": f"L{i:03d}", "end_of_period": None if i % 7 == 0 else date(2020, 1, 1 + i % 20)} for i in range(200)]
    rows += [{"loan_number": None, "end_of_period": date(2020, 1, 1)}]
    df = loans(spark, rows).repartition(7)
    numbered = keys.number_rows(df, ["loan_number", "end_of_period"])
    got = numbered.collect()
    assert sorted(r["serial_no"] for r in got) == list(range(1, len(rows) + 1))
    ordered = sorted(got, key=lambda r: r["serial_no"])
    key = [((r["loan_number"] is None, r["loan_number"] or ""), (r["end_of_period"] is None, r["end_of_period"] or date.min)) for r in ordered]
    assert key == sorted(key)
    assert ordered[-1]["loan_number"] is None
    hot_parts = numbered.where(F.col("loan_number") == "HOT").select(F.spark_partition_id()).distinct().count()
    assert hot_parts > 1
    again = keys.number_rows(loans(spark, rows).repartition(3), ["loan_number", "end_of_period"]).collect()
    assert {(r["serial_no"], r["borrower"], r["loan_number"], r["end_of_period"]) for r in again} == {
        (r["serial_no"], r["borrower"], r["loan_number"], r["end_of_period"]) for r in got}


def test_numbering_check(spark):
    keys.assert_numbered(spark.range(1, 101, numPartitions=5).toDF("n"), "n")
    keys.assert_numbered(spark.range(0).toDF("n"), "n")
    for wrong in (spark.range(0, 5), spark.range(2, 5), spark.range(1, 5).union(spark.range(6, 8)), spark.range(1, 5).union(spark.range(4, 8)),
                  spark.range(1, 4).union(spark.sql("SELECT CAST(NULL AS BIGINT)"))):
        with pytest.raises(ValueError):
            keys.assert_numbered(wrong.toDF("n"), "n")


def test_key_violations_report_null_once(spark):
    df = loans(spark, [{"loan_number": "A"}, {"loan_number": "A"}, {"loan_number": "B"}, {"loan_number": None}])
    got = {r["loan_number"]: r["count"] for r in keys.key_violations(df, "loan_number").collect()}
    assert got == {"A": 2, None: 1}
    with pytest.raises(ValueError):
        keys.assert_key(df, "loan_number")


def test_latest_row_ties_prefer_values_over_null(spark):
    rows = [
        {"loan_number": "A", "end_of_period": date(2020, 1, 31), "region": "x"},
        {"loan_number": "A", "end_of_period": date(2020, 2, 29), "region": None},
        {"loan_number": "A", "end_of_period": date(2020, 2, 29), "region": "z"},
        {"loan_number": "A", "end_of_period": date(2020, 2, 29), "region": "y", "country": "q"},
        {"loan_number": "B", "end_of_period": None, "region": "n"},
        {"loan_number": None, "end_of_period": date(2020, 2, 29)},
    ]
    got = keys.latest_row_per_key(loans(spark, rows), "loan_number", "end_of_period").collect()
    assert len(got) == 1
    assert (got[0]["region"], got[0]["country"]) == ("y", "q")


def test_deduplicate_treats_null_as_equal(spark):
    df = loans(spark, [{"loan_number": "A"}, {"loan_number": "A"}, {"loan_number": "A", "region": "r"}])
    assert keys.deduplicate(df).count() == 2


def test_status_transitions_count_changes_once_per_loan(spark):
    rows = [
        {"loan_number": "A", "end_of_period": date(2020, 1, 31), "loan_status": "Disbursing"},
        {"loan_number": "A", "end_of_period": date(2020, 2, 29), "loan_status": "Repaying"},
        {"loan_number": "A", "end_of_period": date(2020, 2, 29), "loan_status": "Repaying", "region": "dup"},
        {"loan_number": "A", "end_of_period": date(2020, 3, 31), "loan_status": "Repaying"},
        {"loan_number": "A", "end_of_period": date(2020, 5, 31), "loan_status": "Fully Repaid"},
        {"loan_number": "B", "end_of_period": date(2020, 1, 31), "loan_status": None},
        {"loan_number": "B", "end_of_period": date(2020, 2, 29), "loan_status": "Signed"},
        {"loan_number": "C", "end_of_period": date(2020, 1, 31), "loan_status": "Zeta"},
        {"loan_number": "C", "end_of_period": date(2020, 1, 31), "loan_status": "Alpha"},
        {"loan_number": "C", "end_of_period": date(2020, 2, 29), "loan_status": "Alpha"},
    ]
    got = {(r["end_of_period"], r["from_status"], r["to_status"]): r["loans"] for r in reports.status_transitions(loans(spark, rows)).collect()}
    assert got == {(date(2020, 2, 29), "Disbursing", "Repaying"): 1, (date(2020, 2, 29), None, "Signed"): 1}


def test_status_transitions_with_periods_within_a_month(spark):
    days = {date(2020, 1, 31): "Signed", date(2020, 2, 15): "Disbursing", date(2020, 2, 29): "Repaying", date(2020, 3, 31): "Repaying"}
    rows = [{"loan_number": "A", "end_of_period": day, "loan_status": status} for day, status in days.items()]
    got = {tuple(r) for r in reports.status_transitions(loans(spark, rows)).collect()}
    assert got == {(date(2020, 2, 15), "Signed", "Disbursing", 1), (date(2020, 2, 29), "Signed", "Repaying", 1)}


def test_arrears_count_loans_once_and_sum_exactly(spark):
    rows = [
        {"loan_number": "A", "end_of_period": date(2020, 1, 31), "country": "X", "loan_status": "Repaying", "due_to_ibrd": 0.1},
        {"loan_number": "A", "end_of_period": date(2020, 1, 31), "country": "X", "loan_status": "Repaying", "due_to_ibrd": 0.2},
        {"loan_number": "B", "end_of_period": date(2020, 1, 31), "country": "X", "loan_status": "Repaying", "due_to_ibrd": 0.0},
        {"loan_number": "C", "end_of_period": date(2020, 1, 31), "country": "X", "loan_status": "Signed", "due_3rd_party": 5.0},
        {"loan_number": "D", "end_of_period": date(2020, 1, 31), "country": "Y", "loan_status": "Signed"},
    ]
    got = {r["country"]: r for r in reports.arrears_by_country(loans(spark, rows)).collect()}
    x = got["X"]
    assert (x["loans_repaying"], x["loans_with_due"], x["share_with_due"]) == (2, 1, 50.0)
    assert x["due_to_lender"] == 0.3 and x["due_to_third_parties"] == 5.0
    y = got["Y"]
    assert (y["loans_repaying"], y["loans_with_due"], y["share_with_due"], y["due_to_lender"]) == (0, 0, None, None)


def test_disbursement_pace_months_from_approval(spark):
    rows = [
        {"loan_number": "A", "region": "R", "loan_type": "T", "board_approval_date": date(2019, 11, 5),
         "end_of_period": date(2020, 1, 31), "undisbursed_amount": 5.0, "disbursed_amount": 5.0},
        {"loan_number": "A", "region": "R", "loan_type": "T", "board_approval_date": date(2019, 11, 5),
         "end_of_period": date(2020, 3, 31), "undisbursed_amount": 0.0, "disbursed_amount": 10.0},
        {"loan_number": "A", "region": "R", "loan_type": "T", "board_approval_date": date(2019, 11, 5),
         "end_of_period": date(2020, 2, 29), "undisbursed_amount": 0.0, "disbursed_amount": 10.0},
        {"loan_number": "B", "region": "R", "loan_type": "T", "board_approval_date": date(2019, 1, 1),
         "end_of_period": date(2020, 1, 31), "undisbursed_amount": 0.0, "disbursed_amount": 0.0},
    ]
    got = reports.disbursement_pace(loans(spark, rows)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["loans"], r["fully_disbursed_loans"], r["avg_months_to_full"], r["max_months_to_full"]) == (2, 1, 3.0, 3)
    # A loan already fully disbursed when its history starts is counted but not timed.
    early = loans(spark, [{"loan_number": "C", "region": "R", "loan_type": "T", "board_approval_date": date(2019, 1, 1),
                           "end_of_period": date(2020, 1, 31), "undisbursed_amount": 0.0, "disbursed_amount": 9.0}])
    e = reports.disbursement_pace(early).collect()[0]
    assert (e["loans"], e["fully_disbursed_loans"], e["avg_months_to_full"]) == (1, 0, None)
