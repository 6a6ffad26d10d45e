"""Jobs that compare rows with each other equal their SQL statements or a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from loanlens.operators import asof, estimates, forecast, names
from loanlens.plans import portfolio as P
from loanlens.sources.tables import read_clean
from tests.conftest import assert_same_rows, norm_rows, sql_engine, tables_dir
from tests.test_components import walked

JOBS = ["terms_at_milestones", "peak_borrower_exposure", "portfolio_subtotals", "statement_changes"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, job, scale):
    folder = tables_dir(scale)
    assert_same_rows(getattr(P, f"{job}_job")(spark, folder), getattr(P, f"{job.upper()}_SQL"), folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repayment_forecast(spark, scale):
    want = {(c, y): (n, x) for c, y, n, x in sql_engine(tables_dir(scale)).execute(P.REPAYMENT_FORECAST_SQL).fetchall()}
    got = {(r["country"], r["year"]): (r["loans"], r["expected"]) for r in P.repayment_forecast_job(spark, tables_dir(scale)).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == n and got[k][1] == pytest.approx(x, rel=1e-9) for k, (n, x) in want.items())


def test_repayments_spread_over_months_and_overdue_ones(spark):
    # Made-up loans: 14 months left, first repayment later than the next month, and none left.
    rows = [("A", 140.0, date(2020, 10, 31), None, date(2021, 12, 1)), ("A", 6.0, date(2020, 10, 31), date(2021, 1, 15), date(2021, 6, 30))]
    rows += [("A", 7.0, date(2020, 10, 31), None, date(2020, 10, 31)), ("A", 0.0, date(2020, 10, 31), None, date(2022, 1, 1)), (None, 5.0, date(2020, 10, 31), None, None)]
    loans = spark.createDataFrame(rows, "country string, due_to_ibrd double, end_of_period date, first_repayment_date date, last_repayment_date date")
    got = {tuple(r) for r in forecast.repayments_by_year(loans).collect()}
    assert got == {("A", 2020, 1, 20.0), ("A", 2021, 2, 126.0), ("A", None, 1, 7.0)}


def test_last_row_before_with_one_frequent_key(spark):
    draw, start = random.Random(1), date(2020, 1, 1)
    known = {(draw.choice("aaaaab"), start + timedelta(days=draw.randrange(3000))): n for n in range(600)}
    asked = [(draw.choice(["a", "a", "b", "c", None]), draw.choice([None, start + timedelta(days=draw.randrange(-50, 3100))]), n) for n in range(500)]
    left = spark.createDataFrame(asked, "k string, at date, n int")
    right = spark.createDataFrame([(k, d, v) for (k, d), v in known.items()], "k string, since date, value int")
    want = []
    for k, at, n in asked:
        since = max((d for key, d in known if key == k and at and d <= at), default=None)
        want.append((k, at, n, since, known.get((k, since))))
    assert norm_rows(asof.last_before(left, right, ["k"], "at", "since").collect()) == norm_rows(want)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_variants(rows: Counter) -> list[tuple]:
    plain = {v: " ".join(v.lower().split()) for v in rows}
    distinct = sorted(set(plain.values()))
    near = [(i, j) for j, b in enumerate(distinct) for i, a in enumerate(distinct[:j]) if abs(len(a) - len(b)) < 3 and edits(a, b) <= min(2, min(len(a), len(b)) // 10)]
    group, members = walked(near), defaultdict(list)
    for v in rows:
        members[group.get(distinct.index(plain[v]), distinct.index(plain[v]))].append(v)
    return [(v, rows[v], len(g), min(g, key=lambda x: (-rows[x], x))) for g in members.values() for v in g]


def test_name_variants_equal_comparison_of_all_pairs(spark):
    draw, rows = random.Random(8), Counter()
    for base in ("Ministry of Finance", "State Bank", "República Oriental del Uruguay", "Ports", "Water  Authority", "abcdefghij"):
        for _ in range(40):
            letters = list(base)
            for _ in range(draw.randrange(5)):
                at = draw.randrange(len(letters))
                letters[at : at + draw.randrange(2)] = draw.choice(["", "x", "é", "O"])
            rows["".join(letters).strip() or "x"] += draw.randrange(1, 4)
    df = spark.createDataFrame([(v,) for v, n in rows.items() for _ in range(n)] + [(None,)], "borrower string")
    assert norm_rows(names.name_variants(df).collect()) == norm_rows(plain_variants(rows))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_borrowers_of_the_history(spark, scale):
    history = read_clean(spark, tables_dir(scale), "loan_history")
    rows = Counter(r["borrower"] for r in history.select("borrower").where("borrower IS NOT NULL").collect())
    assert norm_rows(P.borrower_name_variants_job(spark, tables_dir(scale)).collect()) == norm_rows(plain_variants(rows))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimates_are_near_exact_answers(spark, scale):
    history = read_clean(spark, tables_dir(scale), "loan_history").select("end_of_period", "loan_number", "borrower", "original_principal_amount")
    rows = [r for r in history.collect() if r["end_of_period"]]
    got = P.period_range_estimates_job(spark, tables_dir(scale)).collect()
    years = {r["end_of_period"].year for r in rows}
    assert {(r["from_year"], r["to_year"]) for r in got} == {(a, b) for a in years for b in years if a <= b}
    for r in got:
        within = [x for x in rows if r["from_year"] <= x["end_of_period"].year <= r["to_year"]]
        assert r["rows"] == len(within)
        for name, column in (("loans", "loan_number"), ("borrowers", "borrower")):
            exact = len({x[column] for x in within} - {None})
            assert abs(r[name] - exact) <= 0.05 * exact
        amounts = [x["original_principal_amount"] for x in within if x["original_principal_amount"] is not None]
        for name, share in (("median_principal", 0.5), ("p90_principal", 0.9)):
            if not amounts:
                assert r[name] is None
                continue
            assert sum(a < r[name] for a in amounts) <= (share + 0.02) * len(amounts)
            assert sum(a <= r[name] for a in amounts) >= (share - 0.02) * len(amounts)
    summaries = estimates.period_summaries(history)
    errors = estimates.measured_errors(estimates.estimate_ranges(summaries, estimates.year_ranges(summaries)), history).collect()
    assert len(errors) == len(got) and all(max(r["loans_error"], r["borrowers_error"]) <= 0.05 for r in errors)
