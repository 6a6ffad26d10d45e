"""Table-level column transforms and generic aggregates on small rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from loanlens import schema as S
from loanlens import scratch
from loanlens.operators import columns, profile
from loanlens.sinks import layouts


def test_cleaning_steps_compose(spark):
    df = spark.createDataFrame([(" a ", " 3/7/2011 12:00:00 AM", " 1.5 ", "x\ny")], "t string, d string, n string, m string")
    out = columns.parse_numbers(columns.parse_dates(columns.blank_to_null(columns.trim_text(df, ["t"]), ["t"]), ["d"]), ["n"])
    out = columns.drop_delimiters(out, ["m"])
    assert out.collect()[0] == ("a", date(2011, 3, 7), 1.5, "xy")
    assert columns.strip_time_suffix(df, ["d"]).collect()[0]["d"] == "3/7/2011"


def test_date_parts_days_and_flags(spark):
    df = spark.createDataFrame([(date(2020, 2, 29), date(2020, 3, 2), 1, 4)], "a date, b date, p bigint, w bigint")
    out = columns.with_date_parts(df, "a", prefix="a")
    out = columns.with_days_between(out, "days", "b", "a")
    out = columns.with_percentage(out, "pct", "p", "w")
    out = columns.with_flag(out, "early", F.col("days") < 0)
    r = out.collect()[0]
    assert (r["a_year"], r["a_month"], r["a_day"], r["days"], r["pct"], r["early"]) == (2020, 2, 29, 2, 25.0, None)


def test_generic_aggregates(spark):
    df = spark.createDataFrame(
        [("A", "Fully Repaid", 1.0), ("A", "Fully Cancelled", 3.0), ("A", None, None), ("B", "Repaying", 2.0)],
        "country string, loan_status string, x double",
    )
    stats = {r["country"]: r for r in profile.grouped_stats(df, ["country"], "x").collect()}
    assert (stats["A"]["avg_x"], stats["A"]["min_x"], stats["A"]["max_x"]) == (2.0, 1.0, 3.0)
    counts = {r["country"]: r for r in profile.status_counts(df, ["country"], [S.FULLY_REPAID, S.FULLY_CANCELLED]).collect()}
    assert (counts["A"]["total"], counts["A"]["count_fully_repaid"], counts["B"]["count_fully_cancelled"]) == (2, 1, 0)
    shares = profile.share_of_total(profile.count_by(df, "country"), "count").collect()
    assert sorted(r["percentage_of_count"] for r in shares) == [25.0, 75.0]
    assert [r["country"] for r in profile.sort_by(df, ["x"], descending=True).collect()][:2] == ["A", "B"]


def test_create_loan_tables(spark):
    db = scratch.new_name("loans_db")
    layouts.create_loan_tables(spark, db)
    assert spark.table(f"{db}.history_loans").schema == S.CLEAN_STATEMENT
    assert spark.table(f"{db}.latest_loans").count() == 0
