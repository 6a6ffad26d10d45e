"""Cleaning and typing rules on small rows, odd values included."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from loanlens import schema as S
from loanlens.functions import cleaning as C
from loanlens.functions.dates import utc_date
from loanlens.functions.numbers import percentage, to_decimal
from loanlens.functions.text import drop_delimiters
from loanlens.operators.statement import clean_statement, parse_failures


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"s {type_}")


def test_dates(spark):
    df = one_column(spark, ["3/7/2011", " 03/07/2011 12:00:00 AM", "12/31/1999", "", "2/30/2011", "x", "3/7/11", None,
                             "2015-03-07", "003/7/2011", "3/7/-2011", "3/7/02011", "2/29/2012"])
    got = [r[0] for r in df.select(C.parse_date("s")).collect()]
    assert got == [date(2011, 3, 7), date(2011, 3, 7), date(1999, 12, 31), None, None, None, None, None,
                   None, None, None, None, date(2012, 2, 29)]


def test_numbers(spark):
    df = one_column(spark, ["", " 1.0005 ", "1,000", "NaN", "1e3", "-2.5E-1", "+7", "1.", ".5", "12\n", "0x10", "1d", None])
    got = [r[0] for r in df.select(C.parse_number("s")).collect()]
    assert got == [None, 1.0005, None, None, 1000.0, -0.25, 7.0, None, None, None, None, None, None]


def test_rate_is_float(spark):
    df = one_column(spark, ["9.75", "0.1"])
    out = df.select(C.parse_number("s", S.CLEAN_STATEMENT["interest_rate"].dataType).alias("r"))
    assert out.schema["r"].dataType == S.CLEAN_STATEMENT["interest_rate"].dataType
    assert [r[0] for r in out.collect()] == [9.75, float.fromhex("0x1.99999ap-4")]


def test_text(spark):
    df = one_column(spark, [" a ", "  ", "", None, "a  b", "\ta"])
    assert [r[0] for r in df.select(C.stripped("s")).collect()] == ["a", None, None, None, "a  b", "\ta"]


def test_decimals(spark):
    df = spark.createDataFrame([(1.0005,), (-1.0005,), (1e17,), (float("nan"),), (None,)], "x double")
    got = [r[0] for r in df.select(to_decimal("x")).collect()]
    assert got == [Decimal("1.001"), Decimal("-1.001"), None, None, None]


def test_percentage_and_zero(spark):
    df = spark.createDataFrame([(1, 4), (0, 0), (3, 3)], "p bigint, w bigint")
    assert [r[0] for r in df.select(percentage("p", "w")).collect()] == [25.0, None, 100.0]


def test_drop_delimiters(spark):
    df = one_column(spark, ["a\nb\rc\u0001d", None, "plain"])
    assert [r[0] for r in df.select(drop_delimiters("s")).collect()] == ["abcd", None, "plain"]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([("2020-03-31 00:00:00",), ("1969-12-31 00:00:00",)], "s string")
    ts = F.to_utc_timestamp(F.to_timestamp("s"), spark.conf.get("spark.sql.session.timeZone"))
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = [r[0] for r in df.select(utc_date(ts)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [date(2020, 3, 31), date(1969, 12, 31)]


def raw_rows(spark, rows):
    padded = [tuple((list(r) + [None] * 33)[:33]) for r in rows]
    return spark.createDataFrame(padded, S.RAW_STATEMENT)


def test_clean_statement_is_idempotent(spark):
    raw = raw_rows(spark, [(" 3/31/2020 12:00:00 AM", " IBRD00001 ", "", "  ", " India", "x", None, None, None, " Fully Repaid ", " 9.75 ")])
    once = clean_statement(raw)
    assert once.schema == S.CLEAN_STATEMENT
    as_text = once.select([F.col(c).cast("string").alias(c) for c in S.STATEMENT_COLUMNS])
    # Dates come back as ISO text, which is not month/day/year; compare the other columns.
    twice = clean_statement(as_text)
    keep = [c for c in S.STATEMENT_COLUMNS if c not in S.DATE_COLUMNS]
    assert once.select(keep).collect() == twice.select(keep).collect()
    row = once.collect()[0]
    assert row["loan_number"] == "IBRD00001" and row["region"] is None and row["country"] == "India"
    assert row["loan_status"] == "Fully Repaid" and row["end_of_period"] == date(2020, 3, 31)


def test_parse_failures_counts(spark):
    raw = raw_rows(spark, [("2/30/2011",), ("3/7/2011",), ("",), (None,), ("x",)])
    got = {r["column_name"]: (r["present"], r["failed"]) for r in parse_failures(raw).collect()}
    assert len(got) == 21
    assert got["end_of_period"] == (3, 2)
    assert got["loans_held"] == (0, 0)
