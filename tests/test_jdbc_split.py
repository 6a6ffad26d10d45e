"""Splitting a table read into disjoint parts: every row lands in exactly one part."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import functions as F

from loanlens.sources import jdbc
from loanlens.sources.tables import read_table
from tests.conftest import tables_dir


def test_period_predicates_cover_each_row_once(spark):
    ledger = read_table(spark, tables_dir("odd"), "loan_ledger")
    lo, hi = ledger.agg(F.min("end_of_period"), F.max("end_of_period")).first()
    preds = jdbc.split_predicates("end_of_period", jdbc.even_cut_points(lo, hi, 5), quote="`")
    assert len(preds) == 5
    hits = reduce(lambda a, b: a + b, [F.when(F.expr(p), 1).otherwise(0) for p in preds])
    counts = ledger.select(hits.alias("hits")).groupBy("hits").count().collect()
    assert {r["hits"]: r["count"] for r in counts} == {1: ledger.count()}
    assert ledger.where(F.col("end_of_period").isNull()).count() > 0


def test_numeric_predicates_cover_outside_bounds(spark):
    df = spark.range(1, 7001).withColumnRenamed("id", "serial_no")
    preds = jdbc.split_predicates("serial_no", jdbc.even_cut_points(1000, 5000, 5), quote="`")
    parts = [df.where(p).count() for p in preds]
    assert parts == [1799, 800, 800, 800, 2801]
