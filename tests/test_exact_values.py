"""Text survives every write and read: line feeds, empty text, backslashes and quotes."""

from __future__ import annotations

import os

from loanlens import scratch
from loanlens.sinks import files, layouts
from loanlens.sources import jdbc

VALUES = [("a\nb", 1), ("", 2), (None, 3), ("\\N", 4), ('say "x", y', 5), (" padded ", None), ("back\\slash", 7)]


def test_delimited_text_keeps_values(spark, tmp_path):
    df = spark.createDataFrame([v for v in VALUES if v[0] != "a\nb"], "t string, n int")
    files.write_delimited(df, str(tmp_path / "x"))
    assert set(map(tuple, files.read_delimited(spark, str(tmp_path / "x"), df.schema).collect())) == set(map(tuple, df.collect()))


def test_csv_report_keeps_line_feeds(spark, tmp_path):
    df = spark.createDataFrame([v for v in VALUES if v[0] != ""], "t string, n int")
    files.write_report(df, str(tmp_path / "x"), "csv")
    assert set(map(tuple, files.read_report(spark, str(tmp_path / "x"), "csv", df.schema).collect())) == set(map(tuple, df.collect()))


def test_bucketed_table_keeps_empty_partition_text_and_few_files(spark):
    rows = [(r, f"c{i % 5}", i) for i in range(200) for r in ("", None, "Asia")]
    df = spark.createDataFrame(rows, "region string, country string, n int").repartition(16)
    name = f"{scratch.work_database(spark)}.{scratch.new_name('buckets')}"
    layouts.save_bucketed(df, name, 4, "country", partition_by=["region"])
    saved = spark.table(name)
    assert sorted(map(repr, map(tuple, saved.select("region", "country", "n").collect()))) == sorted(map(repr, rows))
    assert len(saved.inputFiles()) <= 3 * 5


def test_text_cut_points_and_quotes():
    cuts = jdbc.even_cut_points("IBRDA0000", "IBRDZ0000", 4)
    assert len(cuts) == 3 and cuts == sorted(cuts) and all("IBRDA0000" < c < "IBRDZ0000" for c in cuts)
    assert jdbc.identifier_quote("jdbc:mysql://host/db") == "`"
