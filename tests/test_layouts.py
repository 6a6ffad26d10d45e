"""Layouts: pruning, untouched partitions, bucket co-location, partition guard, delimited export."""

from __future__ import annotations

import os
from urllib.parse import unquote, urlparse

from pyspark.sql import functions as F

from loanlens import schema as S
from loanlens import scratch
from loanlens.plans import history, ledger
from loanlens.sinks import layouts
from loanlens.sources.tables import read_clean, read_table
from tests.conftest import tables_dir


def local(uri: str) -> str:
    return unquote(urlparse(uri).path)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_region_country_layout_prunes(spark):
    out = history.region_country_partitioned_job(spark, tables_dir("sf0.001"))
    path = out.inputFiles()[0].split("/region=")[0]
    back = layouts.read_partitioned(spark, path.replace("file:", ""), out.schema)
    filtered = back.where((F.col("country") == "India"))
    plan = plan_of(filtered)
    assert "PartitionFilters: [isnotnull(country" in plan and "(country#" in plan
    assert {r["country"] for r in filtered.select("country").distinct().collect()} <= {"India"}
    dirs = {os.path.basename(os.path.dirname(f)) for f in back.inputFiles()}
    assert all(d.startswith("country=") for d in dirs)


def test_reload_leaves_other_partitions_untouched(spark):
    folder = tables_dir("sf0.01")
    base = read_clean(spark, folder, "loan_snapshot")
    path = scratch.new_folder(spark, "reload-test")
    layouts.write_partitioned(base, path, ["country"])
    before = {f: os.path.getmtime(local(f)) for f in spark.read.parquet(path).inputFiles() if "country=India" not in f and "country=Nepal" not in f}
    updates = read_clean(spark, folder, "loan_history").where(F.col("country").isin("India", "Nepal"))
    layouts.write_partitioned(updates, path, ["country"], mode="overwrite", replace_present_only=True)
    after = spark.read.parquet(path).inputFiles()
    for f, t in before.items():
        assert f in after and os.path.getmtime(local(f)) == t


def test_bucketed_table_groups_without_shuffle(spark):
    table = ledger.country_bucketed_ledger_job(spark, tables_dir("sf0.01"))
    grouped = table.groupBy("country").agg(F.count("*"))
    assert "Exchange" not in plan_of(grouped)
    assert grouped.count() == read_table(spark, tables_dir("sf0.01"), "loan_ledger").select("country").distinct().count()


def test_partition_guard_refuses_over_limit(spark):
    loans = read_clean(spark, tables_dir("sf0.01"), "loan_history")
    path = scratch.new_folder(spark, "guard-test")
    row = layouts.guarded_partitioned_write(loans, path, ["region", "country"], limit=3).collect()[0]
    assert row["partitions"] > 3 and row["allowed"] is False
    assert not os.path.exists(path)


def test_delimited_export_is_one_line_per_record(spark):
    folder = tables_dir("odd")
    src = read_table(spark, folder, "loan_ledger")
    path = scratch.new_folder(spark, "text-test")
    ledger.export_text(src, path)
    lines = spark.read.text(path)
    assert lines.count() == src.count()
    assert lines.where(F.col("value").contains("\r")).count() == 0


def test_evolved_schema_reads_null_for_old_rows(spark):
    out = ledger.evolved_schema_append_job(spark, tables_dir("sf0.01"))
    assert out.columns == S.LEDGER.fieldNames() + ["constant"]
    got = {(r["country"], r["constant"]) for r in out.select("country", "constant").distinct().collect()}
    assert got <= {("Denmark", None), ("India", 5)}


def test_path_reload_matches_table_reload(spark):
    folder = tables_dir("odd")
    base = read_clean(spark, folder, "loan_snapshot")
    updates = read_clean(spark, folder, "loan_history").where(F.col("country").isin(history.RELOAD_COUNTRIES))
    by_path = history.reload_partitions(base, updates, scratch.new_folder(spark, "reload-path"), "country")
    by_table = history.country_partitioned_reload_job(spark, folder)
    assert by_path.columns == by_table.columns == S.STATEMENT_COLUMNS
    assert by_path.exceptAll(by_table).count() == 0 and by_table.exceptAll(by_path).count() == 0


def test_table_reload_leaves_other_partitions_untouched(spark):
    folder = tables_dir("sf0.01")
    base = read_clean(spark, folder, "loan_snapshot")
    table = f"{scratch.work_database(spark)}.{scratch.new_name('reload_table_test')}"
    layouts.save_partitioned_table(base, table, ["country"])
    files_before = {f: os.path.getmtime(local(f)) for f in spark.table(table).inputFiles()
                    if "country=India" not in f and "country=Nepal" not in f}
    updates = read_clean(spark, folder, "loan_history").where(F.col("country").isin("India", "Nepal"))
    layouts.reload_table_partitions(updates, table)
    after = spark.table(table)
    for f, t in files_before.items():
        assert f in after.inputFiles() and os.path.getmtime(local(f)) == t
    assert after.where(F.col("country") == "India").count() == updates.where(F.col("country") == "India").count()
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
