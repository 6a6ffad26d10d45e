"""Report exports: one sorted file, eight report folders, refusal to overwrite, stable keys."""

from __future__ import annotations

import os
from urllib.parse import unquote, urlparse

import pytest
from pyspark.errors import AnalysisException

from loanlens import scratch
from loanlens.operators import keys
from loanlens.plans import history, snapshot
from loanlens.sources.tables import read_clean
from tests.conftest import tables_dir


def test_single_file_export_is_one_ordered_file(spark):
    out = snapshot.sorted_single_file_export_job(spark, tables_dir("sf0.01"))
    files = {unquote(urlparse(f).path) for f in out.inputFiles()}
    assert len(files) == 1
    rows = out.orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == list(range(1, len(rows) + 1))
    order = [(-r["total_loans"], r["country"] is None, r["country"] or "") for r in rows]
    assert order == sorted(order)


def test_report_job_writes_eight_folders_and_refuses_to_overwrite(spark):
    src = os.path.join(tables_dir("sf0.01"), "loan_snapshot.parquet")
    out = scratch.new_folder(spark, "reports-test")
    summary = {r["report"]: (r["format"], r["rows"]) for r in snapshot.snapshot_report_exports(spark, src, out).collect()}
    assert set(summary) == set(snapshot.REPORTS) == set(os.listdir(out))
    loans = read_clean(spark, tables_dir("sf0.01"), "loan_snapshot")
    for name, build in snapshot.REPORTS.items():
        assert summary[name] == (snapshot.REPORT_FORMATS[name], build(loans).count())
    with pytest.raises(AnalysisException):
        snapshot.snapshot_report_exports(spark, src, out)
    again = snapshot.snapshot_report_exports(spark, src, out, overwrite=True)
    assert again.count() == 8


def test_keyed_history_is_stable_when_rerun(spark):
    keyed = history.keyed_statement(read_clean(spark, tables_dir("odd"), "loan_history"))
    rerun = history.keyed_statement(keyed.drop("serial_no"))
    assert keyed.exceptAll(rerun).count() == 0 and rerun.exceptAll(keyed).count() == 0
    keys.assert_key(keyed, "serial_no")
