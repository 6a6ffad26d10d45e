"""Parsing topic values into statement rows, against a plain-Python statement of the rules."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from loanlens import schema as S
from loanlens import scratch
from loanlens.plans import messages as P
from loanlens.streaming import topics
from tests.conftest import norm_rows, tables_dir
from tests.plain_rules import clean_record, split_fields


def expected_rows(folder: str):
    table = pq.read_table(os.path.join(folder, "loan_messages.parquet"), columns=["topic", "offset", "value"])
    rows = []
    for topic, offset, value in zip(*[table.column(c).to_pylist() for c in ["topic", "offset", "value"]]):
        if value is None:
            continue
        text = value.decode("utf-8").removesuffix("\r")
        if text == "":
            continue
        fields = split_fields(text)
        first = (fields[0] or "").strip(" ")
        if first == S.HEADER_FIRST_FIELD or len(fields) != 33:
            continue
        rows.append((topic, offset) + clean_record(fields))
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_statement_ingest_matches_rules(spark, scale):
    folder = tables_dir(scale)
    got = P.topic_statement_ingest_job(spark, folder)
    assert got.columns == ["topic", "offset"] + S.STATEMENT_COLUMNS
    assert norm_rows(got.collect()) == norm_rows(expected_rows(folder))


def test_quarantine_reasons(spark):
    # Made-up record values for the test, one per quarantine reason plus one good line.
    good = ",".join(["3/31/2020", "IBRD00001", "Asia", "IN", "India", '"Board, of ""Works"""'] + ["1"] * 27)
    values = [None, "", "End of Period,Loan Number", "a,b,c", good + ",extra", good]
    df = spark.createDataFrame(
        [("t", i, None if v is None else v.encode()) for i, v in enumerate(values)],
        "topic string, offset bigint, value binary",
    )
    rows, quarantine = topics.parse_statement_lines(df)
    assert sorted(r["offset"] for r in quarantine.collect()) == [0, 1, 2, 3, 4]
    got = rows.collect()
    assert [r["offset"] for r in got] == [5]
    assert got[0]["borrower"] == 'Board, of "Works"'
    assert got[0]["interest_rate"] == 1.0


def test_ingest_headers_quotes_and_line_ends(spark):
    # Made-up record values for the test: a quoted header, and one good line with and without a carriage return.
    good = ",".join(["3/31/2020", "IBRD00001", "Asia", "IN", "India", 'Dam "A, B" x'] + ["1"] * 26 + ["1/2/2020"])
    values = ['" End of Period ",' + ",".join(["x"] * 32), good, good + "\r", "\r"]
    df = spark.createDataFrame([("t", i, v.encode()) for i, v in enumerate(values)], "topic string, offset bigint, value binary")
    rows, quarantine = topics.parse_statement_lines(df)
    assert sorted(r["offset"] for r in quarantine.collect()) == [0, 3]
    one, other = sorted(rows.collect(), key=lambda r: r["offset"])
    assert one["borrower"] == 'Dam "A, B" x'
    assert one[2:] == other[2:]


def test_replay_reads_a_folder_of_part_files(spark, tmp_path):
    table = spark.read.parquet(os.path.join(tables_dir("sf0.001"), "loan_messages.parquet"))
    table.repartition(3).write.parquet(str(tmp_path / "loan_messages.parquet"))
    assert P.decode_messages_job(spark, str(tmp_path)).count() == table.count() > 0


def test_fan_out_runs_three_sinks(spark):
    folder = tables_dir("sf0.01")
    counts = {r["sink"]: r["rows"] for r in P.topic_fan_out_job(spark, folder).collect()}
    n = pq.read_metadata(os.path.join(folder, "loan_messages.parquet")).num_rows
    assert counts["archive"] == n and counts["relay"] == n
    assert counts["window_counts"] == P.topic_window_counts_job(spark, folder).count()


def test_ingest_writes_quarantine_once(spark):
    folder = tables_dir("odd")
    source = P.replay_messages(spark, folder)
    work = scratch.new_folder(spark, "ingest-quarantine")
    rows = topics.run_statement_ingest(spark, source, work_dir=work)
    quarantined = topics.read_ingested(spark, os.path.join(work, "out"), topics.QUARANTINED)
    total = pq.read_metadata(os.path.join(folder, "loan_messages.parquet")).num_rows
    assert rows.count() + quarantined.count() == total
    assert quarantined.count() == total - len(expected_rows(folder))
