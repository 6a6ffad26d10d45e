"""Database, warehouse and broker readers assemble the options their connectors need.

No database, warehouse or broker runs in the tests, so a recording stand-in for
``spark.read`` / ``readStream`` takes the calls.
"""

from __future__ import annotations

from types import SimpleNamespace

from loanlens.sources import jdbc, remote


class Recorder:
    """Stands in for a DataFrameReader: records every call and returns itself."""

    def __init__(self, bounds=(1000, 5000)):
        self.calls = []
        self.bounds = bounds

    def __getattr__(self, name):
        def call(*args, **kwargs):
            self.calls.append((name, args, kwargs))
            if name == "jdbc" and "bounds" in str(args[1]):
                return SimpleNamespace(first=lambda: self.bounds)
            return self

        return call

    def options_set(self):
        out = {}
        for name, args, kwargs in self.calls:
            if name == "option":
                out[args[0]] = args[1]
            if name == "options":
                out.update(kwargs)
        return out


def fake_spark(reader):
    return SimpleNamespace(read=reader, readStream=reader)


# Hosts, URLs, user names and buckets below are made up for the test.


def test_range_read_uses_real_bounds_and_five_ranges():
    reader = Recorder(bounds=(17, 9021))
    jdbc.read_range_partitioned(fake_spark(reader), "jdbc:db://host/loans", "loan_ledger", "serial_no")
    name, args, kwargs = reader.calls[-1]
    assert name == "jdbc" and args[1] == "loan_ledger"
    assert (kwargs["column"], kwargs["lowerBound"], kwargs["upperBound"], kwargs["numPartitions"]) == ("serial_no", 17, 9022, 5)
    assert "MIN(serial_no)" in reader.calls[0][1][1] and "MAX(serial_no)" in reader.calls[0][1][1]


def test_split_read_passes_disjoint_predicates():
    from datetime import datetime

    reader = Recorder(bounds=(datetime(2012, 1, 31), datetime(2022, 12, 31)))
    jdbc.read_split_by(fake_spark(reader), "jdbc:db://host/loans", "loan_ledger", "end_of_period")
    preds = reader.calls[-1][2]["predicates"]
    assert len(preds) == 5 and "IS NULL" in preds[0] and preds[-1].startswith('"end_of_period" >=')


def test_remote_readers_forward_query_and_staging():
    reader = Recorder()
    remote.read_remote_query(fake_spark(reader), {"sfUser": "someone"}, "SELECT * FROM loan_ledger LIMIT 5")
    assert reader.options_set()["query"] == "SELECT * FROM loan_ledger LIMIT 5"
    reader = Recorder()
    remote.read_staged_query(fake_spark(reader), "jdbc:wh://host/db", "SELECT country, count(*) FROM t GROUP BY 1", "s3a://bucket/tmp")
    opts = reader.options_set()
    assert opts["tempdir"] == "s3a://bucket/tmp" and opts["forward_spark_s3_credentials"] == "true"
    reader = Recorder()
    remote.read_staged_table(fake_spark(reader), "jdbc:wh://host/db", "loan_ledger", "s3a://bucket/tmp")
    assert reader.options_set()["dbtable"] == "loan_ledger"
