"""The monthly run adds what is new, sets bad records aside and leaves other countries' files alone."""

from __future__ import annotations

import glob
import os

from loanlens import schema as S
from loanlens.plans import monthly


def line(**values: str) -> str:
    return ",".join(values.get(c, "") for c in S.STATEMENT_COLUMNS) + "\n"


def drop(folder, name: str, *lines: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(",".join(S.STATEMENT_COLUMNS) + "\n" + "".join(lines))


def test_two_months(spark, tmp_path):
    # Made-up statements of three loans; the second month brings the first file again and two bad records.
    table, dropped = str(tmp_path / "ledger"), str(tmp_path / "dropped")
    monthly.add_by_country(spark.createDataFrame([], S.LEDGER), table)
    may = {"end_of_period": "05/31/2020", "due_to_ibrd": "5"}
    drop(dropped, "may.csv", line(loan_number="L1", country="India", **may), line(loan_number="L2", country="Peru", **may), line(loan_number="L3", **may))
    first = monthly.monthly_run(spark, table, dropped, str(tmp_path / "run1"))
    assert {tuple(r) for r in first.collect()} == {("India", 1, 1, 1, 5.0), ("Peru", 1, 1, 1, 5.0), (None, 1, 1, 1, 5.0)}

    files = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{table}/*/*.parquet")}
    june = {"end_of_period": "06/30/2020", "country": "India"}
    drop(dropped, "june.csv", line(loan_number="L1", due_to_ibrd="4", **june), line(**june), "L9,too,short\n")
    second = monthly.monthly_run(spark, table, dropped, str(tmp_path / "run2"))
    assert {tuple(r) for r in second.collect()} == {("India", 2, 1, 1, 4.0), ("Peru", 1, 0, 1, 5.0), (None, 1, 0, 1, 5.0)}
    refused = spark.read.parquet(str(tmp_path / "run2" / "quarantine")).collect()
    assert sorted((r["file_name"], r["malformed"]) for r in refused if r["malformed"]) == [("june.csv", "L9,too,short")] and len(refused) == 2
    later = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{table}/*/*.parquet")}
    assert files.items() <= later.items() and all("India" in f for f in later.keys() - files.keys())
    assert len(os.listdir(tmp_path / "run2" / "reports")) == 8

    third = monthly.monthly_run(spark, table, dropped, str(tmp_path / "run3"))
    assert sum(r["new_rows"] for r in third.collect()) == 0
