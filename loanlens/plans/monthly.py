"""The monthly run: new statement files into the ledger, country by country, and the reports anew.

The ledger is a folder of Parquet files with one partition per country.  A run
adds files to the partitions of countries with new statements and touches no
other, so its writing grows with the month and not with the ledger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens import schema as S
from loanlens.functions.cleaning import stripped
from loanlens.functions.dates import utc_date
from loanlens.operators import keys
from loanlens.operators.reports import exact_sum_parts, exact_sum_result
from loanlens.plans.periods import missing_statements
from loanlens.plans.snapshot import write_reports
from loanlens.sinks.layouts import write_partitioned
from loanlens.sources.csv_files import CHECKED_CSV, CHECKED_STATEMENT, checked_records, is_usable

# Partitions are named after a copy: folder names cannot tell empty text from NULL.
COUNTRY_FOLDER = "country_partition"


def add_by_country(rows: DataFrame, table: str) -> None:
    """Adds ledger rows to the ledger at ``table``, which is made if there is none."""
    write_partitioned(rows.withColumn(COUNTRY_FOLDER, F.col("country")), table, [COUNTRY_FOLDER], mode="append")


def read_ledger(spark: SparkSession, table: str) -> DataFrame:
    """The ledger that ``add_by_country`` keeps at ``table``."""
    return spark.read.schema(S.LEDGER).parquet(table).select(*S.LEDGER.names)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cleaned_ledger(ledger: DataFrame) -> DataFrame:
    """Ledger rows with stripped text and with dates in place of midnights."""
    return ledger.withColumns({c: stripped(c) for c in S.TEXT_COLUMNS} | {c: utc_date(c) for c in S.DATE_COLUMNS})


def monthly_run(spark: SparkSession, table: str, dropped: str, work_dir: str) -> DataFrame:
    """Loads the CSV files in the folder ``dropped`` into the ledger at ``table`` and reports on it.

    Records with other than 33 fields, or without loan number or period, go to
    ``quarantine`` under ``work_dir`` with their file's name.  Of the others, those
    are added whose loan and period the ledger lacks, so a file that comes again
    adds nothing.  ``current`` gets each loan's row at its latest period, and
    ``reports`` the eight portfolio reports on these.  ``work_dir`` must be new.

    Returns per country its rows, new_rows, loans (current rows) and due (what
    these owe the lender).
    """
    raw = spark.read.schema(CHECKED_STATEMENT).options(**CHECKED_CSV).csv(dropped)
    records = _stored(checked_records(raw), os.path.join(work_dir, "records"))
    records.where(~is_usable()).select("file_name", "malformed", "fields").write.parquet(os.path.join(work_dir, "quarantine"))

    before = read_ledger(spark, table)
    last = before.agg(F.max("serial_no")).first()[0] or 0
    # Stored first: the ledger is not read while it is written.
    new = missing_statements(before, records.where(is_usable()).select(*S.STATEMENT_COLUMNS))
    add_by_country(_stored(new, os.path.join(work_dir, "new")), table)
    ledger = read_ledger(spark, table)
    keys.assert_key(ledger, "serial_no")

    rows = cleaned_ledger(ledger)
    latest = keys.latest_row_per_key(rows.select(*S.STATEMENT_COLUMNS), "loan_number", "end_of_period")
    current = _stored(latest, os.path.join(work_dir, "current"))
    write_reports(current, os.path.join(work_dir, "reports"))

    counts = rows.groupBy("country").agg(F.count("*").alias("rows"), F.count_if(F.col("serial_no") > last).alias("new_rows"))
    dues = current.groupBy(F.col("country").alias("of_country")).agg(F.count("*").alias("loans"), *exact_sum_parts("due", "due_to_ibrd"))
    return counts.join(dues, F.col("country").eqNullSafe(F.col("of_country")), "left").select(
        "country", "rows", "new_rows", F.coalesce("loans", F.lit(0)).alias("loans"), exact_sum_result("due")
    )
