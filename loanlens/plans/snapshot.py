"""Jobs over the latest snapshot of loans: the eight portfolio reports, profiles and exports.

Each report job cleans the snapshot, computes the report, writes it in its
format under the checkpoint folder and returns the written rows read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens import schema as S
from loanlens import scratch
from loanlens.operators import profile, ranking, reports
from loanlens.operators.filters import negative_dues
from loanlens.operators.statement import clean_statement, null_counts
from loanlens.plans.cleaning_sql import clean_select
from loanlens.sinks import files
from loanlens.sources.tables import read_clean

SNAPSHOT = "loan_snapshot"

CLEAN_SNAPSHOT_SQL = clean_select(SNAPSHOT)

# Each report: its writer format and the schema it is read back with.
REPORT_FORMATS = {
    "loan_relations": "parquet",
    "zero_principal_loans": "parquet",
    "interest_rate_stats": "csv",
    "signing_lag_stats": "csv",
    "repayment_span_stats": "csv",
    "cancellation_share": "json",
    "country_scorecard": "json",
    "principal_stats": "json",
}

REPORTS = {
    "loan_relations": reports.loan_relations,
    "zero_principal_loans": reports.zero_principal_loans,
    "interest_rate_stats": reports.interest_rate_stats,
    "signing_lag_stats": reports.signing_lag_stats,
    "repayment_span_stats": reports.repayment_span_stats,
    "cancellation_share": reports.cancellation_share,
    "country_scorecard": reports.country_scorecard,
    "principal_stats": reports.principal_stats,
}

# The columns that these reports use.
REPORT_COLUMNS = sorted(
    {*reports.RELATION_COLUMNS, *reports.ZERO_PRINCIPAL_COLUMNS, "agreement_signing_date", "board_approval_date", "first_repayment_date", "last_repayment_date"}
)


def _snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_clean(spark, tables_dir, SNAPSHOT)


def _written_report(spark: SparkSession, name: str, report: DataFrame) -> DataFrame:
    fmt = REPORT_FORMATS[name]
    path = scratch.new_folder(spark, name)
    files.write_report(report, path, fmt)
    return files.read_report(spark, path, fmt, report.schema)


# What each report tells.
REPORT_PURPOSES = {
    "loan_relations": "the distinct borrower, country, guarantor, status and type combinations",
    "zero_principal_loans": "the loans whose original principal is exactly zero",
    "interest_rate_stats": "interest-rate average, maximum and minimum per country, status and type "
    "for the seven report countries",
    "signing_lag_stats": "days from board approval to agreement signing per status and type",
    "repayment_span_stats": "days from first to last repayment per status and type",
    "cancellation_share": "fully cancelled loans per country and their share of all of them",
    "country_scorecard": "per country, loans with a status and the repaid and cancelled counts and rates",
    "principal_stats": "original principal average, maximum and minimum per region, status and type",
}


def _report_job(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return _written_report(spark, name, REPORTS[name](_snapshot(spark, tables_dir)))

    job.__name__ = f"{name}_job"
    job.__doc__ = (
        f"Report of {REPORT_PURPOSES[name]}: cleans the snapshot, writes the report as "
        f"{REPORT_FORMATS[name]} and returns the written rows."
    )
    return job


loan_relations_job = _report_job("loan_relations")
zero_principal_loans_job = _report_job("zero_principal_loans")
interest_rate_stats_job = _report_job("interest_rate_stats")
signing_lag_stats_job = _report_job("signing_lag_stats")
repayment_span_stats_job = _report_job("repayment_span_stats")
cancellation_share_job = _report_job("cancellation_share")
country_scorecard_job = _report_job("country_scorecard")
principal_stats_job = _report_job("principal_stats")


def country_scorecard_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country scorecard as a DataFrame, without writing it."""
    return reports.country_scorecard(_snapshot(spark, tables_dir))


def write_reports(loans: DataFrame, output_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Writes the eight reports on cleaned rows to ``output_dir/<report>``, each in its format.

    The columns that reports use are cached, so ``loans`` is computed once.
    Returns one row per report with its format and the number of rows written.
    """
    spark = loans.sparkSession
    loans = loans.select(*REPORT_COLUMNS).cache()
    try:
        written = []
        for name, build in REPORTS.items():
            fmt = REPORT_FORMATS[name]
            path = os.path.join(output_dir, name)
            report = build(loans)
            files.write_report(report, path, fmt, mode)
            written.append(
                files.read_report(spark, path, fmt, report.schema).agg(F.count("*").alias("rows"))
                .select(F.lit(name).alias("report"), F.lit(fmt).alias("format"), "rows")
            )
        out = written[0]
        for w in written[1:]:
            out = out.unionByName(w)
        return out
    finally:
        loans.unpersist()


def snapshot_report_exports(
    spark: SparkSession, snapshot_path: str, output_dir: str, overwrite: bool = False
) -> DataFrame:
    """The whole reporting job: cleans the snapshot and writes the eight reports, see ``write_reports``.

    An existing report folder fails the job unless ``overwrite``.
    """
    return write_reports(clean_statement(spark.read.parquet(snapshot_path)), output_dir, "overwrite" if overwrite else "errorifexists")


def snapshot_report_exports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the reporting job on the snapshot table into a fresh output folder."""
    out = scratch.new_folder(spark, "reports")
    return snapshot_report_exports(spark, os.path.join(tables_dir, f"{SNAPSHOT}.parquet"), out)


SCORECARD_FILE_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("total_loans", T.LongType()),
        T.StructField("count_of_repaid_loans", T.LongType()),
        T.StructField("repayment_rate", T.DoubleType()),
        T.StructField("count_of_cancelled_loans", T.LongType()),
        T.StructField("cancellation_rate", T.DoubleType()),
    ]
)


def sorted_single_file_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the country scorecard as one JSON Lines file ordered by total descending,
    then country with NULL last; returns the file's lines with their line numbers."""
    card = reports.country_scorecard(_snapshot(spark, tables_dir))
    path = scratch.new_folder(spark, "scorecard-file")
    files.export_single_file(
        card, path, [F.col("total_loans").desc(), F.col("country").asc_nulls_last()], fmt="json"
    )
    return files.read_lines_numbered(spark, path, SCORECARD_FILE_SCHEMA)


def ibrd_number_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest and largest IBRD-prefixed loan number of the snapshot, and how many rows carry one."""
    return profile.prefixed_range(_snapshot(spark, tables_dir), "loan_number", "IBRD", "loan_number")


def zero_principal_by_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-principal rows per loan status."""
    loans = _snapshot(spark, tables_dir)
    return profile.count_by(loans.where(F.col("original_principal_amount") == 0), "loan_status")


def null_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs per cleaned statement column of the snapshot, 33 rows."""
    return null_counts(_snapshot(spark, tables_dir), S.STATEMENT_COLUMNS)


def distinct_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct statement periods of the snapshot, NULL included."""
    return profile.distinct_values(_snapshot(spark, tables_dir), "end_of_period")


def country_guarantors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct country and guarantor combinations, sorted by country."""
    loans = _snapshot(spark, tables_dir)
    return profile.distinct_values(
        loans, "country_code", "country", "guarantor", "guarantor_country_code"
    ).orderBy(F.col("country").asc_nulls_first())


def top_loans_held_per_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans ranked by loans held within each country, ranks 1 to 20 with ties."""
    return ranking.top_per_group(_snapshot(spark, tables_dir), "country", "loans_held", 20)


def top_cancelled_countries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five countries with the most fully cancelled loans."""
    return ranking.top_cancelled_countries(_snapshot(spark, tables_dir), 5)


def negative_dues_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose amount due to the lender is negative."""
    return negative_dues(_snapshot(spark, tables_dir))


# ---------------------------------------------------------------- SQL statements of the results

_L = f"WITH loans AS ({CLEAN_SNAPSHOT_SQL})\n"

LOAN_RELATIONS_SQL = _L + """SELECT DISTINCT country_code, country, region, borrower, guarantor,
  guarantor_country_code, loan_status, loan_type FROM loans"""

ZERO_PRINCIPAL_LOANS_SQL = _L + """SELECT original_principal_amount, cancelled_amount, loan_status,
  loan_type, country, interest_rate, project_name FROM loans WHERE original_principal_amount = 0"""

INTEREST_RATE_STATS_SQL = _L + """SELECT country, loan_status, loan_type,
  round(avg(CAST(interest_rate AS DOUBLE)), 6) AS avg_interest_rate,
  round(max(CAST(interest_rate AS DOUBLE)), 6) AS max_interest_rate,
  round(min(CAST(interest_rate AS DOUBLE)), 6) AS min_interest_rate
FROM loans WHERE country IN ('India', 'China', 'Japan', 'World', 'Zimbabwe', 'Bolivia', 'Nepal')
GROUP BY country, loan_status, loan_type"""

SIGNING_LAG_STATS_SQL = _L + """SELECT loan_status, loan_type,
  CAST(max(d) AS INTEGER) AS max_days_signing, avg(d) AS avg_days_signing,
  CAST(min(d) AS INTEGER) AS min_days_signing
FROM (SELECT *, datediff('day', board_approval_date, agreement_signing_date) AS d FROM loans)
GROUP BY loan_status, loan_type"""

REPAYMENT_SPAN_STATS_SQL = _L + """SELECT loan_status, loan_type,
  CAST(max(d) AS INTEGER) AS max_days_repayment, avg(d) AS avg_days_repayment,
  CAST(min(d) AS INTEGER) AS min_days_repayment
FROM (SELECT *, datediff('day', first_repayment_date, last_repayment_date) AS d FROM loans)
GROUP BY loan_status, loan_type"""

CANCELLATION_SHARE_SQL = _L + """SELECT country, count,
  count * 100 / sum(count) OVER () AS percentage_of_loans_cancelled
FROM (SELECT country, CAST(count(*) AS BIGINT) AS count FROM loans
      WHERE loan_status = 'Fully Cancelled' GROUP BY country)"""

COUNTRY_SCORECARD_SQL = _L + """SELECT country, total_loans, count_of_repaid_loans,
  CASE WHEN total_loans > 0 THEN count_of_repaid_loans / total_loans * 100 END AS repayment_rate,
  count_of_cancelled_loans,
  CASE WHEN total_loans > 0 THEN count_of_cancelled_loans / total_loans * 100 END AS cancellation_rate
FROM (SELECT country, CAST(count(loan_status) AS BIGINT) AS total_loans,
        CAST(count(CASE WHEN loan_status = 'Fully Repaid' THEN 1 END) AS BIGINT) AS count_of_repaid_loans,
        CAST(count(CASE WHEN loan_status = 'Fully Cancelled' THEN 1 END) AS BIGINT) AS count_of_cancelled_loans
      FROM loans GROUP BY country)"""

PRINCIPAL_STATS_SQL = _L + """SELECT region, loan_status, loan_type,
  avg(original_principal_amount) AS avg_original_principal_amount,
  round(max(original_principal_amount), 6) AS max_original_principal_amount,
  round(min(original_principal_amount), 6) AS min_original_principal_amount
FROM loans GROUP BY region, loan_status, loan_type"""

SORTED_SINGLE_FILE_EXPORT_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY total_loans DESC, country ASC NULLS LAST) AS INTEGER) AS line_no, *\n"
    f"FROM ({COUNTRY_SCORECARD_SQL})"
)

IBRD_NUMBER_RANGE_SQL = _L + """SELECT min(loan_number) AS min_loan_number, max(loan_number) AS max_loan_number,
  CAST(count(*) AS BIGINT) AS ibrd_rows FROM loans WHERE starts_with(loan_number, 'IBRD')"""

ZERO_PRINCIPAL_BY_STATUS_SQL = _L + """SELECT loan_status, CAST(count(*) AS BIGINT) AS count
FROM loans WHERE original_principal_amount = 0 GROUP BY loan_status"""

NULL_COUNTS_SQL = _L + "SELECT column_name, CAST(nulls AS BIGINT) AS nulls FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count_if(\"{c}\" IS NULL) AS nulls FROM loans" for c in S.STATEMENT_COLUMNS
) + ")"

DISTINCT_PERIODS_SQL = _L + "SELECT DISTINCT end_of_period FROM loans"

COUNTRY_GUARANTORS_SQL = _L + """SELECT DISTINCT country_code, country, guarantor, guarantor_country_code
FROM loans"""

TOP_LOANS_HELD_PER_COUNTRY_SQL = _L + """SELECT country, loans_held, rank FROM (
  SELECT country, loans_held,
    CAST(rank() OVER (PARTITION BY country ORDER BY loans_held DESC NULLS LAST) AS INTEGER) AS rank
  FROM loans) WHERE rank <= 20"""

TOP_CANCELLED_COUNTRIES_SQL = _L + """SELECT CAST(row_number() OVER (ORDER BY count DESC, country ASC NULLS LAST) AS INTEGER) AS rank,
  country, count
FROM (SELECT country, CAST(count(*) AS BIGINT) AS count FROM loans
      WHERE loan_status = 'Fully Cancelled' GROUP BY country)
ORDER BY rank LIMIT 5"""

NEGATIVE_DUES_SQL = _L + "SELECT loan_number, due_to_ibrd FROM loans WHERE due_to_ibrd < 0"
