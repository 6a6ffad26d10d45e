"""Jobs that follow loans over the statement history, check it, and load new snapshots into the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens import schema as S
from loanlens import scratch
from loanlens.functions.dates import SECONDS_PER_DAY, utc_date
from loanlens.operators import keys, periods, rules
from loanlens.plans.cleaning_sql import clean_select
from loanlens.sources.tables import read_clean, read_table

HISTORY = "loan_history"

# What every row of the history should meet.
STATEMENT_RULES = {
    "period_present": "end_of_period IS NOT NULL",
    "borrower_present": "borrower IS NOT NULL",
    "due_not_negative": "due_to_ibrd >= 0",
    "principal_not_zero": "original_principal_amount <> 0",
}


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = scratch.new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def statement_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly statements that the history lacks, loan by loan, so that they can be loaded again."""
    return periods.statement_gaps(read_clean(spark, tables_dir, HISTORY))


def loan_terms_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history as a stored table of changes: one row per loan and span of periods with the same terms."""
    return _stored(periods.terms_history(read_clean(spark, tables_dir, HISTORY)), "terms-history")


def repayment_progress_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each region's loans are repaid and how long they still run; the figures per loan and period are stored."""
    progress = _stored(periods.repayment_progress(read_clean(spark, tables_dir, HISTORY)), "repayment-progress")
    return periods.progress_by_region(progress)


def vintage_progress_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the loans approved in a year was cancelled, disbursed and repaid at each age."""
    return periods.vintage_progress(read_clean(spark, tables_dir, HISTORY))


def check_rules(loans: DataFrame, conditions: dict[str, str], path: str) -> DataFrame:
    """Counts how rows meet the named SQL ``conditions``, and sorts the rows by them.

    Rows that break a rule go to ``path/outcome=quarantine`` with the names of the
    rules they break, all others to ``path/outcome=accepted``.  The rows are checked
    and written in one pass; the counts come from what was written.
    """
    outcome = F.when(F.size(rules.BROKEN) > 0, "quarantine").otherwise("accepted")
    rules.with_broken_rules(loans, conditions).withColumn("outcome", outcome).write.partitionBy("outcome").parquet(path)
    written = T.StructType([*loans.schema.fields, T.StructField("outcome", T.StringType())])
    return rules.rule_counts(loans.sparkSession.read.schema(written).parquet(path), conditions)


def statement_rule_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the history that meet, break or leave open each of the usual rules; those that break one are set aside."""
    return check_rules(read_clean(spark, tables_dir, HISTORY), STATEMENT_RULES, scratch.new_folder(spark, "rule-check"))


def missing_statements(ledger: DataFrame, statements: DataFrame) -> DataFrame:
    """The cleaned ``statements`` that the ledger lacks, as rows of the ledger.

    A statement is known if the ledger has its loan number and period.  New rows
    are numbered on from the ledger's greatest key.
    """
    known = ledger.select(F.col("loan_number").alias("known_loan"), utc_date("end_of_period").alias("known_period")).distinct()
    same = F.col("loan_number").eqNullSafe(F.col("known_loan")) & F.col("end_of_period").eqNullSafe(F.col("known_period"))
    new = keys.deduplicate(statements.join(known, same, "left_anti"))
    numbered = keys.number_rows(new, ["loan_number", "end_of_period"], min_ranges=statements.rdd.getNumPartitions())
    last = ledger.agg(F.max("serial_no")).first()[0] or 0
    midnights = {c: F.timestamp_seconds(F.unix_date(c).cast("bigint") * SECONDS_PER_DAY) for c in S.DATE_COLUMNS}
    return numbered.withColumns({"serial_no": F.col("serial_no") + last, **midnights})


def extend_ledger(ledger: DataFrame, snapshot: DataFrame, path: str) -> DataFrame:
    """Writes the ledger and the statements of ``snapshot`` it lacks to ``path``; returns the table."""
    added = missing_statements(ledger, snapshot)
    ledger.select(*added.columns).unionByName(added).write.parquet(path)
    extended = ledger.sparkSession.read.parquet(path)
    keys.assert_key(extended, "serial_no")
    return extended


def ledger_snapshot_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger with the statements of the new snapshot that it lacked."""
    ledger, snapshot = read_table(spark, tables_dir, "loan_ledger"), read_clean(spark, tables_dir, "loan_snapshot")
    return extend_ledger(ledger, snapshot, scratch.new_folder(spark, "extended-ledger"))


# ---------------------------------------------------------------- SQL statements of the results

_ORDER = ", ".join(f'"{c}" ASC NULLS LAST' for c in S.STATEMENT_COLUMNS)
_LOANS = f"WITH loans AS (SELECT DISTINCT * FROM ({clean_select(HISTORY)}))"
_PER_PERIOD = f"""{_LOANS}, picked AS (
  SELECT * FROM loans WHERE loan_number IS NOT NULL AND end_of_period IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY loan_number, end_of_period ORDER BY {_ORDER}) = 1)"""

STATEMENT_GAPS_SQL = f"""{_LOANS}, bounds AS (
  SELECT loan_number, date_trunc('month', min(end_of_period)) AS low, date_trunc('month', max(end_of_period)) AS high,
    count(*) - count(end_of_period) AS undated_rows
  FROM loans WHERE loan_number IS NOT NULL GROUP BY loan_number),
months AS (SELECT loan_number, undated_rows, unnest(generate_series(low, high, INTERVAL 1 MONTH)) AS month FROM bounds),
missing AS (
  SELECT *, date_diff('month', DATE '1900-01-01', month) - row_number() OVER (PARTITION BY loan_number ORDER BY month) AS gap
  FROM months m WHERE NOT EXISTS (
    SELECT 1 FROM loans l WHERE l.loan_number = m.loan_number AND date_trunc('month', l.end_of_period) = m.month))
SELECT loan_number, last_day(min(month)) AS missing_from, last_day(max(month)) AS missing_to,
  count(*) AS missing_periods, any_value(undated_rows) AS undated_rows
FROM missing GROUP BY loan_number, gap"""

LOAN_TERMS_HISTORY_SQL = f"""{_PER_PERIOD}, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY loan_number ORDER BY end_of_period)
    - row_number() OVER (PARTITION BY loan_number, borrower, guarantor, loan_type, loan_status, interest_rate ORDER BY end_of_period) AS run
  FROM picked)
SELECT loan_number, min(end_of_period) AS valid_from, max(end_of_period) AS valid_to, count(*) AS periods,
  max(end_of_period) = max(max(end_of_period)) OVER (PARTITION BY loan_number) AS is_latest,
  borrower, guarantor, loan_type, loan_status, interest_rate
FROM numbered GROUP BY loan_number, run, borrower, guarantor, loan_type, loan_status, interest_rate"""

REPAYMENT_PROGRESS_SQL = f"""{_PER_PERIOD}, progress AS (
  SELECT *, repaid_to_ibrd / NULLIF(disbursed_amount, 0) * 100 AS share,
    CASE WHEN last_repayment_date IS NOT NULL THEN greatest(0, date_diff('month', end_of_period, last_repayment_date)) END AS months
  FROM picked)
SELECT region, count(DISTINCT loan_number) AS loans, count(*) AS loan_periods,
  avg(share) AS avg_repaid_share, max(share) AS max_repaid_share, min(share) AS min_repaid_share,
  avg(months) AS avg_periods_left, max(months) AS max_periods_left, min(months) AS min_periods_left
FROM progress GROUP BY region"""

VINTAGE_PROGRESS_SQL = f"""{_LOANS}, picked AS (
  SELECT *, year(board_approval_date) AS approval_year, year(end_of_period) - year(board_approval_date) AS age
  FROM loans WHERE loan_number IS NOT NULL AND end_of_period >= board_approval_date AND original_principal_amount IS NOT NULL
    AND cancelled_amount IS NOT NULL AND disbursed_amount IS NOT NULL AND repaid_to_ibrd IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY loan_number, approval_year, age ORDER BY end_of_period DESC, {_ORDER}) = 1)
SELECT approval_year, age, count(*) AS loans, sum(original_principal_amount) AS principal,
  sum(cancelled_amount) / NULLIF(sum(original_principal_amount), 0) * 100 AS cancelled_share,
  sum(disbursed_amount) / NULLIF(sum(original_principal_amount), 0) * 100 AS disbursed_share,
  sum(repaid_to_ibrd) / NULLIF(sum(disbursed_amount), 0) * 100 AS repaid_share
FROM picked GROUP BY approval_year, age"""

STATEMENT_RULE_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS rule, count_if({condition}) AS passed, count_if(NOT ({condition})) AS failed, "
    f"count_if(({condition}) IS NULL) AS unknown FROM ({clean_select(HISTORY)})"
    for name, condition in STATEMENT_RULES.items()
)

LEDGER_SNAPSHOT_LOAD_SQL = f"""WITH new AS (
  SELECT DISTINCT * FROM ({clean_select("loan_snapshot")}) s WHERE NOT EXISTS (
    SELECT 1 FROM loan_ledger l WHERE l.loan_number IS NOT DISTINCT FROM s.loan_number
      AND CAST(l.end_of_period AT TIME ZONE 'UTC' AS DATE) IS NOT DISTINCT FROM s.end_of_period))
SELECT serial_no, {", ".join(S.STATEMENT_COLUMNS)} FROM loan_ledger
UNION ALL
SELECT row_number() OVER (ORDER BY loan_number ASC NULLS LAST, end_of_period ASC NULLS LAST, {_ORDER})
    + (SELECT coalesce(max(serial_no), 0) FROM loan_ledger),
  {", ".join(f"CAST({c} AS TIMESTAMPTZ)" if c in S.DATE_COLUMNS else c for c in S.STATEMENT_COLUMNS)} FROM new"""
