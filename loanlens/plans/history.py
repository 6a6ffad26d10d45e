"""Jobs that clean, key and summarise statement histories.

The history holds one row per loan per period, with exact repeats and rows
that arrive out of order; these jobs type it, drop exact repeats, number it,
pick each loan's latest row and summarise it per period.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens import schema as S
from loanlens import scratch
from loanlens.operators import keys, reports
from loanlens.operators.statement import apply_statement_schema, clean_statement, parse_failures
from loanlens.plans.cleaning_sql import clean_select, column_list, typed_sql
from loanlens.sinks import layouts
from loanlens.sinks.files import write_parquet
from loanlens.sources.tables import read_clean, read_table

HISTORY = "loan_history"
SNAPSHOT = "loan_snapshot"

# Countries whose partitions the reload job replaces with history rows.
RELOAD_COUNTRIES = ["India", "Nepal"]


def clean_statement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history as typed, trimmed loan rows, one per input row."""
    path = scratch.new_folder(spark, "clean-statement")
    write_parquet(read_clean(spark, tables_dir, HISTORY), path)
    return spark.read.parquet(path)


def apply_statement_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot named and typed by position, text columns left exactly as given."""
    return apply_statement_schema(read_table(spark, tables_dir, SNAPSHOT))


def statement_parse_failures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per typed column of the history: values present and values that could not be read."""
    return parse_failures(read_table(spark, tables_dir, HISTORY))


def deduplicate_statement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned history with rows equal in all 33 columns kept once."""
    return keys.deduplicate(read_clean(spark, tables_dir, HISTORY))


def keyed_statement(loans: DataFrame) -> DataFrame:
    """Distinct cleaned rows numbered 1..N as serial_no, by loan number then period, NULLs last."""
    return keys.number_rows(
        keys.deduplicate(loans), ["loan_number", "end_of_period"], min_ranges=loans.rdd.getNumPartitions()
    )


def load_keyed_history(spark: SparkSession, history_path: str, database: str, table: str) -> DataFrame:
    """Builds the keyed history table ``database.table`` from raw history files.

    Creates the database and the typed table, drops exact repeats, numbers the
    rows gap-free, checks that serial_no is a key and inserts the rows.
    Returns the table.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = f"`{database}`.`{table}`"
    spark.catalog.createTable(f"{database}.{table}", schema=S.KEYED_STATEMENT, source="parquet")
    keyed = keyed_statement(clean_statement(spark.read.parquet(history_path)))
    keys.assert_numbered(keyed, "serial_no")
    keyed.write.insertInto(name)
    return spark.table(name)


def load_keyed_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the keyed history in a work database and returns it."""
    return load_keyed_history(
        spark,
        os.path.join(tables_dir, f"{HISTORY}.parquet"),
        scratch.work_database(spark),
        scratch.new_name("keyed_history"),
    )


def assign_serial_numbers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cleaned snapshot rows numbered 1..N: serial_no, loan_number, end_of_period."""
    keyed = keyed_statement(read_clean(spark, tables_dir, SNAPSHOT))
    return keyed.select("serial_no", "loan_number", "end_of_period")


def key_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot loan numbers that are NULL or on more than one row, with their row counts."""
    return keys.key_violations(read_clean(spark, tables_dir, SNAPSHOT), "loan_number")


def latest_row_per_loan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loan's history row at its latest statement period."""
    return keys.latest_row_per_key(read_clean(spark, tables_dir, HISTORY), "loan_number", "end_of_period")


def _distinct_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keys.deduplicate(read_clean(spark, tables_dir, HISTORY))


def portfolio_by_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per statement period and region: loans, rows and principal, disbursed, repaid and due totals."""
    return reports.portfolio_by_period(_distinct_history(spark, tables_dir))


def status_mix_by_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per statement period and loan status."""
    return reports.status_mix_by_period(_distinct_history(spark, tables_dir))


def country_scorecard_by_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country scorecard for every statement period of the history."""
    return reports.country_scorecard_by_period(_distinct_history(spark, tables_dir))


def loan_status_transitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status changes between consecutive month-end periods of the history, counted per period."""
    return reports.status_transitions(read_clean(spark, tables_dir, HISTORY))


def arrears_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period and country of the history: loans in repayment, those with an amount due,
    their share, and the amounts due to the lender and to third parties."""
    return reports.arrears_by_country(_distinct_history(spark, tables_dir))


def disbursement_pace_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and loan type of the history: months from board approval to full disbursement."""
    return reports.disbursement_pace(read_clean(spark, tables_dir, HISTORY))


def partition_count_guard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts the region/country partitions of the cleaned history and writes it only within 200."""
    loans = read_clean(spark, tables_dir, HISTORY)
    return layouts.guarded_partitioned_write(
        loans, scratch.new_folder(spark, "guarded"), ["region", "country"], layouts.DEFAULT_PARTITION_LIMIT
    )


def reload_partitions(base: DataFrame, updates: DataFrame, path: str, column: str) -> DataFrame:
    """Writes ``base`` partitioned by ``column``, then overwrites only the partitions
    present in ``updates``; returns the table read back in statement order."""
    layouts.write_partitioned(base, path, [column], mode="errorifexists")
    layouts.write_partitioned(updates, path, [column], mode="overwrite", replace_present_only=True)
    return layouts.read_partitioned(base.sparkSession, path, base.schema)


def reload_table(base: DataFrame, updates: DataFrame, table: str, column: str) -> DataFrame:
    """Saves ``base`` as catalog table ``table`` partitioned by ``column``, then
    replaces only the partitions present in ``updates``; returns the table in
    the column order of ``base``."""
    layouts.save_partitioned_table(base, table, [column])
    layouts.reload_table_partitions(updates, table)
    return base.sparkSession.table(table).select(*[f"`{c}`" for c in base.columns])


def country_partitioned_reload_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot kept in a table partitioned by country, with India and Nepal reloaded from the history."""
    snapshot = read_clean(spark, tables_dir, SNAPSHOT)
    updates = read_clean(spark, tables_dir, HISTORY).where(F.col("country").isin(RELOAD_COUNTRIES))
    table = f"{scratch.work_database(spark)}.{scratch.new_name('loans_by_country')}"
    return reload_table(snapshot, updates, table, "country")


def region_country_partitioned_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned snapshot written in region, then country directories, read back."""
    snapshot = read_clean(spark, tables_dir, SNAPSHOT)
    path = scratch.new_folder(spark, "by-region-country")
    layouts.write_partitioned(snapshot, path, ["region", "country"], mode="overwrite")
    return layouts.read_partitioned(spark, path, snapshot.schema)


def save_and_register_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned snapshot saved as Parquet, registered by name and read through the catalog."""
    snapshot = read_clean(spark, tables_dir, SNAPSHOT)
    name = f"{scratch.work_database(spark)}.{scratch.new_name('snapshot')}"
    return layouts.save_and_register(snapshot, scratch.new_folder(spark, "saved"), name)


# ---------------------------------------------------------------- SQL statements of the results

CLEAN_HISTORY_SQL = clean_select(HISTORY)
CLEAN_SNAPSHOT_SQL = clean_select(SNAPSHOT)

_H = f"WITH loans AS ({CLEAN_HISTORY_SQL})\n"
_HD = f"WITH loans AS (SELECT DISTINCT * FROM ({CLEAN_HISTORY_SQL}))\n"
_S = f"WITH loans AS ({CLEAN_SNAPSHOT_SQL})\n"
_SD = f"WITH loans AS (SELECT DISTINCT * FROM ({CLEAN_SNAPSHOT_SQL}))\n"

CLEAN_STATEMENT_SQL = CLEAN_HISTORY_SQL

APPLY_STATEMENT_SCHEMA_SQL = "SELECT\n  " + ",\n  ".join(
    (f'"{c}"' if c in S.TEXT_COLUMNS else f'{typed_sql(c)} AS "{c}"') for c in S.STATEMENT_COLUMNS
) + f"\nFROM {SNAPSHOT}"

STATEMENT_PARSE_FAILURES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
  CAST(count_if(NULLIF(trim("{c}"), '') IS NOT NULL) AS BIGINT) AS present,
  CAST(count_if(NULLIF(trim("{c}"), '') IS NOT NULL AND ({typed_sql(c)}) IS NULL) AS BIGINT) AS failed
FROM {HISTORY}"""
    for c in S.TYPED_COLUMNS
)

DEDUPLICATE_STATEMENT_SQL = _HD + "SELECT * FROM loans"

_ORDER_ALL = ", ".join(
    f'"{c}" ASC NULLS LAST'
    for c in ["loan_number", "end_of_period"] + [c for c in S.STATEMENT_COLUMNS if c not in ("loan_number", "end_of_period")]
)

LOAD_KEYED_HISTORY_SQL = _HD + f"SELECT CAST(row_number() OVER (ORDER BY {_ORDER_ALL}) AS BIGINT) AS serial_no, * FROM loans"

ASSIGN_SERIAL_NUMBERS_SQL = _SD + """SELECT CAST(row_number() OVER (ORDER BY loan_number ASC NULLS LAST,
  end_of_period ASC NULLS LAST) AS BIGINT) AS serial_no, loan_number, end_of_period FROM loans"""

KEY_VIOLATIONS_SQL = _S + """SELECT loan_number, CAST(count(*) AS BIGINT) AS count FROM loans
GROUP BY loan_number HAVING count(*) >= 2 OR loan_number IS NULL"""

_TIE_ORDER = ", ".join(f'"{c}" ASC NULLS LAST' for c in S.STATEMENT_COLUMNS)

LATEST_ROW_PER_LOAN_SQL = _HD + f"""SELECT {column_list()} FROM loans
WHERE loan_number IS NOT NULL AND end_of_period IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY loan_number ORDER BY end_of_period DESC, {_TIE_ORDER}) = 1"""

PORTFOLIO_BY_PERIOD_SQL = _HD + """SELECT end_of_period, region,
  CAST(count(DISTINCT loan_number) AS BIGINT) AS loans, CAST(count(*) AS BIGINT) AS rows,
  """ + ",\n  ".join(
    f"CAST(sum(CAST(CAST({src} AS VARCHAR) AS DECIMAL(38,10))) AS DOUBLE) AS {name}"
    for name, src in [
        ("principal", "original_principal_amount"),
        ("disbursed", "disbursed_amount"),
        ("repaid", "repaid_to_ibrd"),
        ("due", "due_to_ibrd"),
    ]
) + """
FROM loans GROUP BY end_of_period, region"""

STATUS_MIX_BY_PERIOD_SQL = _HD + """SELECT end_of_period, loan_status, CAST(count(*) AS BIGINT) AS count
FROM loans GROUP BY end_of_period, loan_status"""

COUNTRY_SCORECARD_BY_PERIOD_SQL = _HD + """SELECT end_of_period, country, total_loans, count_of_repaid_loans,
  CASE WHEN total_loans > 0 THEN count_of_repaid_loans / total_loans * 100 END AS repayment_rate,
  count_of_cancelled_loans,
  CASE WHEN total_loans > 0 THEN count_of_cancelled_loans / total_loans * 100 END AS cancellation_rate
FROM (SELECT end_of_period, country, CAST(count(loan_status) AS BIGINT) AS total_loans,
        CAST(count(CASE WHEN loan_status = 'Fully Repaid' THEN 1 END) AS BIGINT) AS count_of_repaid_loans,
        CAST(count(CASE WHEN loan_status = 'Fully Cancelled' THEN 1 END) AS BIGINT) AS count_of_cancelled_loans
      FROM loans GROUP BY end_of_period, country)"""

LOAN_STATUS_TRANSITIONS_SQL = _HD + """, per_period AS (
  SELECT loan_number, end_of_period, min(loan_status) AS status FROM loans
  WHERE loan_number IS NOT NULL AND end_of_period IS NOT NULL GROUP BY loan_number, end_of_period)
SELECT c.end_of_period, p.status AS from_status, c.status AS to_status, CAST(count(*) AS BIGINT) AS loans
FROM per_period c JOIN per_period p
  ON p.loan_number = c.loan_number AND p.end_of_period = last_day(c.end_of_period - INTERVAL 1 MONTH)
WHERE p.status IS DISTINCT FROM c.status
GROUP BY c.end_of_period, p.status, c.status"""

ARREARS_BY_COUNTRY_SQL = _HD + """SELECT end_of_period, country, loans_repaying, loans_with_due,
  CASE WHEN loans_repaying > 0 THEN loans_with_due / loans_repaying * 100 END AS share_with_due,
  due_to_lender, due_to_third_parties
FROM (
  SELECT end_of_period, country,
    CAST(count(DISTINCT CASE WHEN loan_status = 'Repaying' THEN loan_number END) AS BIGINT) AS loans_repaying,
    CAST(count(DISTINCT CASE WHEN loan_status = 'Repaying' AND due_to_ibrd > 0 THEN loan_number END) AS BIGINT)
      AS loans_with_due,
    CAST(sum(CAST(CAST(due_to_ibrd AS VARCHAR) AS DECIMAL(38,10))) AS DOUBLE) AS due_to_lender,
    CAST(sum(CAST(CAST(due_3rd_party AS VARCHAR) AS DECIMAL(38,10))) AS DOUBLE) AS due_to_third_parties
  FROM loans GROUP BY end_of_period, country)"""

DISBURSEMENT_PACE_SQL = _HD + """, per_loan AS (
  SELECT region, loan_type, loan_number, min(board_approval_date) AS approved,
    min(CASE WHEN undisbursed_amount > 0 THEN end_of_period END) AS first_pending,
    min(CASE WHEN undisbursed_amount = 0 AND disbursed_amount > 0 THEN end_of_period END) AS first_full
  FROM loans WHERE loan_number IS NOT NULL GROUP BY region, loan_type, loan_number),
timed AS (
  SELECT region, loan_type, CASE WHEN first_pending < first_full THEN first_full END AS reached, approved
  FROM per_loan)
SELECT region, loan_type, CAST(count(*) AS BIGINT) AS loans,
  CAST(count(reached) AS BIGINT) AS fully_disbursed_loans,
  avg(m) AS avg_months_to_full, CAST(max(m) AS INTEGER) AS max_months_to_full
FROM (SELECT *, (year(reached) - year(approved)) * 12 + month(reached) - month(approved) AS m FROM timed)
GROUP BY region, loan_type"""

PARTITION_COUNT_GUARD_SQL = _H + """SELECT CAST(count(*) AS BIGINT) AS partitions, count(*) <= 200 AS allowed
FROM (SELECT DISTINCT region, country FROM loans)"""

COUNTRY_PARTITIONED_RELOAD_SQL = f"""SELECT * FROM ({CLEAN_SNAPSHOT_SQL}) s
WHERE s.country IS NULL OR s.country NOT IN ('India', 'Nepal')
UNION ALL
SELECT * FROM ({CLEAN_HISTORY_SQL}) h WHERE h.country IN ('India', 'Nepal')"""

REGION_COUNTRY_PARTITIONED_SQL = CLEAN_SNAPSHOT_SQL

SAVE_AND_REGISTER_SQL = CLEAN_SNAPSHOT_SQL
