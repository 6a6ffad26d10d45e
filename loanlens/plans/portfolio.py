"""Jobs on borrowers, terms and statements that compare rows with each other."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens import schema as S
from loanlens import scratch
from loanlens.functions.numbers import to_decimal
from loanlens.operators import asof, estimates, exposure, forecast, keys, names, periods, revisions, subtotals
from loanlens.plans.cleaning_sql import clean_select
from loanlens.plans.periods import HISTORY, LOAN_TERMS_HISTORY_SQL
from loanlens.sources.tables import read_clean

SNAPSHOT = "loan_snapshot"

MILESTONES = {"approval": "board_approval_date", "signing": "agreement_signing_date", "closing": "closed_date_most_recent"}


def terms_at_milestones(history: DataFrame) -> DataFrame:
    """The terms last known when each loan was approved, signed and closed; NULL where its history starts later."""
    latest = keys.latest_row_per_key(history, "loan_number", "end_of_period")
    dates = F.array(*[F.struct(F.lit(name).alias("milestone"), F.col(c).alias("milestone_date")) for name, c in MILESTONES.items()])
    reached = latest.select("loan_number", F.inline(dates)).where("milestone_date IS NOT NULL")
    spans = periods.terms_history(history).select("loan_number", "valid_from", *periods.TERMS)
    return asof.last_before(reached, spans, ["loan_number"], "milestone_date", "valid_from")


def terms_at_milestones_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The terms that were valid when the loans of the history were approved, signed and closed."""
    return terms_at_milestones(read_clean(spark, tables_dir, HISTORY))


def peak_borrower_exposure(loans: DataFrame) -> DataFrame:
    """Per country and borrower, the greatest amount committed in loans that run at the same time, and when.

    A loan runs from its signing to its last repayment with its principal less what was cancelled.
    """
    current = keys.one_row_per_key(loans, ["loan_number"], latest="end_of_period", undated=True)
    amount = to_decimal("original_principal_amount") - to_decimal("cancelled_amount")
    running = current.withColumn("amount", amount).dropna(subset=["amount", "borrower"]).where("last_repayment_date >= agreement_signing_date")
    found = exposure.greatest_at_once(running, ["country", "borrower"], "amount", "agreement_signing_date", "last_repayment_date")
    return found.withColumnRenamed("spans", "loans")


def peak_borrower_exposure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greatest exposure to each borrower of the snapshot."""
    return peak_borrower_exposure(read_clean(spark, tables_dir, SNAPSHOT))


def portfolio_subtotals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans, projects and principal of the snapshot per region, country and borrower, with all subtotals."""
    return subtotals.portfolio_subtotals(keys.deduplicate(read_clean(spark, tables_dir, SNAPSHOT)))


def period_range_estimates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimates for every range of years from stored summaries; how far they are off is stored beside them."""
    folder = scratch.new_folder(spark, "period-summaries")
    history = read_clean(spark, tables_dir, HISTORY)
    estimates.period_summaries(history).write.parquet(os.path.join(folder, "summaries"))
    summaries = spark.read.parquet(os.path.join(folder, "summaries"))
    found = estimates.estimate_ranges(summaries, estimates.year_ranges(summaries))
    estimates.measured_errors(found, history).write.parquet(os.path.join(folder, "errors"))
    return found


def statement_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans added, removed or changed from each monthly statement of the history to the next."""
    return revisions.statement_changes(read_clean(spark, tables_dir, HISTORY))


def borrower_name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of the history's borrowers, with one name proposed for each group."""
    return names.name_variants(read_clean(spark, tables_dir, HISTORY))


def repayment_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each country of the snapshot is expected to repay to the lender in each calendar year."""
    return forecast.repayments_by_year(keys.latest_row_per_key(read_clean(spark, tables_dir, SNAPSHOT), "loan_number", "end_of_period"))


# ---------------------------------------------------------------- SQL statements of the results

_ORDER = ", ".join(f'"{c}" ASC NULLS LAST' for c in S.STATEMENT_COLUMNS)

TERMS_AT_MILESTONES_SQL = f"""WITH latest AS (
  SELECT * FROM ({clean_select(HISTORY)}) WHERE loan_number IS NOT NULL AND end_of_period IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY loan_number ORDER BY end_of_period DESC, {_ORDER}) = 1),
reached AS ({" UNION ALL ".join(f"SELECT loan_number, '{m}' AS milestone, {c} AS milestone_date FROM latest WHERE {c} IS NOT NULL" for m, c in MILESTONES.items())})
SELECT r.loan_number, milestone, milestone_date, valid_from, {", ".join(periods.TERMS)}
FROM reached r ASOF LEFT JOIN ({LOAN_TERMS_HISTORY_SQL}) t ON r.loan_number = t.loan_number AND r.milestone_date >= t.valid_from"""

PEAK_BORROWER_EXPOSURE_SQL = f"""WITH picked AS (
  SELECT * FROM ({clean_select(SNAPSHOT)}) WHERE loan_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY loan_number ORDER BY end_of_period DESC NULLS LAST, {_ORDER}) = 1),
loans AS (
  SELECT coalesce(country, '-') AS place, country, borrower, agreement_signing_date AS a, last_repayment_date AS b,
    CAST(TRY_CAST(original_principal_amount AS DECIMAL(20, 3)) - TRY_CAST(cancelled_amount AS DECIMAL(20, 3)) AS DECIMAL(38, 3)) AS amount
  FROM picked WHERE borrower IS NOT NULL AND last_repayment_date >= agreement_signing_date AND amount IS NOT NULL),
days AS (SELECT place, borrower, a AS day FROM loans UNION SELECT place, borrower, b + 1 FROM loans),
totals AS (
  SELECT *, lead(day) OVER (PARTITION BY place, borrower ORDER BY day) - 1 AS until FROM (
    SELECT d.place, d.borrower, d.day, sum(amount) AS total
    FROM days d LEFT JOIN loans l ON l.place = d.place AND l.borrower = d.borrower AND d.day BETWEEN a AND b GROUP BY ALL)),
peaks AS (
  SELECT *, coalesce(day > lag(until) OVER (PARTITION BY place, borrower ORDER BY day) + 1, false) AS broken FROM (
    SELECT * FROM totals WHERE total IS NOT NULL QUALIFY total = max(total) OVER (PARTITION BY place, borrower))),
runs AS (SELECT *, count_if(broken) OVER (PARTITION BY place, borrower ORDER BY day) AS run FROM peaks)
SELECT country, l.borrower, l.loans, total AS peak, min(day) AS peak_from, max(until) AS peak_to
FROM runs r JOIN (SELECT place, country, borrower, count(*) AS loans FROM loans GROUP BY ALL) l ON l.place = r.place AND l.borrower = r.borrower
WHERE run = 0 GROUP BY ALL"""

PORTFOLIO_SUBTOTALS_SQL = f"""SELECT
  coalesce(nullif(concat_ws('+', CASE WHEN grouping(region) = 0 THEN 'region' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
    CASE WHEN grouping(borrower) = 0 THEN 'borrower' END), ''), 'total') AS level,
  region, country, borrower, count(DISTINCT loan_number) AS loans, count(DISTINCT project_id) AS projects,
  sum(original_principal_amount) AS principal
FROM (SELECT DISTINCT * FROM ({clean_select(SNAPSHOT)})) GROUP BY CUBE (region, country, borrower)"""

_COMPARED = ", ".join(revisions.COMPARED)


def _values(side: str, c: str) -> str:
    # Adding 0 makes -0 and 0 the same text.
    text = f"coalesce(CAST({c}{' + 0' if c in S.AMOUNT_COLUMNS else ''} AS VARCHAR), chr(1))"
    return f"list(DISTINCT {text} ORDER BY {text}) FILTER (side = '{side}')"


_DIFFERENT = ", ".join(f"CASE WHEN {_values('old', c)} IS DISTINCT FROM {_values('new', c)} THEN '{c}' END" for c in revisions.COMPARED)

STATEMENT_CHANGES_SQL = f"""WITH loans AS (SELECT * FROM ({clean_select(HISTORY)}) WHERE loan_number IS NOT NULL AND end_of_period IS NOT NULL),
spans AS (SELECT end_of_period AS period, lag(end_of_period) OVER (ORDER BY end_of_period) AS before FROM (SELECT DISTINCT end_of_period FROM loans)),
new AS (SELECT period, loan_number, {_COMPARED} FROM loans JOIN spans ON end_of_period = period WHERE before IS NOT NULL),
old AS (SELECT period, loan_number, {_COMPARED} FROM loans JOIN spans ON end_of_period = before),
rest AS (
  SELECT 'new' AS side, * FROM (SELECT * FROM new EXCEPT ALL SELECT * FROM old)
  UNION ALL SELECT 'old', * FROM (SELECT * FROM old EXCEPT ALL SELECT * FROM new))
SELECT period AS end_of_period, loan_number,
  CASE WHEN removed_rows = 0 THEN 'added' WHEN added_rows = 0 THEN 'removed' ELSE 'changed' END AS change, removed_rows, added_rows,
  CASE WHEN removed_rows = 0 OR added_rows = 0 THEN [] ELSE list_filter(columns, lambda c: c IS NOT NULL) END AS changed_columns
FROM (
  SELECT period, loan_number, count_if(side = 'old') AS removed_rows, count_if(side = 'new') AS added_rows, [{_DIFFERENT}] AS columns
  FROM rest GROUP BY period, loan_number)"""

REPAYMENT_FORECAST_SQL = f"""WITH latest AS (
  SELECT * FROM ({clean_select(SNAPSHOT)}) WHERE loan_number IS NOT NULL AND end_of_period IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY loan_number ORDER BY end_of_period DESC, {_ORDER}) = 1),
owing AS (
  SELECT country, due_to_ibrd, date_trunc('month', last_repayment_date) AS until,
    greatest(date_trunc('month', end_of_period) + INTERVAL 1 MONTH, date_trunc('month', first_repayment_date)) AS since
  FROM latest WHERE last_repayment_date IS NOT NULL AND due_to_ibrd > 0),
parts AS (
  SELECT loan, country, year(month) AS year, due_to_ibrd / count(*) OVER (PARTITION BY loan) AS part FROM (
    SELECT row_number() OVER () AS loan, country, due_to_ibrd,
      unnest(CASE WHEN since <= until THEN generate_series(since, until, INTERVAL 1 MONTH) ELSE [NULL] END) AS month
    FROM owing))
SELECT country, year::INT AS year, count(DISTINCT loan) AS loans, sum(part) AS expected FROM parts GROUP BY country, year"""
