"""Loans followed over their statement periods: gaps, changes of terms, repayment and cohorts.

All functions take cleaned statement rows.  Where a loan has several distinct
rows for one period, the one that is smallest comparing all columns counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.operators import keys

# What a loan's change history follows.
TERMS = ["borrower", "guarantor", "loan_type", "loan_status", "interest_rate"]


def _months_from(start: str | Column, end: str | Column) -> Column:
    """Calendar months from the month of ``start`` to that of ``end``."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("bigint")


def statement_gaps(loans: DataFrame) -> DataFrame:
    """Unbroken runs of months without a statement between two that have one, per loan.

    ``undated_rows`` counts the loan's distinct rows without a period, which may
    belong in its gaps.
    """
    named = loans.where("loan_number IS NOT NULL")
    undated = keys.deduplicate(named.where("end_of_period IS NULL")).groupBy("loan_number").agg(F.count("*").alias("undated_rows"))
    months = named.where("end_of_period IS NOT NULL").select("loan_number", F.last_day("end_of_period").alias("month")).distinct()
    before = F.lag("month").over(Window.partitionBy("loan_number").orderBy("month"))
    missing = _months_from("before", "month") - 1
    gaps = months.withColumn("before", before).withColumn("missing_periods", missing).where("missing_periods > 0")
    return gaps.join(undated, "loan_number", "left").select(
        "loan_number",
        F.last_day(F.add_months("before", 1)).alias("missing_from"),
        F.last_day(F.add_months("month", -1)).alias("missing_to"),
        "missing_periods",
        F.coalesce("undated_rows", F.lit(0)).alias("undated_rows"),
    )


def terms_history(loans: DataFrame, terms: list[str] = TERMS) -> DataFrame:
    """One row per loan and unbroken run of its periods with equal ``terms``; NULL equals NULL.

    Months without a statement do not end a run; terms that return later start a new one.
    """
    periods = Window.partitionBy("loan_number").orderBy("end_of_period")
    # The smallest row is also the smallest up to its last term, so later columns need no reading.
    last = max(loans.columns.index(c) for c in ["loan_number", "end_of_period", *terms])
    compared = loans.select(loans.columns[: last + 1])
    rows = keys.one_row_per_key(compared, ["loan_number", "end_of_period"]).select("loan_number", "end_of_period", F.struct(*terms).alias("terms"))
    changed = ~F.col("terms").eqNullSafe(F.lag("terms").over(periods))
    marked = rows.select("*", changed.cast("int").alias("changed"), F.lead("end_of_period").over(periods).isNull().alias("is_last"))
    runs = marked.withColumn("run", F.sum("changed").over(periods)).groupBy("loan_number", "run").agg(
        F.min("end_of_period").alias("valid_from"),
        F.max("end_of_period").alias("valid_to"),
        F.count("*").alias("periods"),
        F.max("is_last").alias("is_latest"),
        F.first("terms").alias("terms"),
    )
    return runs.select("loan_number", "valid_from", "valid_to", "periods", "is_latest", "terms.*")


def repayment_progress(loans: DataFrame) -> DataFrame:
    """Per loan and period: the repaid percentage of what was disbursed, and the months left until the last repayment."""
    rows = keys.one_row_per_key(loans, ["loan_number", "end_of_period"])
    share = F.when(F.col("disbursed_amount") != 0, F.col("repaid_to_ibrd") / F.col("disbursed_amount") * 100)
    left = _months_from("end_of_period", "last_repayment_date")
    return rows.select("loan_number", "end_of_period", "region", share.alias("repaid_share"), F.when(left < 0, 0).otherwise(left).alias("periods_left"))


def progress_by_region(progress: DataFrame) -> DataFrame:
    """Average, greatest and smallest ``repayment_progress`` of each region's loans and periods."""
    values = [f(c).alias(f"{name}_{c}") for c in ("repaid_share", "periods_left") for name, f in (("avg", F.avg), ("max", F.max), ("min", F.min))]
    return progress.groupBy("region").agg(F.count_distinct("loan_number").alias("loans"), F.count("*").alias("loan_periods"), *values)


def vintage_progress(loans: DataFrame) -> DataFrame:
    """Per year of approval and age in years: loans, principal and the percentages cancelled, disbursed and repaid.

    A loan counts once per age, with its last row of that year.  Rows without a
    number, a date or an amount that this needs are ignored, as are rows from
    before the approval.
    """
    amounts = ["original_principal_amount", "cancelled_amount", "disbursed_amount", "repaid_to_ibrd"]
    known = loans.dropna(subset=["loan_number", *amounts]).where("end_of_period >= board_approval_date")
    year = F.year("board_approval_date")
    aged = known.withColumns({"approval_year": year, "age": F.year("end_of_period") - year})
    rows = keys.one_row_per_key(aged, ["loan_number", "approval_year", "age"], latest="end_of_period")
    totals = rows.groupBy("approval_year", "age").agg(F.count("*").alias("loans"), *[F.sum(c).alias(c) for c in amounts])
    principal, cancelled, disbursed, repaid = map(F.col, amounts)

    def share(part: Column, whole: Column) -> Column:
        return F.when(whole != 0, part / whole * 100)

    return totals.select(
        "approval_year",
        "age",
        "loans",
        principal.alias("principal"),
        share(cancelled, principal).alias("cancelled_share"),
        share(disbursed, principal).alias("disbursed_share"),
        share(repaid, disbursed).alias("repaid_share"),
    )
