"""Expected repayments from what is still due and the dates of repayment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _month(day: str) -> Column:
    """Months since the year 0, so that a year's months are 12 numbers in a row."""
    return F.year(day) * 12 + F.month(day) - 1


def repayments_by_year(loans: DataFrame) -> DataFrame:
    """How much of the amounts due each country repays in each year: country, year, loans, expected.

    ``loans`` has one row per loan.  What it owes is repaid in equal monthly parts
    after its statement period, not before its first and up to its last repayment
    date; if no month is left, all of it is overdue and stands under a NULL year.
    Loans without a last repayment date or an amount due are left out.  A loan
    takes a row per year, not per month.
    """
    owing = loans.where("last_repayment_date IS NOT NULL AND due_to_ibrd > 0")
    months = owing.select(
        "country",
        "due_to_ibrd",
        F.greatest(_month("end_of_period") + 1, _month("first_repayment_date")).alias("first"),
        _month("last_repayment_date").alias("last"),
    )
    years = F.when(F.col("first") <= F.col("last"), F.sequence(F.floor(F.col("first") / 12), F.floor(F.col("last") / 12)))
    by_year = months.select("*", F.explode_outer(years).alias("year"))
    within = F.least("last", F.col("year") * 12 + 11) - F.greatest("first", F.col("year") * 12) + 1
    share = F.when(F.col("year").isNull(), 1.0).otherwise(within / (F.col("last") - F.col("first") + 1))
    return by_year.groupBy("country", F.col("year").cast("int").alias("year")).agg(
        F.count("*").alias("loans"), F.sum(F.col("due_to_ibrd") * share).alias("expected")
    )
