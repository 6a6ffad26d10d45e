"""Row selections and projections.  Text comparisons are exact and case-sensitive,
and a NULL predicate drops the row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def loans_of_country(df: DataFrame, country: str, rename_to: str | None = None) -> DataFrame:
    """Rows whose country equals ``country`` exactly; optionally renames the country column."""
    out = df.where(F.col("country") == F.lit(country))
    return out.withColumnRenamed("country", rename_to) if rename_to else out


def loans_of_countries(df: DataFrame, countries: list[str]) -> DataFrame:
    """Rows whose country is one of ``countries``; NULL never matches."""
    return df.where(F.col("country").isin(countries))


def loans_like(df: DataFrame, pattern: str = "IBRD%", column: str = "loan_number") -> DataFrame:
    """Rows whose ``column`` matches the SQL LIKE ``pattern``."""
    return df.where(F.col(column).like(pattern))


def negative_dues(df: DataFrame) -> DataFrame:
    """Loan numbers and amounts due where the amount due to the lender is below zero."""
    return df.where(F.col("due_to_ibrd") < 0).select("loan_number", "due_to_ibrd")


def zero_principal(df: DataFrame) -> DataFrame:
    """Rows whose original principal equals zero (NULL is not zero)."""
    return df.where(F.col("original_principal_amount") == 0)


def rows_missing(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def filter_expr(df: DataFrame, sql: str) -> DataFrame:
    """Rows where the SQL predicate text holds."""
    return df.where(sql)


def with_constant(df: DataFrame, name: str, value, data_type: str | None = None) -> DataFrame:
    """Adds a literal column."""
    c = F.lit(value)
    return df.withColumn(name, c.cast(data_type) if data_type else c)
