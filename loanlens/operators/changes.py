"""Row changes: delete, update and schema-widening append.

Parquet tables do not take in-place DELETE or UPDATE, so each change is a
DataFrame transform whose result is written to a new location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def delete_where(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Removes rows where the predicate is true; rows where it is false or NULL stay."""
    p = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.where(~F.coalesce(p, F.lit(False)))


def delete_missing(df: DataFrame, column: str) -> DataFrame:
    """Removes rows whose ``column`` is NULL; empty or blank text is a value and stays."""
    return delete_where(df, F.col(column).isNull())


def update_where(df: DataFrame, predicate: Column | str, assignments: dict[str, Column]) -> DataFrame:
    """Sets columns on rows where the predicate is true; every assignment sees the old row."""
    p = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.withColumns(
        {name: F.when(F.coalesce(p, F.lit(False)), value).otherwise(F.col(name)) for name, value in assignments.items()}
    )
