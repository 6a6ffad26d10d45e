"""Profiling aggregates: counts, ranges and distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count("*").alias(name))


def rows_missing_count(df: DataFrame, column: str, name: str = "rows_missing") -> DataFrame:
    """One row with the number of rows where ``column`` is NULL."""
    return df.agg(F.count_if(F.col(column).isNull()).cast("bigint").alias(name))


def column_stats(df: DataFrame, column: str) -> DataFrame:
    """Average, minimum and maximum of the non-NULL values of ``column``, in one pass."""
    c = F.col(column)
    return df.agg(
        F.avg(c).alias(f"avg_{column}"),
        F.min(c).alias(f"min_{column}"),
        F.max(c).alias(f"max_{column}"),
    )


def prefixed_range(df: DataFrame, column: str, prefix: str, name: str) -> DataFrame:
    """Smallest and largest value of ``column`` among values starting with ``prefix``, and their row count."""
    c = F.col(column)
    matching = df.where(c.startswith(prefix))
    return matching.agg(
        F.min(c).alias(f"min_{name}"),
        F.max(c).alias(f"max_{name}"),
        F.count("*").alias(f"{prefix.lower()}_rows"),
    )


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Rows per value of ``keys``; NULL forms its own group."""
    return df.groupBy(*keys).agg(F.count("*").alias("count"))


def distinct_values(df: DataFrame, *columns: str) -> DataFrame:
    """Distinct combinations of ``columns``; NULL is a value."""
    return df.select(*columns).distinct()


def grouped_stats(df: DataFrame, keys: list[str], column: str, scale: int | None = None) -> DataFrame:
    """Average, minimum and maximum of ``column`` per group, ignoring NULLs; optionally rounded."""
    c = F.col(column)
    aggs = [F.avg(c), F.min(c), F.max(c)]
    names = [f"avg_{column}", f"min_{column}", f"max_{column}"]
    if scale is not None:
        aggs = [F.round(a, scale) for a in aggs]
    return df.groupBy(*keys).agg(*[a.alias(n) for a, n in zip(aggs, names)])


def status_counts(df: DataFrame, keys: list[str], statuses: list[str], status: str = "loan_status") -> DataFrame:
    """Per group: rows with a status, and one count per listed status (exact text)."""
    s = F.col(status)
    per_status = [
        F.count(F.when(s == v, F.lit(True))).alias("count_" + v.lower().replace(" ", "_")) for v in statuses
    ]
    return df.groupBy(*keys).agg(F.count(s).alias("total"), *per_status)


def share_of_total(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Each value of ``column`` as a percentage of the column total.

    The total is a window over the whole frame, run in one task, so use it on
    aggregated rows (one per country, status, ...), not on raw rows.
    """
    from pyspark.sql import Window

    total = F.sum(column).over(Window.partitionBy())
    return df.withColumn(name or f"percentage_of_{column}", (F.col(column) * F.lit(100)) / total)


def sort_by(df: DataFrame, keys: list[str], descending: bool = False) -> DataFrame:
    """A global sort on ``keys`` in one direction."""
    return df.orderBy(*[F.col(k).desc() if descending else F.col(k).asc() for k in keys])
