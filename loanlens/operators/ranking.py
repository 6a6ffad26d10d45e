"""Ranking and top-k."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens import schema as S


def top_per_group(df: DataFrame, group: str, value: str, n: int = 20) -> DataFrame:
    """``group, value, rank`` for rows ranked 1..n by ``value`` descending within each group.

    Ties share a rank, so more than n rows can remain; NULL values rank last.
    Only the n largest distinct values of a group are ranked, by how many rows
    hold each; rows then find their value's rank, so neither a hot group nor a
    value that most of its rows share gathers in one task.
    """
    largest_first = Window.partitionBy("of_group").orderBy(F.col("of_value").desc_nulls_last())
    held = df.groupBy(F.col(group).alias("of_group"), F.col(value).alias("of_value")).agg(F.count("*").alias("held"))
    largest = held.withColumn("place", F.row_number().over(largest_first)).where(F.col("place") <= n)
    rank = F.sum("held").over(largest_first.rowsBetween(Window.unboundedPreceding, 0)) - F.col("held") + 1
    ranks = largest.select("of_group", "of_value", rank.cast("int").alias("rank")).where(F.col("rank") <= n)
    same = F.col(group).eqNullSafe(F.col("of_group")) & F.col(value).eqNullSafe(F.col("of_value"))
    return df.select(group, value).join(ranks, same).select(group, value, "rank")


def top_cancelled_countries(loans: DataFrame, k: int = 5) -> DataFrame:
    """The k countries with the most fully cancelled rows; ties by country, NULL last."""
    counts = (
        loans.where(F.col("loan_status") == S.FULLY_CANCELLED)
        .groupBy("country")
        .agg(F.count("*").alias("count"))
    )
    w = Window.orderBy(F.col("count").desc(), F.col("country").asc_nulls_last())
    return (
        counts.select(F.row_number().over(w).alias("rank"), "country", "count")
        .where(F.col("rank") <= k)
    )


def preview(df: DataFrame, n: int, order_by: str, columns: list[str] | None = None) -> DataFrame:
    """The n rows with the smallest ``order_by`` (a top-k, not a full sort)."""
    out = df.orderBy(F.col(order_by).asc_nulls_last()).limit(n)
    return out.select(*columns) if columns else out
