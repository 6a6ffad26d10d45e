"""The greatest sum of amounts that run at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def greatest_at_once(spans: DataFrame, by: list[str], amount: str, first_day: str, last_day: str) -> DataFrame:
    """Per ``by``: the number of spans, the greatest sum on a day with a running span, and the first unbroken run of such days.

    Both days of a span belong to it.  Starts and ends are added up per day first,
    so a group has at most a row per calendar day however many spans it has.
    Returns ``by``, spans, peak, peak_from and peak_to.
    """
    begins = spans.select(*by, F.col(first_day).alias("day"), F.col(amount).alias("change"), F.lit(1).alias("more"))
    ends = spans.select(*by, F.date_add(last_day, 1).alias("day"), F.negative(F.col(amount)).alias("change"), F.lit(-1).alias("more"))
    started = F.sum(F.when(F.col("more") > 0, 1).otherwise(0)).alias("spans")
    days = begins.unionByName(ends).groupBy(*by, "day").agg(F.sum("change").alias("change"), F.sum("more").alias("more"), started)
    in_order = Window.partitionBy(*by).orderBy("day")
    steps = days.select(
        *by,
        "day",
        F.date_sub(F.lead("day").over(in_order), 1).alias("until"),
        F.sum("change").over(in_order).cast("decimal(38,3)").alias("total"),
        F.sum("more").over(in_order).alias("running"),
        F.sum("spans").over(Window.partitionBy(*by)).alias("spans"),
    ).where("running > 0")
    peaks = steps.withColumn("peak", F.max("total").over(Window.partitionBy(*by))).where("total = peak")
    broken = F.coalesce(F.col("day") > F.date_add(F.lag("until").over(in_order), 1), F.lit(False)).cast("int")
    first_run = peaks.withColumn("broken", broken).withColumn("run", F.sum("broken").over(in_order)).where("run = 0")
    return first_run.groupBy(*by, "spans", "peak").agg(F.min("day").alias("peak_from"), F.max("until").alias("peak_to"))
