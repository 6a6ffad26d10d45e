"""For rows with a time: the last row of another table at or before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens import scratch


def last_before(left: DataFrame, right: DataFrame, by: list[str], left_time: str, right_time: str) -> DataFrame:
    """``left`` with the columns of the ``right`` row of the same ``by`` that has the greatest time up to its own.

    Rows without such a partner, or with NULL in ``by`` or in their time, get NULLs.
    ``right`` has one row for each ``by`` and time, and shares no other column names.

    Both tables are sorted together into ranges of ``by`` and time, so that a key
    with a third of all rows is spread over many tasks; only the last ``right`` row
    that each range holds of a key is handed on to the ranges after it.
    """
    scratch.checkpoint_root(left.sparkSession)
    own, other = F.struct(*left.columns), F.struct(*[c for c in right.columns if c not in by])
    keys = [F.col(c).alias(f"_by{i}") for i, c in enumerate(by)]
    names = [f"_by{i}" for i in range(len(by))]
    asking = left.select(*keys, F.col(left_time).alias("_time"), F.lit(1).alias("_side"), own.alias("_own"))
    known = right.dropna(subset=[*by, right_time]).select(*keys, F.col(right_time).alias("_time"), F.lit(0).alias("_side"), other.alias("_last"))
    merged = asking.unionByName(known, allowMissingColumns=True).repartitionByRange(*names, "_time", "_side")
    ranges = merged.withColumn("_range", F.spark_partition_id()).checkpoint()

    so_far = Window.partitionBy("_range", *names).orderBy("_time", "_side")
    filled = ranges.withColumn("_near", F.last("_last", ignorenulls=True).over(so_far)).where("_side = 1")
    # One row for each key and range; a key has more than one only if it is spread.
    ends = ranges.where("_side = 0").groupBy("_range", *names).agg(F.max_by("_last", "_time").alias("_end"))
    every = ranges.select("_range", *names).distinct().join(ends, ["_range", *names], "left")
    earlier = Window.partitionBy(*names).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = every.withColumn("_before", F.last("_end", ignorenulls=True).over(earlier)).where("_before IS NOT NULL").drop("_end")
    joined = filled.join(handed_on, ["_range", *names], "left")
    partner = F.when(F.col("_time").isNotNull(), F.coalesce("_near", "_before")).alias("_partner")
    return joined.select("_own", partner).select("_own.*", "_partner.*")
