"""Checks of rows against named rules, each a condition in SQL text.

A row breaks a rule only if the condition is false, not if it is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROKEN = "broken_rules"


def with_broken_rules(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """The rows with the names of the rules that they break, in the order of ``rules``."""
    names = F.array(*[F.when(~F.expr(condition), F.lit(name)) for name, condition in rules.items()])
    return df.withColumn(BROKEN, F.array_compact(names))


def rule_counts(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """For every rule, the rows for which it is true, false and NULL; one pass over ``df``."""
    counted = [
        F.struct(
            F.lit(name).alias("rule"),
            F.count_if(F.expr(condition)).alias("passed"),
            F.count_if(~F.expr(condition)).alias("failed"),
            F.count_if(F.expr(condition).isNull()).alias("unknown"),
        )
        for name, condition in rules.items()
    ]
    return df.agg(F.array(*counted).alias("counts")).select(F.inline("counts"))
