"""Counts and sums for every combination of dimensions, down to the grand total."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.operators.reports import exact_sum_merge, exact_sum_parts, exact_sum_result

LEVEL = "level"


def levels(dimensions: list[str]) -> list[tuple[str, ...]]:
    """All subsets of the dimensions, the whole first and the empty one last."""
    return [subset for n in range(len(dimensions), -1, -1) for subset in combinations(dimensions, n)]


def _groups(place: Column, dimensions: list[str], subset: tuple[str, ...]) -> Column:
    columns = [(place[d] if d in subset else F.lit(None).cast("string")).alias(d) for d in dimensions]
    return F.struct(F.lit("+".join(subset) or "total").alias(LEVEL), *columns)


def distinct_per_level(df: DataFrame, dimensions: list[str], value: str, name: str) -> DataFrame:
    """Distinct non-NULL ``value``s in the groups of every level.

    Each value's groups are listed once per level before they are counted, so
    only counts, not values, are shuffled for all levels.
    """

    def groups(subset: tuple[str, ...]) -> Column:
        return F.array_distinct(F.transform("places", lambda place: _groups(place, dimensions, subset)))

    places = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.collect_set(F.struct(*dimensions)).alias("places"))
    listed = [groups(subset) for subset in levels(dimensions)]
    return places.select(F.inline(F.concat(*listed))).groupBy(LEVEL, *dimensions).agg(F.count("*").alias(name))


def portfolio_subtotals(loans: DataFrame, dimensions: list[str] = ("region", "country", "borrower")) -> DataFrame:
    """Distinct loans and projects and the sum of principal per level and group; NULL is a group of its own.

    Columns outside a level are NULL.  The sum is exact, rounded once.
    """
    dimensions = list(dimensions)
    rows = loans.select(*dimensions, "loan_number", "project_id", "original_principal_amount")
    parts = [distinct_per_level(rows, dimensions, "loan_number", "loans"), distinct_per_level(rows, dimensions, "project_id", "projects")]
    amounts = rows.groupBy(F.struct(*dimensions).alias("place")).agg(*exact_sum_parts("principal", "original_principal_amount"))
    every = F.array(*[_groups(F.col("place"), dimensions, subset) for subset in levels(dimensions)])
    sums = amounts.select("*", F.inline(every))
    parts.append(sums.groupBy(LEVEL, *dimensions).agg(*exact_sum_merge("principal")).select(LEVEL, *dimensions, exact_sum_result("principal").alias("principal")))
    together = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    counts = [F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("loans", "projects")]
    return together.groupBy(LEVEL, *dimensions).agg(*counts, F.max("principal").alias("principal"))
