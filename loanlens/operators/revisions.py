"""What changed from one statement to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens import schema as S

COMPARED = [c for c in S.STATEMENT_COLUMNS if c not in ("end_of_period", "loan_number")]


def statement_changes(loans: DataFrame) -> DataFrame:
    """Per period and loan: how many rows the period before had more and this one has more, and the columns that differ.

    Each period is compared with the greatest earlier one; equal rows cancel out
    one for one.  Every row counts for its own period and against the next, so
    both are added up in one pass over the statement, without a join of periods.
    Rows without loan number or period are ignored.
    """
    known = loans.dropna(subset=["loan_number", "end_of_period"])
    counted = known.groupBy(*S.STATEMENT_COLUMNS).agg(F.count("*").alias("n"))
    # One row per distinct date.
    in_order = Window.orderBy("end_of_period")
    periods = known.select("end_of_period").distinct().select("end_of_period", F.lag("end_of_period").over(in_order).alias("before"), F.lead("end_of_period").over(in_order).alias("after"))
    own = F.when(F.col("before").isNotNull(), F.struct(F.col("end_of_period").alias("period"), F.col("n").alias("more")))
    against = F.when(F.col("after").isNotNull(), F.struct(F.col("after").alias("period"), F.negative("n").alias("more")))
    sides = counted.join(periods, "end_of_period").select("loan_number", *COMPARED, F.inline(F.array_compact(F.array(own, against))))
    left = sides.groupBy("period", "loan_number", *COMPARED).agg(F.sum("more").alias("more")).where("more <> 0")

    row = F.struct(*COMPARED)
    by_loan = left.groupBy("period", "loan_number").agg(
        F.sum(F.greatest(F.negative("more"), F.lit(0))).alias("removed_rows"),
        F.sum(F.greatest("more", F.lit(0))).alias("added_rows"),
        F.collect_list(F.when(F.col("more") < 0, row)).alias("removed"),
        F.collect_list(F.when(F.col("more") > 0, row)).alias("added"),
    )

    def differs(c: str) -> Column:
        old, new = (F.transform(side, lambda r: r[c]) for side in ("removed", "added"))
        return (F.size(F.array_except(old, new)) > 0) | (F.size(F.array_except(new, old)) > 0)

    both = (F.col("removed_rows") > 0) & (F.col("added_rows") > 0)
    columns = F.array_compact(F.array(*[F.when(both & differs(c), F.lit(c)) for c in COMPARED]))
    change = F.when(both, "changed").when(F.col("added_rows") > 0, "added").otherwise("removed")
    return by_loan.select(F.col("period").alias("end_of_period"), "loan_number", change.alias("change"), "removed_rows", "added_rows", columns.alias("changed_columns"))
