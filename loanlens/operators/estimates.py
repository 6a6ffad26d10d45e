"""Small summaries per statement period, and estimates for any range of periods from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Size of the distinct-count summaries: 2 to this power registers, which err by about 0.8 %.
REGISTERS = 14

# Size of the quantile summaries; ranks err by about 0.7 %.
QUANTILE_ITEMS = 400


def period_summaries(loans: DataFrame) -> DataFrame:
    """One row of bounded size per period: its rows, and summaries of its loans, borrowers and principal."""
    return loans.where("end_of_period IS NOT NULL").groupBy("end_of_period").agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg("loan_number", REGISTERS).alias("loans"),
        F.hll_sketch_agg("borrower", REGISTERS).alias("borrowers"),
        F.kll_sketch_agg_double("original_principal_amount", QUANTILE_ITEMS).alias("principal"),
    )


def year_ranges(periods: DataFrame) -> DataFrame:
    """Every range of years that begins and ends with a year of ``end_of_period``: from_year, to_year."""
    years = periods.agg(F.collect_set(F.year("end_of_period")).alias("years"))
    pairs = years.select("years", F.explode("years").alias("from_year")).select("from_year", F.explode("years").alias("to_year"))
    return pairs.where("from_year <= to_year")


def _by_year(ranges: DataFrame) -> DataFrame:
    return ranges.select("from_year", "to_year", F.explode(F.sequence("from_year", "to_year")).alias("year"))


def estimate_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Rows, distinct loans and borrowers, and median and 90 % quantile of principal for each range, from summaries alone."""
    merged = summaries.withColumn("year", F.year("end_of_period")).join(_by_year(ranges), "year").groupBy("from_year", "to_year").agg(
        F.sum("rows").alias("rows"),
        F.hll_sketch_estimate(F.hll_union_agg("loans")).alias("loans"),
        F.hll_sketch_estimate(F.hll_union_agg("borrowers")).alias("borrowers"),
        F.kll_merge_agg_double("principal").alias("principal"),
    )

    def quantile(share: float) -> Column:
        return F.when(F.kll_sketch_get_n_double("principal") > 0, F.kll_sketch_get_quantile_double("principal", F.lit(share)))

    return merged.select("from_year", "to_year", "rows", "loans", "borrowers", quantile(0.5).alias("median_principal"), quantile(0.9).alias("p90_principal"))


def measured_errors(estimates: DataFrame, loans: DataFrame) -> DataFrame:
    """For each estimated range: by what share the distinct counts are off, from an exact count over all rows."""
    ranges = _by_year(estimates.select("from_year", "to_year"))
    found = estimates
    for name, column in (("loans", "loan_number"), ("borrowers", "borrower")):
        yearly = loans.select(F.year("end_of_period").alias("year"), F.col(column).alias("value")).dropna().distinct()
        exact = yearly.join(ranges, "year").select("from_year", "to_year", "value").distinct().groupBy("from_year", "to_year").agg(F.count("*").alias("exact"))
        off = F.abs(F.col(name) - F.coalesce("exact", F.lit(0))) / F.greatest("exact", F.lit(1))
        found = found.join(exact, ["from_year", "to_year"], "left").withColumn(f"{name}_error", off).drop("exact")
    return found.select("from_year", "to_year", "loans_error", "borrowers_error")
