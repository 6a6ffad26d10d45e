"""The portfolio reports, each a DataFrame over cleaned statement rows.

Reports count rows, so on a history they count a loan once per period; the
``*_by_period`` variants group by the period explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens import schema as S
from loanlens.functions.dates import days_between
from loanlens.functions.numbers import flag, percentage

# Exact money sums: each amount as its shortest decimal text, 10 places kept.
EXACT_SUM = "decimal(38,10)"

RELATION_COLUMNS = [
    "country_code",
    "country",
    "region",
    "borrower",
    "guarantor",
    "guarantor_country_code",
    "loan_status",
    "loan_type",
]

ZERO_PRINCIPAL_COLUMNS = [
    "original_principal_amount",
    "cancelled_amount",
    "loan_status",
    "loan_type",
    "country",
    "interest_rate",
    "project_name",
]


def loan_relations(loans: DataFrame) -> DataFrame:
    """Distinct combinations of who borrows, where, under which guarantor, status and type; sorted by country."""
    return loans.select(*RELATION_COLUMNS).distinct().orderBy(F.col("country").asc_nulls_first())


def zero_principal_loans(loans: DataFrame) -> DataFrame:
    """Rows whose original principal is exactly zero, with amounts, status, type, country, rate and project."""
    return (
        loans.where(F.col("original_principal_amount") == 0)
        .select(*ZERO_PRINCIPAL_COLUMNS)
        .orderBy(F.col("loan_status").asc_nulls_first())
    )


def interest_rate_stats(loans: DataFrame, countries: list[str] = S.RATE_REPORT_COUNTRIES) -> DataFrame:
    """Rate average, maximum and minimum per country, status and type, rounded to 6 places."""
    rate = F.col("interest_rate").cast("double")
    return (
        loans.where(F.col("country").isin(countries))
        .groupBy("country", "loan_status", "loan_type")
        .agg(
            F.round(F.avg(rate), 6).alias("avg_interest_rate"),
            F.round(F.max(rate), 6).alias("max_interest_rate"),
            F.round(F.min(rate), 6).alias("min_interest_rate"),
        )
        .orderBy(F.col("country").asc_nulls_first())
    )


def _day_stats(loans: DataFrame, end: str, start: str, suffix: str) -> DataFrame:
    days = days_between(F.col(end), F.col(start))
    return loans.groupBy("loan_status", "loan_type").agg(
        F.max(days).alias(f"max_days_{suffix}"),
        F.avg(days).alias(f"avg_days_{suffix}"),
        F.min(days).alias(f"min_days_{suffix}"),
    )


def signing_lag_stats(loans: DataFrame) -> DataFrame:
    """Days from board approval to agreement signing: maximum, average, minimum per status and type."""
    return _day_stats(loans, "agreement_signing_date", "board_approval_date", "signing")


def repayment_span_stats(loans: DataFrame) -> DataFrame:
    """Days from first to last repayment: maximum, average, minimum per status and type."""
    return _day_stats(loans, "last_repayment_date", "first_repayment_date", "repayment")


def cancellation_share(loans: DataFrame) -> DataFrame:
    """Fully cancelled rows per country and each country's percentage of all of them.

    The window for the total runs over the per-country counts only, whose size
    is bounded by the number of countries.
    """
    counts = (
        loans.where(F.col("loan_status") == S.FULLY_CANCELLED)
        .groupBy("country")
        .agg(F.count("*").alias("count"))
    )
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(
        "country",
        "count",
        ((F.col("count") * F.lit(100)) / total).alias("percentage_of_loans_cancelled"),
    ).orderBy(F.col("count").desc())


def _scorecard_aggs() -> list:
    status = F.col("loan_status")
    return [
        F.count(status).alias("total_loans"),
        F.count(flag(status == S.FULLY_REPAID)).alias("count_of_repaid_loans"),
        F.count(flag(status == S.FULLY_CANCELLED)).alias("count_of_cancelled_loans"),
    ]


def _scorecard_columns(keys: list[str]) -> list:
    return [
        *keys,
        "total_loans",
        "count_of_repaid_loans",
        percentage("count_of_repaid_loans", "total_loans").alias("repayment_rate"),
        "count_of_cancelled_loans",
        percentage("count_of_cancelled_loans", "total_loans").alias("cancellation_rate"),
    ]


def country_scorecard(loans: DataFrame) -> DataFrame:
    """Per country: rows with a status, repaid and cancelled counts and their rates in percent."""
    return (
        loans.groupBy("country")
        .agg(*_scorecard_aggs())
        .select(*_scorecard_columns(["country"]))
        .orderBy(F.col("total_loans").desc())
    )


def principal_stats(loans: DataFrame) -> DataFrame:
    """Original principal average (unrounded), maximum and minimum (rounded to 6) per region, status and type."""
    p = F.col("original_principal_amount")
    return (
        loans.groupBy("region", "loan_status", "loan_type")
        .agg(
            F.avg(p).alias("avg_original_principal_amount"),
            F.round(F.max(p), 6).alias("max_original_principal_amount"),
            F.round(F.min(p), 6).alias("min_original_principal_amount"),
        )
        .orderBy(F.col("region").asc_nulls_first())
    )


def country_scorecard_by_period(loans: DataFrame) -> DataFrame:
    """The country scorecard for every statement period."""
    return (
        loans.groupBy("end_of_period", "country")
        .agg(*_scorecard_aggs())
        .select(*_scorecard_columns(["end_of_period", "country"]))
    )


def exact_sum_parts(name: str, src: str) -> list:
    """First-level aggregates of an exact money sum: decimal and double sums and counts."""
    exact = F.col(src).try_cast(EXACT_SUM)
    return [
        F.try_sum(exact).alias(f"{name}_exact"),
        F.sum(src).alias(f"{name}_float"),
        F.count(src).alias(f"{name}_n"),
        F.count(exact).alias(f"{name}_n_exact"),
    ]


def exact_sum_merge(name: str) -> list:
    """Second-level aggregates combining ``exact_sum_parts``."""
    return [
        F.try_sum(f"{name}_exact").alias(f"{name}_exact"),
        F.sum(f"{name}_float").alias(f"{name}_float"),
        F.sum(f"{name}_n").alias(f"{name}_n"),
        F.sum(f"{name}_n_exact").alias(f"{name}_n_exact"),
    ]


def exact_sum_result(name: str):
    """The exact sum as a double when every amount fit the decimal and the sum did not
    overflow; otherwise (values beyond 28 integer digits) the plain double sum."""
    ok = (F.col(f"{name}_n") == F.col(f"{name}_n_exact")) & F.col(f"{name}_exact").isNotNull()
    return F.when(ok, F.col(f"{name}_exact").cast("double")).otherwise(F.col(f"{name}_float")).alias(name)


def portfolio_by_period(loans: DataFrame) -> DataFrame:
    """Per period and region: distinct loans, rows, and sums of principal, disbursed, repaid and due.

    The distinct-loan count is computed as a two-level aggregation (first by
    period, region and loan, then by period and region), so a large region
    never has to hold its set of loan numbers in one task.  Dollar sums are
    added as exact decimals and rounded to double once, so they do not depend
    on how rows are partitioned or in which order they arrive.
    """
    keys = ["end_of_period", "region"]
    amounts = {
        "principal": "original_principal_amount",
        "disbursed": "disbursed_amount",
        "repaid": "repaid_to_ibrd",
        "due": "due_to_ibrd",
    }
    firsts = [F.count("*").alias("rows")]
    for name, src in amounts.items():
        firsts += exact_sum_parts(name, src)
    per_loan = loans.groupBy(*keys, "loan_number").agg(*firsts)
    seconds = [F.count("loan_number").alias("loans"), F.sum("rows").cast("bigint").alias("rows")]
    for name in amounts:
        seconds += exact_sum_merge(name)
    totals = per_loan.groupBy(*keys).agg(*seconds)
    return totals.select(*keys, "loans", "rows", *[exact_sum_result(name) for name in amounts])


def arrears_by_country(loans: DataFrame) -> DataFrame:
    """Per period and country: loans in repayment, how many of them have an amount due
    to the lender, that share in percent, and the amounts due to the lender and
    to third parties.

    Loans are counted once per period and country even when they have several
    rows there; like the portfolio totals this is a two-level aggregation with
    exact money sums.
    """
    keys = ["end_of_period", "country"]
    repaying = F.col("loan_status") == "Repaying"
    per_loan = loans.groupBy(*keys, "loan_number").agg(
        F.max(F.when(repaying, F.lit(1)).otherwise(F.lit(0))).alias("is_repaying"),
        F.max(F.when(repaying & (F.col("due_to_ibrd") > 0), F.lit(1)).otherwise(F.lit(0))).alias("has_due"),
        *exact_sum_parts("due_to_lender", "due_to_ibrd"),
        *exact_sum_parts("due_to_third_parties", "due_3rd_party"),
    )
    totals = per_loan.groupBy(*keys).agg(
        F.sum(F.when(F.col("loan_number").isNotNull(), F.col("is_repaying"))).cast("bigint").alias("loans_repaying"),
        F.sum(F.when(F.col("loan_number").isNotNull(), F.col("has_due"))).cast("bigint").alias("loans_with_due"),
        *exact_sum_merge("due_to_lender"),
        *exact_sum_merge("due_to_third_parties"),
    )
    return totals.select(
        *keys,
        F.coalesce("loans_repaying", F.lit(0)).alias("loans_repaying"),
        F.coalesce("loans_with_due", F.lit(0)).alias("loans_with_due"),
        percentage(F.col("loans_with_due"), F.col("loans_repaying")).alias("share_with_due"),
        exact_sum_result("due_to_lender"),
        exact_sum_result("due_to_third_parties"),
    )


def status_mix_by_period(loans: DataFrame) -> DataFrame:
    """Rows per statement period and loan status; stray spellings form their own groups."""
    return loans.groupBy("end_of_period", "loan_status").agg(F.count("*").alias("count"))


def status_transitions(loans: DataFrame) -> DataFrame:
    """Loans whose status changed between consecutive month-end periods, per period
    and (from_status, to_status).

    A loan's status at a period is its smallest status text there (NULL only
    when all its rows have none), so repeated or conflicting rows of one loan
    and period count once.  The previous period is the last day of the month
    before, whatever other periods lie between; a loan has one row per period by
    then, so its sequence is short.
    """
    per_period = (
        loans.where(F.col("loan_number").isNotNull() & F.col("end_of_period").isNotNull())
        .groupBy("loan_number", "end_of_period")
        .agg(F.min("loan_status").alias("to_status"))
    )
    month = F.year("end_of_period") * 12 + F.month("end_of_period")
    month_before = Window.partitionBy("loan_number").orderBy(month).rangeBetween(-1, -1)
    at_month_end = F.when(F.col("end_of_period") == F.last_day("end_of_period"), F.struct(F.col("to_status").alias("status")))
    moved = (
        per_period.select("end_of_period", F.max(at_month_end).over(month_before).alias("previous"), "to_status")
        .where("previous IS NOT NULL")
        .select("end_of_period", F.col("previous.status").alias("from_status"), "to_status")
        .where(~F.col("from_status").eqNullSafe(F.col("to_status")))
    )
    return moved.groupBy("end_of_period", "from_status", "to_status").agg(F.count("*").alias("loans"))


def disbursement_pace(loans: DataFrame) -> DataFrame:
    """Per region and loan type: loans, how many were seen reaching full disbursement,
    and the average and longest number of calendar months from board approval to
    the period at which they did.

    A loan is seen reaching full disbursement when its first period with
    undisbursed_amount = 0 and disbursed_amount > 0 comes after a period with
    something still undisbursed; loans already fully disbursed when the history
    starts are counted as loans but not timed.  Approval is a loan's earliest
    board approval date.  Loans are grouped under each (region, loan type) their
    rows carry.  Two aggregation levels (per loan, then per group), both
    combining map-side.
    """
    full = (F.col("undisbursed_amount") == 0) & (F.col("disbursed_amount") > 0)
    pending = F.col("undisbursed_amount") > 0
    per_loan = (
        loans.where(F.col("loan_number").isNotNull())
        .groupBy("region", "loan_type", "loan_number")
        .agg(
            F.min("board_approval_date").alias("approved"),
            F.min(F.when(pending, F.col("end_of_period"))).alias("first_pending"),
            F.min(F.when(full, F.col("end_of_period"))).alias("first_full"),
        )
    )
    seen = F.col("first_pending") < F.col("first_full")
    reached = F.when(seen, F.col("first_full"))
    months = (F.year(reached) - F.year("approved")) * 12 + F.month(reached) - F.month("approved")
    return (
        per_loan.select("region", "loan_type", reached.alias("reached"), months.alias("months"))
        .groupBy("region", "loan_type")
        .agg(
            F.count("*").alias("loans"),
            F.count("reached").alias("fully_disbursed_loans"),
            F.avg("months").alias("avg_months_to_full"),
            F.max("months").alias("max_months_to_full"),
        )
    )
