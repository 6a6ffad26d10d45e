"""Numeric helpers for reports and exact amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact amounts: 17 integer digits and 3 decimals.
AMOUNT_DECIMAL = T.DecimalType(20, 3)


def to_decimal(c: str | Column, data_type: T.DecimalType = AMOUNT_DECIMAL) -> Column:
    """A double as an exact decimal, rounded half-up; NULL when it does not fit or is not finite."""
    return (F.col(c) if isinstance(c, str) else c).try_cast(data_type)


def percentage(part: str | Column, whole: str | Column) -> Column:
    """``part / whole * 100``, in that order; NULL when ``whole`` is zero."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return F.try_divide(p.cast("double"), w.cast("double")) * F.lit(100)


def flag(predicate: Column) -> Column:
    """True where the predicate holds, otherwise NULL, so ``count`` counts the matches."""
    return F.when(predicate, F.lit(True))
