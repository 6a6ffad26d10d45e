"""Date helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_date(c: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def days_between(end: str | Column, start: str | Column) -> Column:
    """Signed whole days from ``start`` to ``end``; NULL if either is NULL."""
    return F.datediff(end, start)


def date_parts(d: Column) -> list[Column]:
    """Year, month (1-12) and day of month of a DATE, as INT columns."""
    return [F.year(d), F.month(d), F.dayofmonth(d)]
