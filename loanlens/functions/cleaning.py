"""Turning statement text into typed values.

Rules:
- a value is stripped of leading and trailing space characters, and an empty
  result is NULL;
- numbers are an optional sign, digits, an optional point with digits and an
  optional exponent; anything else (thousands commas, words) is NULL;
- dates are the text before the first space, read as month/day/four-digit
  year with one or two digits for month and day; impossible dates and other
  shapes are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens import schema as S

# A plain signed decimal with an optional exponent, e.g. -12.5 or 3e4.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Month/day/four-digit year, one or two digits for month and day.
DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DATE_FORMAT = "M/d/yyyy"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped(c: str | Column) -> Column:
    """Text without outer spaces; blank text becomes NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def parse_number(c: str | Column, data_type: T.DataType = T.DoubleType()) -> Column:
    """Text to a number of the given type, NULL when the text is not a plain decimal."""
    s = stripped(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast(data_type))


def parse_date(c: str | Column) -> Column:
    """Month/day/year text, optionally followed by a time, to a DATE."""
    s = F.substring_index(stripped(c), " ", 1)
    return F.when(s.rlike(DATE_PATTERN), F.try_to_date(s, DATE_FORMAT))


def typed_value(name: str, c: str | Column | None = None) -> Column:
    """The cleaned value of statement column ``name``, read from ``c`` (default: the column itself)."""
    src = _col(name if c is None else c)
    if name in S.DATE_COLUMNS:
        return parse_date(src)
    if name in S.AMOUNT_COLUMNS:
        return parse_number(src, T.DoubleType())
    if name == S.RATE_COLUMN:
        return parse_number(src, T.FloatType())
    return stripped(src)


def typed_from_stripped(name: str, c: str | Column | None = None) -> Column:
    """The cleaned value of ``name`` from text already stripped (and, for dates,
    already cut at the first space)."""
    src = _col(name if c is None else c)
    if name in S.DATE_COLUMNS:
        return F.when(src.rlike(DATE_PATTERN), F.try_to_date(src, DATE_FORMAT))
    if name in S.AMOUNT_COLUMNS:
        return F.when(src.rlike(NUMBER_PATTERN), src.try_cast(T.DoubleType()))
    if name == S.RATE_COLUMN:
        return F.when(src.rlike(NUMBER_PATTERN), src.try_cast(T.FloatType()))
    return src


def pre_typed_text(name: str, c: str | Column | None = None) -> Column:
    """The text ``typed_from_stripped`` reads: stripped, and for dates cut at the first space."""
    s = stripped(_col(name if c is None else c))
    return F.substring_index(s, " ", 1) if name in S.DATE_COLUMNS else s


def present(c: str | Column) -> Column:
    """True where the value has non-space text."""
    return stripped(c).isNotNull()
