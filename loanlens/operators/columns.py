"""Column transforms applied to whole tables: each returns the frame with the
named columns replaced or added, other columns untouched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens import schema as S
from loanlens.functions import cleaning as C
from loanlens.functions.dates import date_parts, days_between, utc_date
from loanlens.functions.numbers import flag, percentage, to_decimal
from loanlens.functions.text import drop_delimiters as _drop


def _replace(df: DataFrame, cols: list[str], fn) -> DataFrame:
    return df.withColumns({c: fn(c) for c in cols})


def trim_text(df: DataFrame, cols: list[str] = S.TEXT_COLUMNS) -> DataFrame:
    """Strips leading and trailing spaces."""
    return _replace(df, cols, lambda c: F.trim(F.col(c)))


def blank_to_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Empty (or all-space) text becomes NULL."""
    return _replace(df, cols, C.stripped)


def parse_numbers(df: DataFrame, cols: list[str] = S.AMOUNT_COLUMNS, data_type: T.DataType = T.DoubleType()) -> DataFrame:
    """Text to numbers; anything but a plain decimal becomes NULL."""
    return _replace(df, cols, lambda c: C.parse_number(c, data_type))


def parse_dates(df: DataFrame, cols: list[str] = S.DATE_COLUMNS) -> DataFrame:
    """Month/day/four-digit-year text (an optional time after a space is ignored) to DATE."""
    return _replace(df, cols, C.parse_date)


def strip_time_suffix(df: DataFrame, cols: list[str] = S.DATE_COLUMNS) -> DataFrame:
    """Keeps the text before the first space."""
    return _replace(df, cols, lambda c: F.substring_index(F.trim(F.col(c)), " ", 1))


def timestamp_to_date(df: DataFrame, column: str = "end_of_period", name: str | None = None) -> DataFrame:
    """Adds the UTC calendar date of a timestamp as ``<column>_date`` (or ``name``)."""
    return df.withColumn(name or f"{column}_date", utc_date(F.col(column)))


def with_date_parts(df: DataFrame, column: str = "end_of_period", prefix: str | None = None) -> DataFrame:
    """Adds year, month and day of ``column`` as ``<prefix>_year`` etc. (no prefix: year, month, day)."""
    d = utc_date(F.col(column)) if isinstance(df.schema[column].dataType, T.TimestampType) else F.col(column)
    names = [f"{prefix}_{p}" if prefix else p for p in ("year", "month", "day")]
    return df.withColumns(dict(zip(names, date_parts(d))))


def with_days_between(df: DataFrame, name: str, end: str, start: str) -> DataFrame:
    """Adds signed whole days from ``start`` to ``end``; NULL if either is NULL."""
    return df.withColumn(name, days_between(F.col(end), F.col(start)))


def amounts_to_decimal(df: DataFrame, cols: list[str] = S.AMOUNT_COLUMNS) -> DataFrame:
    """The amounts as DECIMAL(20,3), rounded half-up; values that do not fit become NULL."""
    return _replace(df, cols, to_decimal)


def round_columns(df: DataFrame, cols: list[str], scale: int = 6) -> DataFrame:
    """Rounds half-up to ``scale`` places."""
    return _replace(df, cols, lambda c: F.round(F.col(c), scale))


def with_percentage(df: DataFrame, name: str, part: str, whole: str) -> DataFrame:
    """Adds ``part / whole * 100``; NULL when ``whole`` is zero."""
    return df.withColumn(name, percentage(part, whole))


def with_flag(df: DataFrame, name: str, predicate) -> DataFrame:
    """Adds True where the predicate holds, otherwise NULL."""
    return df.withColumn(name, flag(F.expr(predicate) if isinstance(predicate, str) else predicate))


def drop_delimiters(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Removes line feeds, carriage returns and \\x01 from the text columns (all by default)."""
    names = cols or [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return _replace(df, names, _drop)


def project(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keeps the named columns, in batch or stream."""
    return df.select(*cols)


def rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Renames columns, e.g. ``{"country": "Country"}``."""
    return df.withColumnsRenamed(mapping)
