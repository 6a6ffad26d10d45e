"""Typing raw statement text.

A raw statement has the 33 columns as text.  ``bind_by_position`` names any
33-column frame; ``clean_statement`` types and trims it; the other functions
type it partly or report what could not be read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens import schema as S
from loanlens.functions import cleaning as C


def bind_by_position(df: DataFrame) -> DataFrame:
    """Names the first 33 columns of ``df`` as the statement columns, by position."""
    cols = df.columns
    if len(cols) < len(S.STATEMENT_COLUMNS):
        raise ValueError(f"a statement needs {len(S.STATEMENT_COLUMNS)} columns, got {len(cols)}")
    return df.select(
        [F.col(f"`{src}`").alias(dst) for src, dst in zip(cols, S.STATEMENT_COLUMNS)]
    )


def clean_statement(raw: DataFrame) -> DataFrame:
    """Typed, trimmed loan rows: one output row per input row, columns in statement order.

    Text is stripped of outer spaces and blanks become NULL; the rate and amounts
    are parsed as plain decimals; dates as month/day/four-digit year.  Unreadable
    values become NULL.  Cleaning cleaned text changes nothing.
    """
    return clean_columns(bind_by_position(raw), S.STATEMENT_COLUMNS)


def clean_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Cleans the statement columns ``names`` of ``df`` in place, other columns untouched.

    The stripped text is computed in one projection and parsed in the next, so
    each value is trimmed once and the plan stays small (which matters for
    streams, where every micro-batch is planned anew).
    """
    chosen = set(names)
    text = df.select(
        [(C.pre_typed_text(c).alias(c) if c in chosen else F.col(f"`{c}`")) for c in df.columns]
    )
    return text.select(
        [(C.typed_from_stripped(c).alias(c) if c in chosen else F.col(f"`{c}`")) for c in df.columns]
    )


def apply_statement_schema(raw: DataFrame) -> DataFrame:
    """Names and types the 33 columns by position, leaving text columns exactly as given."""
    return clean_columns(bind_by_position(raw), S.TYPED_COLUMNS)


def type_numbers_only(raw: DataFrame) -> DataFrame:
    """Parses the rate and amounts; text and dates stay as given, empty text is NULL.

    This is the schema-on-read view of dropped files: dates remain text.
    """
    bound = bind_by_position(raw)
    numbers = [c for c in S.TYPED_COLUMNS if c not in S.DATE_COLUMNS]
    blanks = bound.select(
        [(F.col(c) if c in numbers else F.nullif(F.col(c), F.lit("")).alias(c)) for c in S.STATEMENT_COLUMNS]
    )
    return clean_columns(blanks, numbers)


def _unpivot(row: DataFrame, names: list[str], value_cols: list[list[str]], out_names: list[str]) -> DataFrame:
    """Turns one wide row into one row per name, using ``stack``."""
    parts = []
    for name, cols in zip(names, value_cols):
        parts.append(f"'{name}'")
        parts.extend(f"`{c}`" for c in cols)
    width = 1 + len(value_cols[0])
    expr = f"stack({len(names)}, {', '.join(parts)}) as ({', '.join(out_names)})"
    assert width == len(out_names)
    return row.selectExpr(expr)


def parse_failures(raw: DataFrame) -> DataFrame:
    """Per typed column: values present as text, and how many of them cleaning turns into NULL.

    One row per rate, amount and date column (21 rows), computed in a single
    aggregation pass with map-side partial counts.
    """
    text = bind_by_position(raw).select([C.pre_typed_text(c).alias(c) for c in S.TYPED_COLUMNS])
    aggs: list[Column] = []
    for c in S.TYPED_COLUMNS:
        is_present = F.col(c).isNotNull()
        aggs.append(F.count_if(is_present).alias(f"{c}__present"))
        aggs.append(F.count_if(is_present & C.typed_from_stripped(c).isNull()).alias(f"{c}__failed"))
    wide = text.agg(*aggs)
    return _unpivot(
        wide,
        S.TYPED_COLUMNS,
        [[f"{c}__present", f"{c}__failed"] for c in S.TYPED_COLUMNS],
        ["column_name", "present", "failed"],
    ).select("column_name", F.col("present").cast("bigint"), F.col("failed").cast("bigint"))


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Number of NULLs in each column, one row per column, in one aggregation pass."""
    cols = columns or df.columns
    wide = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"{c}__nulls") for c in cols])
    return _unpivot(wide, cols, [[f"{c}__nulls"] for c in cols], ["column_name", "nulls"]).select(
        "column_name", F.col("nulls").cast("bigint")
    )
