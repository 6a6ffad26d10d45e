"""File exports: Parquet, JSON Lines, CSV and delimited text.

Writers fail on an existing path unless ``mode`` says otherwise.  Text writers
keep outer spaces (Spark's CSV writer trims by default) and double quotes
inside quoted fields.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that keep text exactly: no trimming, quotes doubled inside quotes.
EXACT_CSV = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Hive-style delimited text: \x01 between fields, \N for NULL, no quoting.
HIVE_TEXT = {
    "sep": "\u0001",
    "nullValue": "\\N",
    "emptyValue": "",
    "quote": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Snappy-compressed Parquet."""
    df.write.mode(mode).option("compression", "snappy").parquet(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """JSON Lines; NULL fields are left out of a line."""
    df.write.mode(mode).json(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", header: bool = False) -> None:
    """CSV without a header unless asked, text kept exactly."""
    df.write.mode(mode).options(**EXACT_CSV).option("header", str(header).lower()).csv(path)


def _is_text(field: T.StructField) -> bool:
    return isinstance(field.dataType, T.StringType)


def write_delimited(df: DataFrame, path: str, mode: str = "errorifexists", options: dict | None = None) -> None:
    """Header-less text separated by \\x01 (or the ``sep`` in ``options``), one record per line.

    A backslash in a text is doubled, so that the text ``\\N`` differs from NULL.
    """
    escaped = [F.replace(f"`{f.name}`", F.lit("\\"), F.lit("\\\\")).alias(f.name) if _is_text(f) else F.col(f"`{f.name}`") for f in df.schema]
    df.select(*escaped).write.mode(mode).options(**{**HIVE_TEXT, **(options or {})}).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, options: dict | None = None) -> DataFrame:
    """Reads text written by ``write_delimited`` with the given column names and types; empty text stays empty."""
    settings = {**HIVE_TEXT, **(options or {})}
    lines = spark.read.option("lineSep", "\n").text(path)
    fields = lines.select(F.split("value", re.escape(settings["sep"]), -1).alias("fields"))

    def value(i: int, field: T.StructField):
        raw = F.get("fields", F.lit(i))
        known = F.when(raw != settings["nullValue"], raw)
        return (F.replace(known, F.lit("\\\\"), F.lit("\\")) if _is_text(field) else known.cast(field.dataType)).alias(field.name)

    return fields.select(*[value(i, f) for i, f in enumerate(schema.fields)])


def write_report(df: DataFrame, path: str, fmt: str, mode: str = "errorifexists") -> None:
    """Writes a report as parquet, csv (no header) or json."""
    if fmt == "parquet":
        write_parquet(df, path, mode)
    elif fmt == "csv":
        write_csv(df, path, mode)
    elif fmt == "json":
        write_json(df, path, mode)
    else:
        raise ValueError(f"unknown report format {fmt!r}")


def read_report(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Reads a report written by ``write_report`` back with its schema."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return spark.read.schema(schema).options(**EXACT_CSV, multiLine="true", lineSep="\n").csv(path)
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    raise ValueError(f"unknown report format {fmt!r}")


def export_single_file(df: DataFrame, path: str, order_by: list, fmt: str = "json", mode: str = "errorifexists") -> None:
    """Writes one part file whose lines follow ``order_by``.

    Only for small results such as reports: the rows are gathered into one
    task, sorted there, and written.
    """
    one = df.repartition(1).sortWithinPartitions(*order_by)
    write_report(one, path, fmt, mode)


def read_lines_numbered(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a single-file JSON Lines export with ``line_no``, its 1-based line number."""
    raw = spark.read.text(path)
    numbered = raw.select(
        F.row_number().over(Window.orderBy(F.monotonically_increasing_id())).alias("line_no"),
        F.from_json("value", schema).alias("r"),
    )
    return numbered.select(F.col("line_no").cast("int"), "r.*")
