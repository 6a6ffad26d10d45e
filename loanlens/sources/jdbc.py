"""Parallel reads of database tables over JDBC.

A range read splits one numeric column into contiguous ranges between its
real minimum and maximum; Spark leaves the first and last ranges open, so rows
outside the bounds are still read.  A split on a date or text column uses
disjoint predicates, one of which also takes the NULLs.
"""

from __future__ import annotations

import os
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None):
    """Minimum and maximum of ``column``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return row[0], row[1]


def read_range_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_partitions: int = 5,
    properties: dict | None = None,
) -> DataFrame:
    """Reads ``table`` in ``num_partitions`` ranges of ``column`` between its real bounds."""
    lo, hi = column_bounds(spark, url, table, column, properties)
    if lo is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lo,
        upperBound=hi + 1 if hi > lo else lo + 1,
        numPartitions=num_partitions,
        properties=properties or {},
    )


def _literal(v) -> str:
    if isinstance(v, datetime):
        return f"TIMESTAMP '{v.strftime('%Y-%m-%d %H:%M:%S')}'"
    if isinstance(v, date):
        return f"DATE '{v.isoformat()}'"
    if isinstance(v, (int, float)):
        return repr(v)
    return "'" + str(v).replace("'", "''") + "'"


def split_predicates(column: str, cut_points: list, quote: str = '"') -> list[str]:
    """Disjoint WHERE clauses covering every row: ranges between cut points, the
    first open below and also taking NULLs, the last open above.  ``quote``
    delimits the column name in the database's SQL dialect."""
    quoted = f"{quote}{column}{quote}"
    if not cut_points:
        return ["1=1"]
    preds = [f"({quoted} < {_literal(cut_points[0])} OR {quoted} IS NULL)"]
    for a, b in zip(cut_points, cut_points[1:]):
        preds.append(f"{quoted} >= {_literal(a)} AND {quoted} < {_literal(b)}")
    preds.append(f"{quoted} >= {_literal(cut_points[-1])}")
    return preds


def even_cut_points(lo, hi, parts: int) -> list:
    """``parts - 1`` cut points spreading [lo, hi] evenly; works for numbers, dates, timestamps and ASCII text."""
    if lo is None or hi is None or parts <= 1:
        return []
    if isinstance(lo, str):
        # Texts are spread by what follows their common beginning.
        common = len(os.path.commonprefix([lo, hi]))
        first, last = (int.from_bytes(x[common : common + 4].encode("ascii", "replace").ljust(4, b" ")) for x in (lo, hi))
        cuts = (int(first + (last - first) * i / parts).to_bytes(4) for i in range(1, parts))
        texts = (lo[:common] + "".join(chr(min(max(b, 32), 126)) for b in cut) for cut in cuts)
        return sorted(set(texts))
    step = (hi - lo) / parts
    return [lo + step * i for i in range(1, parts)]


def identifier_quote(url: str) -> str:
    """What encloses column names: MySQL reads double quotes as text."""
    return "`" if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'


def read_split_by(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_partitions: int = 5,
    properties: dict | None = None,
) -> DataFrame:
    """Reads ``table`` in up to ``num_partitions`` disjoint parts on ``column``, NULLs included."""
    lo, hi = column_bounds(spark, url, table, column, properties)
    preds = split_predicates(column, even_cut_points(lo, hi, num_partitions), identifier_quote(url))
    return spark.read.jdbc(url, table, predicates=preds, properties=properties or {})


def import_table(df: DataFrame, target: str, drop_delimiters: bool = False) -> DataFrame:
    """Saves ``df`` as a new catalog table, failing if it exists, and returns it read back.

    With ``drop_delimiters`` line feeds, carriage returns and \x01 are removed
    from text values first, so delimited text copies keep one record per line.
    """
    if drop_delimiters:
        from loanlens.operators.columns import drop_delimiters as strip_delimiters

        df = strip_delimiters(df)
    df.write.mode("errorifexists").saveAsTable(target)
    return df.sparkSession.table(target)


def import_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    target: str,
    column: str = "serial_no",
    num_partitions: int = 5,
    drop_delimiters: bool = False,
    properties: dict | None = None,
) -> DataFrame:
    """Copies a database table into a new catalog table with parallel range reads on ``column``."""
    df = read_range_partitioned(spark, url, table, column, num_partitions, properties)
    return import_table(df, target, drop_delimiters)
