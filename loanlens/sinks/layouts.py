"""Partitioned and bucketed table layouts.

Partitioned writes ask Spark to rebalance rows by the partition columns first,
so each partition value is written by one task (one file) unless it is large:
with adaptive execution on, a hot value is split over several tasks instead
of one task writing it alone.  Small shuffle partitions are not merged for
these writes, since files are per value anyway and merging would only make
fewer tasks write the same number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions.dates import date_parts, utc_date
from loanlens.settings import PARTITIONED_WRITE, session_settings

# The most partitions one write may create.
DEFAULT_PARTITION_LIMIT = 200

GUARD_RESULT = T.StructType(
    [T.StructField("partitions", T.LongType()), T.StructField("allowed", T.BooleanType())]
)


def _rebalanced(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.hint("rebalance", *columns)


def write_partitioned(
    df: DataFrame,
    path: str,
    columns: list[str],
    mode: str = "errorifexists",
    replace_present_only: bool = False,
    together: int | None = None,
) -> None:
    """Writes Parquet with one directory level per column in ``columns``.

    Rows that agree in the first ``together`` columns (by default all) are written
    by one task.  For levels with many small directories, fewer columns save
    time: a task then makes the upper directories once and they move into place whole.

    With ``replace_present_only`` an overwrite replaces only the partitions
    present in ``df`` and leaves the others untouched; otherwise an overwrite
    replaces the whole output.  NULL values get their own directory.
    """
    writer = _rebalanced(df, columns[:together]).write.mode(mode).partitionBy(*columns)
    if replace_present_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.option("partitionOverwriteMode", "static")
    with session_settings(df.sparkSession, PARTITIONED_WRITE):
        writer.parquet(path)


def save_partitioned_table(df: DataFrame, table: str, columns: list[str], mode: str = "errorifexists") -> None:
    """Saves a catalog table with one partition per value of ``columns`` (NULL its own)."""
    with session_settings(df.sparkSession, PARTITIONED_WRITE):
        _rebalanced(df, columns).write.mode(mode).format("parquet").partitionBy(*columns).saveAsTable(table)


def reload_table_partitions(df: DataFrame, table: str) -> None:
    """Overwrites only the partitions of catalog table ``table`` present in ``df``.

    Inserting into a catalog table honours only the session's overwrite mode,
    so it is switched to dynamic for this insert and restored afterwards; the
    columns are matched by name and put in the table's order (partition
    columns last).
    """
    spark = df.sparkSession
    target = spark.table(table).columns
    settings = {**PARTITIONED_WRITE, "spark.sql.sources.partitionOverwriteMode": "dynamic"}
    with session_settings(spark, settings):
        df.select(*[f"`{c}`" for c in target]).write.insertInto(table, overwrite=True)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a partitioned Parquet folder back with the given column order and types.

    Giving the schema keeps partition values as typed here instead of inferred.
    """
    return spark.read.schema(schema).parquet(path).select(*[f"`{f.name}`" for f in schema.fields])


def partition_count(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row: the number of distinct partition-value combinations, NULL counting as a value."""
    return df.select(*columns).distinct().agg(F.count("*").alias("partitions"))


def guarded_partitioned_write(
    df: DataFrame,
    path: str,
    columns: list[str],
    limit: int = DEFAULT_PARTITION_LIMIT,
    mode: str = "errorifexists",
) -> DataFrame:
    """Counts the partitions a write would create and writes only when within ``limit``.

    Returns one row: ``partitions`` and ``allowed``.  Only that count is
    brought to the driver.
    """
    n = partition_count(df, columns).first()["partitions"]
    allowed = n <= limit
    if allowed:
        write_partitioned(df, path, columns, mode)
    # The result is the count already taken, not a second pass over the input.
    return df.sparkSession.createDataFrame([(n, allowed)], GUARD_RESULT)


def with_date_partitions(df: DataFrame, column: str, names: tuple[str, str, str] = ("year", "month", "day")) -> DataFrame:
    """Adds year, month and day of the UTC date of ``column``; all NULL when it is NULL."""
    d = utc_date(F.col(column)) if isinstance(df.schema[column].dataType, T.TimestampType) else F.col(column)
    return df.withColumns({n: part.cast("int") for n, part in zip(names, date_parts(d))})


def save_bucketed(
    df: DataFrame,
    table: str,
    buckets: int,
    bucket_column: str,
    partition_by: list[str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Saves a catalog table hashed into ``buckets`` buckets on ``bucket_column``.

    All rows of one bucket value land in one bucket, so later grouping or
    joining on it needs no shuffle.  Rows are brought together by partition and
    bucket value first, so the number of files follows these values, not the
    tasks that read the input.  Partitions are named after a copy of each column,
    ``<name>_partition``: directories cannot tell empty text from NULL.
    """
    partition_by = partition_by or []
    copies = {f"{c}_partition": F.when(F.col(c) == "", "(empty)").otherwise(F.col(c)) for c in partition_by}
    writer = _rebalanced(df.withColumns(copies) if copies else df, [*partition_by, bucket_column]).write.mode(mode).format("parquet")
    if copies:
        writer = writer.partitionBy(*copies)
    with session_settings(df.sparkSession, PARTITIONED_WRITE):
        writer.bucketBy(buckets, bucket_column).sortBy(bucket_column).saveAsTable(table)


def create_loan_tables(spark: SparkSession, database: str, history: str = "history_loans", latest: str = "latest_loans") -> None:
    """Creates a database with empty typed history and latest statement tables (Parquet)."""
    from loanlens import schema as S

    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in (history, latest):
        spark.catalog.createTable(f"{database}.{name}", schema=S.CLEAN_STATEMENT, source="parquet")


def save_and_register(df: DataFrame, path: str, table: str, mode: str = "errorifexists") -> DataFrame:
    """Saves Parquet at ``path``, declares catalog table ``table`` over it and returns it read by name."""
    spark = df.sparkSession
    df.write.mode(mode).parquet(path)
    spark.catalog.createTable(table, path=path, source="parquet")
    return spark.table(table)


def register_table(spark: SparkSession, table: str, path: str, source: str = "parquet") -> DataFrame:
    """Declares an external catalog table over existing files; dropping it keeps the files."""
    spark.catalog.createTable(table, path=path, source=source)
    return spark.table(table)
