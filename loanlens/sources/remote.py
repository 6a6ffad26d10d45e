"""Remote databases and warehouses.

These readers need the vendor's Spark connector on the classpath and a
reachable service; they only assemble the reader options.  A query passed with
``query`` runs inside the remote system, so only its result travels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SNOWFLAKE_FORMAT = "net.snowflake.spark.snowflake"
REDSHIFT_FORMAT = "io.github.spark_redshift_community.spark.redshift"


def read_remote_query(spark: SparkSession, options: dict, query: str, fmt: str = SNOWFLAKE_FORMAT) -> DataFrame:
    """Loads the result of ``query`` run by the remote database."""
    return spark.read.format(fmt).options(**options).option("query", query).load()


def read_staged_table(
    spark: SparkSession, url: str, table: str, tempdir: str, options: dict | None = None, fmt: str = REDSHIFT_FORMAT
) -> DataFrame:
    """Loads a whole warehouse table unloaded through the staging folder ``tempdir``."""
    return (
        spark.read.format(fmt)
        .options(**(options or {}))
        .option("url", url)
        .option("dbtable", table)
        .option("tempdir", tempdir)
        .load()
    )


def read_staged_query(
    spark: SparkSession,
    url: str,
    query: str,
    tempdir: str,
    forward_credentials: bool = True,
    options: dict | None = None,
    fmt: str = REDSHIFT_FORMAT,
) -> DataFrame:
    """Loads the result of a (grouped) query run by the warehouse, forwarding the
    session's storage credentials so the warehouse can write the staging folder."""
    reader = (
        spark.read.format(fmt)
        .options(**(options or {}))
        .option("url", url)
        .option("query", query)
        .option("tempdir", tempdir)
    )
    if forward_credentials:
        reader = reader.option("forward_spark_s3_credentials", "true")
    return reader.load()
