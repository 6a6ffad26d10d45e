"""Parquet tables stored one per name under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators.statement import clean_statement


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_clean(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The raw statement table ``name``, cleaned into typed rows."""
    return clean_statement(read_table(spark, tables_dir, name))
