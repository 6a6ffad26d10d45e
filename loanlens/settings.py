"""Temporary session settings around one action."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Applies ``settings`` to the session inside the block and restores the old values."""
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


# Partitioned writes: a file per partition value per task, so merging small
# shuffle partitions saves no files and only serialises the writing; skewed
# partitions are still split.
PARTITIONED_WRITE = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
