"""Working folders for jobs that write tables and read them back.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
so that every executor sees the files and lineage can be cut safely.  Only a
local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a temporary one only for local sessions."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    root = tempfile.mkdtemp(prefix="loanlens-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder path under the checkpoint root, unique to this call."""
    root = checkpoint_root(spark)
    return os.path.join(root, "work", f"{label}-{uuid.uuid4().hex[:12]}")


def new_name(label: str) -> str:
    """A catalog name unique to this call."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def work_database(spark: SparkSession) -> str:
    """A catalog database whose files live under the checkpoint root, created once per session."""
    name = "loanlens_work_" + spark.sparkContext.applicationId.replace("-", "_").replace(".", "_").lower()
    location = os.path.join(checkpoint_root(spark), "warehouse", name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name
