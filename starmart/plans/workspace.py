"""Where jobs keep the tables they write.

Jobs write under the session's checkpoint folder (``spark.checkpoint.dir``),
which on a cluster is the shared storage every executor can reach. Only a
local session without one gets a temporary folder of its own; a cluster
session without one is refused, since a machine-local folder would lose
data with its executor.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.sources import filesystems


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a local temporary one only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.match(r"local(\[|$)", sc.master):  # local-cluster has executors of its own
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor shares")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def fresh_name(label: str) -> str:
    """A catalog-safe unique name for a run's namespace."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def exists(uri: str) -> bool:
    """Whether a file or folder exists at ``uri``."""
    return filesystems.exists(uri)


def stage(df: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """Write ``df`` once to a fresh Parquet folder below the shared root and read it back.

    This cuts the lineage: later steps read the written rows instead of
    recomputing the plan, every reader sees the same rows, and the files
    survive the loss of any executor.
    """
    path = path or fresh_location(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_staged(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run staged with ``stage`` and no longer reads."""
    filesystems.delete_folder(path)
