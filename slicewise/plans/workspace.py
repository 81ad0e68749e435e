"""Shared storage for the tables a job writes.

Jobs write under the folder named by the session's ``spark.checkpoint.dir``
(a shared file system on a cluster), never under a machine-local temporary
folder.  The same folder backs ``DataFrame.checkpoint()`` where lineage has
to be cut.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``, or the context's)."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    return folder.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/slicewise/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint()`` at the shared folder if the context has none."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(spark)}/slicewise/rdd-checkpoints")
